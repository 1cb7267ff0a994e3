"""Input tables stored as Parquet folders or files under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; a missing table is an error (PATH_NOT_FOUND)."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over at least the default parallelism before CPU-heavy per-row work.

    A table stored in few large Parquet row groups reads as few partitions; a table that
    already reads as enough partitions (any large input) passes through unchanged, so this
    adds a shuffle only to small inputs.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *keys)
    return df
