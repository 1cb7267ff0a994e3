"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder of the input tables.
Its result is written as Parquet, and the next stage reads that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm import decontaminate, line_dedup, packing, quality_rules, shingle_join
from trackspark.llm.queries import tokenizer
from trackspark.llm.sized import broadcast_if_small
from trackspark.session import work_dir
from trackspark.sources.tables import read_table


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``gone`` (doc_id), which is stored first."""
    path = work_dir(docs.sparkSession, name)
    gone.write.parquet(path)
    return docs.join(broadcast_if_small(docs.sparkSession.read.parquet(path)), "doc_id", "left_anti").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_documents(docs, quality_rules.fit(docs, read_table(spark, base_dir, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated lines. A document that held nothing else goes."""
    params = line_dedup.LineParams(short_lines=line_dedup.SENTENCES)  # code keeps its short lines
    out = line_dedup.drop_repeated_lines(docs, params).where("n_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return out.select(*(size.alias(x) if x == "n_chars" else x for x in docs.columns))


def join_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest id."""
    classes = shingle_join.near_duplicates(docs)
    return _without(docs, classes.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return _without(docs, leaks.where("contaminated").select("doc_id").distinct(), "benchmark-leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("near_duplicates", join_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir`` and return the packed sequences."""
    docs, path = read_table(spark, base_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
