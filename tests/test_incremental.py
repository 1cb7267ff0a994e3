"""Small batches cost little: they read only what they touch, and their shuffles take few tasks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from trackspark.operators import ordered


def test_small_sorts_write_few_files(spark, tmp_path):
    rows = spark.range(12_000).select(F.col("id").alias("v"), F.xxhash64("id").alias("h"))
    found, total = ordered.positioned(rows, [F.col("h")], str(tmp_path / "sorted"))
    assert total == 12_000 and len(list((tmp_path / "sorted").glob("part-*"))) == 2
    assert [x["h"] for x in found.orderBy(ordered.POSITION).collect()] == sorted(x["h"] for x in rows.collect())
    assert [ordered.sort_partitions(n, 200) for n in (0, 10_000, 10_001, 3_000_000, 500_000_000)] == [1, 1, 2, 200, 250]
