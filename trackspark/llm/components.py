"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.session import work_dir


#: Up to this many links (16 bytes each) are connected by one task.
ONE_TASK_LINKS = 500_000


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest connected node of each node, by union and find."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            one, two = find(a), find(b)
            root[max(one, two)] = min(one, two)
    yield pa.RecordBatch.from_pydict({"node": pa.array(list(root), pa.int64()), "root": pa.array([find(x) for x in list(root)], pa.int64())})


def connected_components(links: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """Per node of ``links`` (a, b), the smallest node it is connected with: columns node, root.

    At most ``one_task_links`` links are connected by one task. More of them are connected in alternating star
    steps (Kiveris et al., 2014): each step hangs the neighbours of a node below
    the smallest one, which halves paths, and never gathers a node's neighbours. Every step's links are
    written to the shared work folder, so a lost executor costs only its own part of one step.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step == 0 and state[0] <= one_task_links:
            links.coalesce(1).mapInArrow(_connect, "node long, root long").write.parquet(f"{path}/roots")
            return spark.read.parquet(f"{path}/roots")
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a <> b").distinct()
