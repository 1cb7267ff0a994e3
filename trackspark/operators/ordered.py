"""Skew-proof ordered scans.

Per-activity time series (lag, rolling median, running sums, row numbers) are usually
written as ``Window.partitionBy(activity)``, which puts a whole activity into one task.
When one activity holds a large share of all points, that task dominates the job.

Instead the rows are put in one total order by a range shuffle (which splits hot keys
across partitions), each row gets its global position ``g``, and the ordered rows are cut
into equal chunks of ``chunk`` positions. Windows run per chunk, with a few halo rows copied
from the neighbouring chunks so that frames and lags near a chunk edge see their true
neighbours. Values that carry across chunk edges (running sums, the start of the group that
spans the edge) go through a table with one row per chunk (see ``operators.scans``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POSITION = "g"
WINDOW_CHUNK = "wc"
HOME = "home"
#: About this many rows make a partition of a large sort.
SORT_ROWS = 2_000_000
#: Fewer rows are not worth a partition of their own, as each one costs a task and a file.
LEAST_SORT_ROWS = 10_000


def sort_partitions(rows: int, usual: int) -> int:
    """How many partitions sort ``rows`` rows, where ``usual`` is the session's number of shuffle partitions."""
    return max(1, min(usual, -(-rows // LEAST_SORT_ROWS)), rows // SORT_ROWS)


def positioned(df: DataFrame, order: list[Column], path: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` sorted by ``order`` (a total order) to ``path`` and add its position ``g``.

    The sort is a range shuffle, so no key is confined to one partition. The number of partitions follows the
    number of rows, unless ``partitions`` is given. Each partition's
    row count is collected (one small row per partition) to turn positions inside a
    partition into global positions. Writing the sorted rows cuts the lineage and fixes the
    partition boundaries for every later use.
    """
    spark = df.sparkSession
    n = partitions or sort_partitions(df.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    pid = F.spark_partition_id()
    srt = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_lidx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    )
    srt.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted((r["_pid"], r["count"]) for r in stored.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    off = spark.createDataFrame(offsets, "_pid int, _off long")
    out = stored.join(F.broadcast(off), "_pid").withColumn(POSITION, F.col("_off") + F.col("_lidx"))
    return out.drop("_pid", "_lidx", "_off"), total


@dataclass(frozen=True)
class ChunkedRows:
    """Ordered rows cut into chunks, with halo copies, ready for per-chunk windows.

    ``rows`` holds every row once with ``home`` true (in chunk ``wc``) plus halo copies
    (``home`` false) of the last ``before`` rows of chunk ``wc - 1`` and the first ``after``
    rows of chunk ``wc + 1``. ``window`` orders a chunk by position.
    """

    rows: DataFrame
    chunk: int
    chunks: int
    total: int
    before: int
    after: int

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(WINDOW_CHUNK).orderBy(POSITION)

    @property
    def running(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def chunked(pos: DataFrame, total: int, chunk: int, before: int, after: int) -> ChunkedRows:
    """Assign positioned rows to chunks and add the halo copies."""
    g = F.col(POSITION)
    c = F.expr(f"{POSITION} div {chunk}")
    r = g - c * F.lit(chunk)
    targets = F.array_compact(
        F.array(
            F.struct(c.alias(WINDOW_CHUNK), F.lit(True).alias(HOME)),
            F.when((r >= chunk - before) & ((c + 1) * F.lit(chunk) < F.lit(total)),
                   F.struct((c + 1).alias(WINDOW_CHUNK), F.lit(False).alias(HOME))),
            F.when((r < after) & (c > 0), F.struct((c - 1).alias(WINDOW_CHUNK), F.lit(False).alias(HOME))),
        )
    )
    rows = pos.select("*", F.inline(targets))
    chunks = -(-total // chunk) if total else 0
    return ChunkedRows(rows, chunk, chunks, total, before, after)


def group_starts(cr: ChunkedRows, key: Column) -> Column:
    """True on the first row of each group of equal ``key`` in the total order.

    Reliable on home rows; on the first halo row of a chunk (whose predecessor is not in
    the chunk) it is false, and callers fall back to the per-chunk carry.
    """
    w = cr.window
    prev_g = F.lag(POSITION).over(w)
    prev_key = F.lag(key).over(w)
    return F.when(prev_g.isNull(), F.col(POSITION) == 0).otherwise(~prev_key.eqNullSafe(key))


def same_key_lead(cr: ChunkedRows, key: Column, c: Column, offset: int = 1) -> Column:
    """Value of ``c`` ``offset`` rows ahead if that row has the same key, else null."""
    w = cr.window
    return F.when(F.lead(key, offset).over(w).eqNullSafe(key), F.lead(c, offset).over(w))


def framed_median(cr: ChunkedRows, key: Column, value: str, half: int) -> Column:
    """Median of non-null ``value`` over rows within ``half`` positions, same key only.

    Most frames are full: they begin and end with the row's own key and hold no null. Their median is the middle value.
    """
    frame = cr.window.rowsBetween(-half, half)
    near = F.collect_list(F.struct(key.alias("k"), F.col(value).alias("v"))).over(frame)
    ends = F.get(near, F.lit(0))["k"].eqNullSafe(key) & F.get(near, F.lit(2 * half))["k"].eqNullSafe(key)
    full = ends & (F.count(value).over(frame) == 2 * half + 1)
    own = F.transform(F.filter(near, lambda x: x["k"].eqNullSafe(key) & x["v"].isNotNull()), lambda x: x["v"])
    return F.when(full, F.get(F.sort_array(near["v"]), F.lit(half))).otherwise(median_of(own))


def median_of(values: Column) -> Column:
    """Median of an array of non-null doubles: the middle value, or the mean of the two middle ones."""
    s = F.array_sort(values)
    n = F.size(s)
    upper = F.element_at(s, (n / 2).cast("int") + 1)
    lower = F.element_at(s, F.greatest((n / 2).cast("int"), F.lit(1)))
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, upper).otherwise((lower + upper) / 2)
