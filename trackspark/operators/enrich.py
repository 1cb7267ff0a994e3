"""Per-activity enrichment of the point table (the enrichment job).

Each activity (all points sharing a key, normally ``file_name``) is ordered by time, missing
times last, ties broken by the export order. In that order every point gets its position
(``point_idx``), a rolling-median altitude, the step in cumulative distance, the smoothed
gain and its running total, the elapsed time, the short activity label and the local date.
``track_id`` numbers the activities by key.

The work runs as a chunked ordered scan (``trackspark.operators.ordered``) so that a huge
activity is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trackspark.functions import elapsed_seconds, local_date, short_activity
from trackspark.operators.ordered import (
    HOME,
    POSITION,
    WINDOW_CHUNK,
    ChunkedRows,
    chunked,
    framed_median,
    group_starts,
    positioned,
    same_key_lead,
)
from trackspark.operators.scans import LAST, SUM, carried
from trackspark.params import EnrichParams

# Gains are summed as exact decimals, so totals do not depend on how rows are chunked.
GAIN_DECIMAL = DecimalType(38, 9)


def smoothing_half_width(window: int | None) -> int:
    """Half width of the centred median: 0 (no smoothing) for None or below 3; even widths grow by 1."""
    if window is None or window < 3:
        return 0
    return (window if window % 2 == 1 else window + 1) // 2


def activity_order(keys: list[str], tiebreak: list[str]) -> list[Column]:
    """Total order of points: activity key, time with missing times last, then the tie-break."""
    return [F.col(k).asc() for k in keys] + [F.col("time").asc_nulls_last()] + [F.col(t).asc() for t in tiebreak]


def key_column(keys: list[str]) -> Column:
    return F.col(keys[0]) if len(keys) == 1 else F.struct(*[F.col(k) for k in keys])


def order_and_chunk(points: DataFrame, work_path: str, keys: list[str], tiebreak: list[str], order: list[Column] | None,
                    halo_before: int, halo_after: int, params: EnrichParams, partitions: int | None = None) -> ChunkedRows:
    """Range-sort the points by activity order, store them, and cut them into chunks."""
    pos, total = positioned(points, order or activity_order(keys, tiebreak), f"{work_path}/ordered", partitions)
    chunk = max(params.chunk_rows, halo_before + halo_after, 1)
    return chunked(pos, total, chunk, halo_before, halo_after)


def enrich_points(points: DataFrame, work_path: str, params: EnrichParams = EnrichParams(),
                  keys: tuple[str, ...] = ("file_name",), tiebreak: tuple[str, ...] = ("line_no",),
                  partitions: int | None = None) -> DataFrame:
    """Enrich typed points; returns the input columns plus the nine enrichment columns.

    ``points`` needs the key columns, ``time``, ``altitude_m``, ``distance_m``,
    ``activity_type`` and the tie-break columns, which must make the order total.
    Intermediate ordered rows are written under ``work_path``.
    """
    keys_l, tie_l = list(keys), list(tiebreak)
    half = smoothing_half_width(params.smooth_window)
    cr = order_and_chunk(points, work_path, keys_l, tie_l, None, half + 1, max(half, 1), params, partitions)
    out = _enrich_chunks(cr, key_column(keys_l), half, params, f"{work_path}/windowed")
    return out.drop(POSITION)


def _enrich_chunks(cr: ChunkedRows, key: Column, half: int, params: EnrichParams, path: str) -> DataFrame:
    w, run = cr.window, cr.running
    zero = F.lit(0).cast(GAIN_DECIMAL)
    rows = cr.rows.withColumn("_key", key)
    rows = rows.withColumn("_first", group_starts(cr, F.col("_key")))
    first = F.col("_first")
    # Within a chunk, the number of starts so far tells groups apart and takes less room in frames than the key.
    rows = rows.withColumn("_group", F.sum(first.cast("int")).over(run)).drop("_key")
    k = F.col("_group")
    smooth = framed_median(cr, k, "altitude_m", half) if half else F.col("altitude_m")
    rows = rows.withColumn("altitude_smooth_m", smooth)

    d = F.col("distance_m") - F.lag("distance_m").over(w)
    rows = rows.withColumn(
        "distance_step_m",
        F.when(~first, F.when((d < 0) | (d > F.lit(params.max_step_m)), F.lit(0.0)).otherwise(d)),
    )
    rise = F.col("altitude_smooth_m") - F.lag("altitude_smooth_m").over(w)
    rows = rows.withColumn("dplus_step_m", F.when(~first & (rise > F.lit(params.gain_eps_m)), rise).otherwise(F.lit(0.0)))
    step = F.col("dplus_step_m").cast(GAIN_DECIMAL)
    rows = rows.withColumn("_S", F.sum(F.when(F.col(HOME), step).otherwise(zero)).over(run))
    has2 = same_key_lead(cr, k, F.col("time")).isNotNull()
    start = F.struct(
        F.col(POSITION).alias("g"), F.col("time").alias("t0"), has2.alias("has2"), F.col(HOME).alias("home"), F.col("_S").alias("s")
    )
    rows = rows.withColumn("_start", F.last(F.when(first, start), ignorenulls=True).over(run))
    rows = rows.withColumn("_nstarts", F.sum(F.when(F.col(HOME) & first, 1).otherwise(0)).over(run))

    # The windowed rows feed both the per-chunk carry and the output: store them once so
    # the windows run a single time.
    rows.where(F.col(HOME)).drop("_group").write.mode("overwrite").parquet(path)
    home = cr.rows.sparkSession.read.parquet(path)
    stats = home.groupBy(WINDOW_CHUNK).agg(
        F.sum(F.when(first, 1).otherwise(0)).alias("n_starts"),
        F.max(F.when(first, F.col("_start"))).alias("last_start"),
        F.sum(step).alias("total"),
    )
    stats.write.mode("overwrite").parquet(f"{path}-chunks")
    carry = _chunk_carry(cr.rows.sparkSession.read.parquet(f"{path}-chunks"), params.level_chunks)
    if cr.chunks <= params.level_chunks:
        carry = F.broadcast(carry)
    st = F.coalesce(F.col("_start"), F.col("start_in"))
    point_idx = F.col(POSITION) - st["g"]
    visible_home = F.col("_start").isNotNull() & F.col("_start")["home"]
    cum = F.when(visible_home, F.col("_S") - F.col("_start")["s"]).otherwise(F.col("gain_in") + F.col("_S"))
    elapsed = F.when(st["has2"], elapsed_seconds(st["t0"], F.col("time"))).otherwise(point_idx.cast("double"))
    res = (
        home.join(carry, WINDOW_CHUNK, "left")
        .withColumn("track_id", (F.col("starts_before") + F.col("_nstarts") - 1).cast("long"))
        .withColumn("point_idx", point_idx.cast("long"))
        .withColumn("dplus_cum_m", cum.cast("double"))
        .withColumn("time_s", elapsed)
        .withColumn("activity_short", short_activity(F.col("activity_type")))
        .withColumn("date", local_date(F.col("time"), params.local_zone))
    )
    return res.drop("_first", "_S", "_start", "_nstarts", "starts_before", "start_in", "gain_in", WINDOW_CHUNK, HOME)


def _chunk_carry(stats: DataFrame, level_chunks: int) -> DataFrame:
    """Per chunk: starts before it, the last group start before it, and that group's gain so far."""
    sums = stats.select(WINDOW_CHUNK, F.col("n_starts").alias("starts_before"), F.col("last_start").alias("start_in"), F.col("total").alias("gain_before"))
    before = carried(sums, {"starts_before": SUM, "start_in": LAST, "gain_before": SUM}, WINDOW_CHUNK, level_chunks)
    earlier = [F.coalesce(c, F.lit(0)).alias(c) for c in ("starts_before", "gain_before")]
    both = stats.join(before.select(WINDOW_CHUNK, "start_in", *earlier), WINDOW_CHUNK)
    # What the group that a chunk ends with has gained there, and the gain of all chunks up to then.
    open_group = F.struct((F.col("total") - F.col("last_start")["s"]).alias("own"), (F.col("gain_before") + F.col("total")).alias("upto"))
    last = carried(both.select(WINDOW_CHUNK, F.when(F.col("n_starts") > 0, open_group).alias("last")), {"last": LAST}, WINDOW_CHUNK, level_chunks)
    gain_in = F.col("last.own") + F.col("gain_before") - F.col("last.upto")
    return both.join(last, WINDOW_CHUNK).select(WINDOW_CHUNK, "starts_before", "start_in", gain_in.alias("gain_in"))
