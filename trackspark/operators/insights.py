"""Analyses beyond the dashboard: data quality, maps, trends, rankings and sensitivity.

Ordered per-file analyses (previous line, next line, rolling medians) run on the chunked
ordered scan, so a file holding a large share of all lines is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions import grid_cell, local_month, short_activity
from trackspark.operators.enrich import GAIN_DECIMAL, activity_order, order_and_chunk, smoothing_half_width
from trackspark.operators.ordered import HOME, POSITION, group_starts, median_of
from trackspark.operators.reports import top_per_group
from trackspark.params import EnrichParams

POINT_VALUE_COLUMNS = ["file_name", "activity_type", "lat", "lon", "altitude_m", "distance_m", "dplus_m_cum", "speed_kmh", "time"]


def _line_order() -> list[Column]:
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def points_quality(points: DataFrame, work_path: str, params: EnrichParams = EnrichParams()) -> DataFrame:
    """Per file: lines, bad positions, missing altitude and time, repeated lines, backward time steps."""
    cr = order_and_chunk(points, work_path, ["file_name"], ["line_no"], _line_order(), 1, 0, params)
    w = cr.window
    k = F.col("file_name")
    prev_time = F.when(F.lag("file_name").over(w) == k, F.lag("time").over(w))
    rows = cr.rows.withColumn("_back", F.coalesce(F.col("time") < prev_time, F.lit(False))).where(F.col(HOME))
    per = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), 1)).alias("bad_position"),
        F.count(F.when(F.col("altitude_m").isNull(), 1)).alias("missing_altitude"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("missing_time"),
        F.count(F.when(F.col("_back"), 1)).alias("backward_steps"),
        F.min("line_no").alias("line_from"),
        F.max("line_no").alias("line_to"),
    )
    # A line repeats when an earlier line has equal values in every column but line_no.
    repeats = points.groupBy(*POINT_VALUE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_extra")).groupBy("file_name").agg(
        F.sum("_extra").alias("repeated_lines"))
    return per.join(repeats, "file_name", "left").select(
        "file_name", "lines", "bad_position", "missing_altitude", "missing_time",
        F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines"), "backward_steps", "line_from", "line_to",
    )


def merged_tracks(points: DataFrame, work_path: str, params: EnrichParams = EnrichParams()) -> DataFrame:
    """Files whose running distance restarts in line order: pieces, longest and summed km.

    Within a piece distance never falls, so each piece's largest value is its last line;
    summing those needs only the next line, not a per-piece grouping.
    """
    kept = points.where(F.col("distance_m").isNotNull())
    cr = order_and_chunk(kept, work_path, ["file_name"], ["line_no"], _line_order(), 1, 1, params)
    w = cr.window
    k = F.col("file_name")
    d = F.col("distance_m")
    prev_d = F.when(F.lag("file_name").over(w) == k, F.lag("distance_m").over(w))
    next_same = F.coalesce(F.lead("file_name").over(w) == k, F.lit(False))
    piece_end = ~next_same | (F.lead("distance_m").over(w) < d)
    rows = cr.rows.withColumn("_restart", F.coalesce(d < prev_d, F.lit(False))).withColumn("_end", piece_end).where(F.col(HOME))
    per = rows.groupBy("file_name").agg(
        F.count(F.when(F.col("_restart"), 1)).alias("restarts"),
        F.max("distance_m").alias("_longest"),
        F.sum(F.when(F.col("_end"), d.cast(GAIN_DECIMAL))).alias("_summed"),
    )
    return per.where(F.col("restarts") > 0).select(
        "file_name", (F.col("restarts") + 1).cast("long").alias("pieces"), (F.col("_longest") / 1000).alias("longest_km"),
        (F.col("_summed").cast("double") / 1000).alias("summed_km"),
    )


def _within(key: Column, half: int):
    """Predicate on collected neighbours: same key, a value, and at most ``half`` positions away."""
    return lambda e: e["k"].eqNullSafe(key) & e["v"].isNotNull() & (F.abs(e["g"] - F.col(POSITION)) <= half)


def gain_by_window(points: DataFrame, work_path: str, windows: tuple[int | None, ...] = (None, 3, 5, 7, 9),
                   params: EnrichParams = EnrichParams()) -> DataFrame:
    """Per activity, the total smoothed gain for several median window widths.

    The neighbours within the widest window are collected once per row; each narrower
    median keeps those within its own distance in the total order, which equals its frame.
    """
    halves = [smoothing_half_width(x) for x in windows]
    top = max(halves)
    cr = order_and_chunk(points, work_path, ["file_name"], ["line_no"], activity_order(["file_name"], ["line_no"]),
                         top + 1, max(top, 1), params)
    w = cr.window
    k = F.col("file_name")
    rows = cr.rows.withColumn("_first", group_starts(cr, k))
    if top:
        frame = w.rowsBetween(-top, top)
        rows = rows.withColumn("_near", F.collect_list(F.struct(k.alias("k"), F.col("altitude_m").alias("v"),
                                                                F.col(POSITION).alias("g"))).over(frame))
    names = []
    for x, h in zip(windows, halves):
        name = "gain_raw" if x is None else f"gain_w{x}"
        sm = f"_sm_{name}"
        if h:
            kept = F.filter("_near", _within(k, h))
            rows = rows.withColumn(sm, median_of(F.transform(kept, lambda e: e["v"])))
        else:
            rows = rows.withColumn(sm, F.col("altitude_m"))
        rise = F.col(sm) - F.lag(sm).over(w)
        rows = rows.withColumn(name, F.when(~F.col("_first") & (rise > F.lit(params.gain_eps_m)), rise).otherwise(F.lit(0.0)))
        names.append(name)
    home = rows.where(F.col(HOME))
    return home.groupBy("file_name").agg(*[F.sum(F.col(n).cast(GAIN_DECIMAL)).cast("double").alias(n) for n in names])


def short_labels(points: DataFrame) -> DataFrame:
    """Per raw type (null and '' together): its short label, lines and distinct files."""
    raw = F.nullif(F.col("activity_type"), F.lit(""))
    return points.groupBy(raw.alias("raw_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("activities")
    ).select("raw_type", short_activity(F.col("raw_type")).alias("short_label"), "lines", "activities")


def point_heatmap(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """GPS points and distinct files per grid cell."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(grid_cell(F.col("lat"), cells_per_degree).alias("lat_cell"),
                           grid_cell(F.col("lon"), cells_per_degree).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("file_name").alias("activities"))


def start_heatmap(summary: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Activities and kilometres per grid cell of start positions."""
    located = summary.where(F.col("lat_start").isNotNull() & F.col("lon_start").isNotNull())
    return located.groupBy(grid_cell(F.col("lat_start"), cells_per_degree).alias("lat_cell"),
                           grid_cell(F.col("lon_start"), cells_per_degree).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("activities"), F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_km"))


def distance_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: exact count and approximate 10th, 50th and 90th distance percentiles (rank error 1/accuracy)."""
    q = F.percentile_approx("total_distance_km", [0.1, 0.5, 0.9], accuracy)
    per = summary.where(F.col("total_distance_km").isNotNull()).groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("activities"), q.alias("_q"))
    return per.select("activity_type", "activities", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def visited_cells(enriched: DataFrame, cells_per_degree: int = 100, rsd: float = 0.01) -> DataFrame:
    """Per short type: exact point count and a HyperLogLog estimate of distinct grid cells."""
    located = enriched.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cell = F.xxhash64(grid_cell(F.col("lat"), cells_per_degree), grid_cell(F.col("lon"), cells_per_degree))
    return located.groupBy("activity_short").agg(
        F.count(F.lit(1)).alias("points"), F.approx_count_distinct(cell, rsd).cast("double").alias("cells_estimate"))


def monthly_trends(summary: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Per local calendar month and type: activities, km, gain and hours."""
    timed = summary.where(F.col("time_debut").isNotNull())
    return timed.groupBy(local_month(F.col("time_debut"), zone).alias("month"), "activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(a) for c, a in
          (("total_distance_km", "total_km"), ("total_dplus_m", "total_dplus_m"), ("duration_heures", "total_hours"))],
    )


def activity_calendar(enriched: DataFrame) -> DataFrame:
    """Per local date: activities with a point that day, and points."""
    return enriched.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count_distinct("file_name").alias("activities"), F.count(F.lit(1)).alias("points"))


def distance_leaderboard(summary: DataFrame, n: int = 10) -> DataFrame:
    """Per type, activities ranked by distance with ties sharing a rank, rank <= n."""
    rows = summary.where(F.col("total_distance_km").isNotNull())
    top = top_per_group(rows, "activity_type", F.lit(n), [F.col("total_distance_km").desc()], rank_fn=F.rank)
    return top.select("activity_type", "rank", "file_name", "track_id", "total_distance_km", "total_dplus_m", "time_debut")


def untimed(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """Activities without any readable time, with their point counts."""
    counts = enriched.groupBy("file_name").agg(F.count(F.lit(1)).alias("points"))
    return summary.where(F.col("duration_heures").isNull()).join(counts, "file_name").select(
        "file_name", "track_id", "activity_type", "points", "total_distance_km", "total_dplus_m")


def speed_profile(enriched: DataFrame, summary: DataFrame, stop_below_kmh: float = 1.0) -> DataFrame:
    """Per activity, its points, those that move, and exact 10th, 50th and 90th percentiles of their speed.

    Points are first counted by speed, of which there are few, so a huge activity does not load one task.
    """
    counts = enriched.groupBy("file_name", "speed_kmh").agg(F.count(F.lit(1)).alias("n"))
    moving = F.col("speed_kmh") >= stop_below_kmh
    speeds = F.percentile(F.when(moving, F.col("speed_kmh")), [0.1, 0.5, 0.9], F.col("n")).alias("q")
    per = counts.groupBy("file_name").agg(F.sum("n").alias("points"), F.coalesce(F.sum(F.when(moving, F.col("n"))), F.lit(0)).alias("moving_points"), speeds)
    quantiles = [F.col("q")[k].alias(name) for k, name in enumerate(("q10_kmh", "q50_kmh", "q90_kmh"))]
    return summary.join(per, "file_name").select("file_name", "track_id", "activity_type", "points", "moving_points", *quantiles)
