"""Dashboard reports over selected activities: KPIs, type shares, histograms and top lists.

Per-filter counts and sums take the totals of ``selection_totals``, other per-filter reports the
(filter, activity) pairs of ``select_for_filters``; the single-selection versions take the summary rows of one filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions import format_fixed


def kpis(selected: DataFrame) -> DataFrame:
    """Count, kilometres, gain and hours of one selection; sums over nothing are 0."""
    return selected.agg(*_kpi_aggs())


def _kpi_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("total_dplus_m"), F.lit(0.0)).alias("total_dplus_m"),
        F.coalesce(F.sum("duration_heures"), F.lit(0.0)).alias("total_hours"),
    ]


def type_totals(selected: DataFrame) -> DataFrame:
    """Per short type: activities, kilometres, gain and hours."""
    return selected.groupBy("activity_type").agg(*_kpi_aggs())


def filter_kpis(filters: DataFrame, totals: DataFrame) -> DataFrame:
    """KPIs for every filter, zeros for filters that select nothing. ``totals``: see ``filters.selection_totals``."""
    sums = {"activities": "activities", "total_distance_km": "total_km", "total_dplus_m": "total_dplus_m", "duration_heures": "total_hours"}
    per = totals.groupBy("filter_id").agg(*(F.sum(c).alias(name) for c, name in sums.items()))
    return filters.select("filter_id").join(per, "filter_id", "left").select(
        "filter_id",
        F.coalesce(F.col("activities"), F.lit(0)).cast("long").alias("activities"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("total_km", "total_dplus_m", "total_hours")],
    )


def kpi_text(kpi: DataFrame) -> DataFrame:
    """KPIs as printed: the count, kilometres and hours to one decimal, gain to none."""
    return kpi.select(
        "filter_id",
        F.col("activities").cast("string").alias("activities_text"),
        format_fixed(F.col("total_km"), 1).alias("km_text"),
        format_fixed(F.col("total_dplus_m"), 0).alias("dplus_text"),
        format_fixed(F.col("total_hours"), 1).alias("hours_text"),
    )


def type_counts(totals: DataFrame) -> DataFrame:
    """Per filter and short type: count and position, most frequent first, ties by name."""
    c = totals.select("filter_id", "activity_type", F.col("activities").alias("count"))
    w = Window.partitionBy("filter_id").orderBy(F.desc("count"), F.asc("activity_type"))
    return c.withColumn("position", F.row_number().over(w).cast("int"))


def type_shares(counts: DataFrame) -> DataFrame:
    """Each type's share of its filter's selected activities."""
    total = F.sum("count").over(Window.partitionBy("filter_id"))
    return counts.select("filter_id", "activity_type", "count", (F.col("count") / total).alias("share"))


def histogram(selected: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Per filter, equal-width bins over the selection's own [min, max]; the maximum falls in the last bin.

    Empty bins are kept; when min equals max there is one bin 0 holding everything.
    """
    x = F.col(value)
    rng = selected.groupBy("filter_id").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    idx = F.when(hi > lo, F.least(F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = selected.join(rng, "filter_id").groupBy("filter_id", idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("filter_id", "_lo", "_hi", F.explode(
        F.when(hi > lo, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))).alias("bin"))
    b = F.col("bin")
    return grid.join(counts, ["filter_id", "bin"], "left").select(
        "filter_id", b.cast("int").alias("bin"),
        F.when(hi > lo, lo + b * (hi - lo) / F.lit(float(bins))).otherwise(lo).alias("bin_lo"),
        F.when(hi > lo, lo + (b + 1) * (hi - lo) / F.lit(float(bins))).otherwise(lo).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def longest_order() -> list[Column]:
    """Longest first; equal distances by ascending track_id."""
    return [F.col("total_distance_km").desc_nulls_last(), F.col("track_id").asc()]


def top_n(rows: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank from 1 (all rows if fewer).

    ``orderBy().limit()`` plans as a distributed top-k; only ``n`` rows are ranked at the end.
    """
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(rows: DataFrame, group: str, limit: Column, order: list[Column], salt_buckets: int = 64,
                  salt_col: str = "file_name", rank_fn=F.row_number) -> DataFrame:
    """Rows ranked within each ``group`` by ``order``, keeping those with rank <= ``limit``.

    Two phases: rank within (group, salt) and keep the local winners, then rank the few
    survivors per group. A group holding most rows is thereby spread over ``salt_buckets``
    tasks. Works for ``row_number`` and for ``rank`` (ties share a rank): a row's global
    rank is never below its rank within its salt bucket.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    cand = rows.withColumn("_salt", salt).withColumn("_r", rank_fn().over(w1)).where(F.col("_r") <= limit)
    w2 = Window.partitionBy(group).orderBy(*order)
    return cand.withColumn("rank", rank_fn().over(w2).cast("int")).where(F.col("rank") <= limit).drop("_salt", "_r")
