"""The activity summary and its global figures: type list, filter bounds and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions import duration_hours
from trackspark.schemas import SUMMARY_COLUMNS


def summarize_activities(enriched: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per activity: longest running distance, smoothed gain, type, times and start.

    Distance is the largest ``distance_m``, so an activity made of several tracks reports its
    longest one. The start position takes the first non-null latitude and the first non-null
    longitude by ``point_idx``, each on its own. The aggregation combines map-side, so a huge
    activity does not load one task.
    """
    idx = F.col("point_idx")
    s = enriched.groupBy(*keys).agg(
        F.min("track_id").alias("track_id"),
        F.max("distance_m").alias("total_distance_m"),
        F.max("dplus_cum_m").alias("total_dplus_m"),
        F.min_by("activity_short", idx).alias("activity_type"),
        F.min("time").alias("time_debut"),
        F.max("time").alias("time_fin"),
        F.min_by("lat", F.when(F.col("lat").isNotNull(), idx)).alias("lat_start"),
        F.min_by("lon", F.when(F.col("lon").isNotNull(), idx)).alias("lon_start"),
    )
    s = s.withColumn("total_distance_km", F.col("total_distance_m") / 1000).withColumn(
        "duration_heures", duration_hours(F.col("time_debut"), F.col("time_fin"))
    )
    return s.select(*keys, *[c for c in SUMMARY_COLUMNS if c not in keys])


def activity_types(summary: DataFrame) -> DataFrame:
    """Distinct short types, numbered from 0 in order of their first ``track_id``."""
    firsts = summary.where(F.col("activity_type").isNotNull()).groupBy("activity_type").agg(F.min("track_id").alias("_first"))
    # One row per distinct type: a small table, ranked in one partition.
    return firsts.select(
        "activity_type", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("position")
    )


def filter_bounds(summary: DataFrame) -> DataFrame:
    """Default ranges of the distance, gain and duration filters: min to max + 1, and min to max."""
    return summary.agg(
        F.min("total_distance_km").alias("distance_km_min"),
        (F.max("total_distance_km") + 1).alias("distance_km_max"),
        F.min("total_dplus_m").alias("dplus_m_min"),
        (F.max("total_dplus_m") + 1).alias("dplus_m_max"),
        F.min("duration_heures").alias("duration_h_min"),
        F.max("duration_heures").alias("duration_h_max"),
    )


def overall_totals(summary: DataFrame) -> DataFrame:
    """Unfiltered count, kilometres and gain; empty sums are 0."""
    return summary.agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("total_dplus_m"), F.lit(0.0)).alias("total_dplus_m"),
    )
