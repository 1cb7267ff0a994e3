"""Point metrics computed at ingest: per-track cumulative distance, raw gain and speed.

A point's predecessor is the previous point of its segment. Windows are partitioned by
(document, track), so the largest group is one track of one document, never a user or a
file name shared by many documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions import elapsed_seconds, ground_distance_m
from trackspark.params import IngestParams
from trackspark.schemas import INGESTED_COLUMNS


def measure_fixes(fixes: DataFrame, params: IngestParams = IngestParams()) -> DataFrame:
    """Turn parsed fixes into the point table.

    step: ground distance to the predecessor, kept if 0 <= step < ``max_jump_m`` else 0
    (0 without predecessor); distance_m: running sum of steps over the track, across
    segments; dplus_m_cum: running sum of positive elevation changes where both elevations
    exist; speed_kmh: the sensor reading (x3.6 below ``sensor_kmh_cutoff``), or when it is
    missing or 0, step / seconds since the predecessor x 3.6 for a positive gap, else 0.
    Altitude, distance, gain and speed are rounded to 2 decimals after summing.
    """
    w = Window.partitionBy("source_path", "track_idx").orderBy("segment_idx", "point_seq")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_prev = F.coalesce(F.lag("segment_idx").over(w) == F.col("segment_idx"), F.lit(False))

    def prev(c: str):
        return F.when(has_prev, F.lag(c).over(w))

    raw_step = ground_distance_m(prev("lat"), prev("lon"), F.col("lat"), F.col("lon"), params.radius_m)
    step = F.when(has_prev & (raw_step >= 0) & (raw_step < F.lit(params.max_jump_m)), raw_step).otherwise(F.lit(0.0))
    rise = F.col("ele") - prev("ele")
    gain = F.when(rise > 0, rise).otherwise(F.lit(0.0))
    v = F.col("sensor_speed")
    sensor_kmh = F.when(v < F.lit(params.sensor_kmh_cutoff), v * 3.6).otherwise(v)
    dt = elapsed_seconds(prev("time"), F.col("time"))
    derived = F.when(dt > 0, F.col("_step") / dt * 3.6)
    speed = F.when(v.isNotNull() & (v != 0), sensor_kmh).otherwise(F.coalesce(derived, F.lit(0.0)))
    out = (
        fixes.withColumn("_step", step)
        .withColumn("_gain", gain)
        .withColumn("distance_m", F.round(F.sum("_step").over(running), 2))
        .withColumn("dplus_m_cum", F.round(F.sum("_gain").over(running), 2))
        .withColumn("speed_kmh", F.round(speed, 2))
        .withColumn("altitude_m", F.round(F.col("ele"), 2))
    )
    return out.select(INGESTED_COLUMNS)


def as_export_lines(points: DataFrame) -> DataFrame:
    """Ingested points as export lines for enrichment: an empty type becomes null.

    Line order is (source_path, track_idx, segment_idx, point_seq), which the enrichment
    uses as its tie-break in place of a line number.
    """
    return points.withColumn("activity_type", F.nullif(F.col("activity_type"), F.lit("")))


EXPORT_ORDER = ("source_path", "track_idx", "segment_idx", "point_seq")
