"""Route drill-down: points of the chosen activities and one ordered polyline per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_id(file_name: str = "file_name", track_id: str = "track_id"):
    """Route id: file name, '_', track id."""
    return F.concat_ws("_", F.col(file_name), F.col(track_id).cast("string"))


def route_points(enriched: DataFrame, top: DataFrame) -> DataFrame:
    """Every enriched point of the activities in ``top``, with their totals and short type.

    ``top`` is a top-N list (N rows at most), so it is broadcast; the single inner join is both
    the key filter and the attachment of totals. Display order: file, track, time.
    """
    keys = top.select("file_name", "track_id", "total_distance_km", "total_dplus_m", "activity_type")
    pts = enriched.select("file_name", "track_id", "point_idx", "lat", "lon", "time")
    return (
        pts.join(F.broadcast(keys), ["file_name", "track_id"])
        .select(trace_id().alias("trace_id"), "file_name", "track_id", "point_idx", "lat", "lon", "time",
                "total_distance_km", "total_dplus_m", "activity_type")
        .orderBy("file_name", "track_id", F.col("time").asc_nulls_last(), "point_idx")
    )


def route_polylines(points: DataFrame, piece_points: int = 100_000) -> DataFrame:
    """One row per trace: its (lat, lon) pairs by ``point_idx``, nulls kept, and their count.

    Points are first gathered into ordered pieces of ``piece_points`` consecutive indexes in
    parallel, and the pieces of a trace are then joined in order, so no single task sorts a
    whole long route.
    """
    pieces = points.groupBy("trace_id", F.floor(F.col("point_idx") / piece_points).alias("_piece")).agg(
        F.array_sort(F.collect_list(F.struct("point_idx", "lat", "lon"))).alias("_pts"))
    lines = pieces.groupBy("trace_id").agg(F.array_sort(F.collect_list(F.struct("_piece", "_pts"))).alias("_pieces"))
    flat = F.flatten(F.transform("_pieces", lambda p: p["_pts"]))
    lines = lines.select("trace_id", F.transform(flat, lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("points"))
    info = points.select("trace_id", "file_name", "track_id", "activity_type", "total_distance_km", "total_dplus_m").dropDuplicates(["trace_id"])
    return info.join(lines, "trace_id").select(
        "trace_id", "file_name", "track_id", "activity_type", "total_distance_km", "total_dplus_m",
        F.size("points").cast("long").alias("n_points"), "points",
    )
