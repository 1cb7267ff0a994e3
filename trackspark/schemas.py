"""Column lists and Spark schemas of the pipeline's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine columns of the point export, in file order.
POINT_COLUMNS = ["file_name", "activity_type", "lat", "lon", "altitude_m", "distance_m", "dplus_m_cum", "speed_kmh", "time"]

# Numeric columns of the point export.
POINT_NUMBERS = ["lat", "lon", "altitude_m", "distance_m", "dplus_m_cum", "speed_kmh"]

TYPED_POINTS = StructType(
    [StructField("line_no", LongType()), StructField("file_name", StringType()), StructField("activity_type", StringType())]
    + [StructField(c, DoubleType()) for c in POINT_NUMBERS]
    + [StructField("time", TimestampType())]
)

ENRICHED = StructType(
    TYPED_POINTS.fields
    + [
        StructField("track_id", LongType()),
        StructField("point_idx", LongType()),
        StructField("altitude_smooth_m", DoubleType()),
        StructField("distance_step_m", DoubleType()),
        StructField("dplus_step_m", DoubleType()),
        StructField("dplus_cum_m", DoubleType()),
        StructField("time_s", DoubleType()),
        StructField("activity_short", StringType()),
        StructField("date", DateType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

SUMMARY = StructType(
    [
        StructField("file_name", StringType()),
        StructField("track_id", LongType()),
        StructField("total_distance_m", DoubleType()),
        StructField("total_dplus_m", DoubleType()),
        StructField("activity_type", StringType()),
        StructField("time_debut", TimestampType()),
        StructField("time_fin", TimestampType()),
        StructField("lat_start", DoubleType()),
        StructField("lon_start", DoubleType()),
        StructField("total_distance_km", DoubleType()),
        StructField("duration_heures", DoubleType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

# One row per GPS fix read from a GPX document, in document order.
FIX_COLUMNS = ["source_path", "file_name", "track_idx", "segment_idx", "point_seq", "activity_type", "lat", "lon", "ele", "time", "sensor_speed"]

# The measured point table written by the GPX ingest.
INGESTED_COLUMNS = [
    "source_path", "file_name", "track_idx", "segment_idx", "point_seq", "activity_type",
    "lat", "lon", "altitude_m", "distance_m", "dplus_m_cum", "speed_kmh", "time",
]

# GPX tree as read by from_xml. Leaf values stay text so one bad value cannot spoil a
# document; extensions stay raw XML for the speed lookup.
_POINT = StructType(
    [StructField("_lat", StringType()), StructField("_lon", StringType()), StructField("ele", StringType()),
     StructField("time", StringType()), StructField("extensions", StringType())]
)
GPX_DOCUMENT = StructType(
    [
        StructField("trk", ArrayType(StructType([
            StructField("type", StringType()),
            StructField("trkseg", ArrayType(StructType([StructField("trkpt", ArrayType(_POINT))]))),
        ]))),
        StructField("wpt", ArrayType(StringType())),
        StructField("_corrupt_record", StringType()),
    ]
)

ARCHIVE_MEMBER = StructType(
    [
        StructField("archive_path", StringType()),
        StructField("opens", BooleanType()),
        StructField("member_name", StringType()),
        StructField("is_dir", BooleanType()),
        StructField("is_gpx", BooleanType()),
        StructField("size", LongType()),
        StructField("content", BinaryType()),
    ]
)

FILTER_STATE = StructType(
    [
        StructField("filter_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("activity_types", ArrayType(StringType())),
        StructField("distance_km_min", DoubleType()),
        StructField("distance_km_max", DoubleType()),
        StructField("dplus_m_min", DoubleType()),
        StructField("dplus_m_max", DoubleType()),
        StructField("duration_h_min", DoubleType()),
        StructField("duration_h_max", DoubleType()),
        StructField("map_points", IntegerType()),
        StructField("trace_limit", IntegerType()),
    ]
)
