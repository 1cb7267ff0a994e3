"""Scalar Column functions: parsing, geodesy, labels, time and formatting."""

from trackspark.functions.formatting import format_fixed
from trackspark.functions.labels import SHORT_LABELS, label_or, short_activity
from trackspark.functions.parsing import (
    base_name,
    decode_utf8,
    has_gpx_extension,
    last_number,
    parse_number,
    parse_time,
    repair_timestamps,
)
from trackspark.functions.timefn import duration_hours, elapsed_seconds, local_date, local_month

__all__ = [
    "SHORT_LABELS",
    "base_name",
    "decode_utf8",
    "duration_hours",
    "elapsed_seconds",
    "format_fixed",
    "has_gpx_extension",
    "label_or",
    "last_number",
    "local_date",
    "local_month",
    "parse_number",
    "parse_time",
    "repair_timestamps",
    "short_activity",
]
