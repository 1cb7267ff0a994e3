"""Typing of the nine-column point export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.functions import parse_number, parse_time
from trackspark.schemas import POINT_NUMBERS


def coerce_points(raw: DataFrame) -> DataFrame:
    """Type the text columns of the point export: lenient numbers and times, bad values null.

    ``activity_type`` becomes null when empty, otherwise it is kept as written; ``line_no``
    and ``file_name`` pass through. Repeated lines stay separate rows.
    """
    return raw.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.col("file_name"),
        F.nullif(F.col("activity_type"), F.lit("")).alias("activity_type"),
        *[parse_number(F.col(c).cast("string")).alias(c) for c in POINT_NUMBERS],
        parse_time(F.col("time").cast("string")).alias("time"),
    )
