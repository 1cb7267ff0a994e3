"""Time arithmetic on UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(ts: Column, zone: str = "Europe/Paris") -> Column:
    """Calendar date of a UTC instant in ``zone``, daylight saving included (UTC session)."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_month(ts: Column, zone: str = "Europe/Paris") -> Column:
    """First day of the calendar month of a UTC instant in ``zone``."""
    return F.trunc(local_date(ts, zone), "month")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def duration_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end``, pauses included; null if either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
