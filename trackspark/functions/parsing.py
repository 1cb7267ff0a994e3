"""Lenient parsing of text fields: numbers, times, file names and document bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Words such as 'nan', 'inf' or 'abc' do not match and so read as null.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date with a clock time, whose seconds and offset may be missing.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# The malformed suffix some exporters write: an offset followed by 'Z', e.g. '+02:00Z'.
OFFSET_Z_PATTERN = r"\+[0-9]{2}:[0-9]{2}Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number (after trimming) is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_time(c: Column | str) -> Column:
    """ISO 8601 text to a UTC timestamp; offsets are applied, no zone means UTC, bad text is null.

    Relies on a UTC session (see ``trackspark.session.use_utc``) for zoneless text.
    """
    t = F.trim(_col(c))
    with_seconds = F.regexp_replace(t, r"^(.{10}[T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])", "$1:00")
    return F.when(t.rlike(TIME_PATTERN), F.try_to_timestamp(with_seconds))


def repair_timestamps(text: Column | str) -> Column:
    """Replace every '+HH:MMZ' with 'Z', dropping the offset, so the time reads as UTC."""
    return F.regexp_replace(_col(text), OFFSET_Z_PATTERN, "Z")


def count_repairs(text: Column | str) -> Column:
    """Number of '+HH:MMZ' occurrences that ``repair_timestamps`` replaces."""
    return F.regexp_count(_col(text), F.lit(OFFSET_Z_PATTERN))


def base_name(path: Column | str) -> Column:
    """Last '/' component of a path, case kept."""
    return F.substring_index(_col(path), "/", -1)


def has_gpx_extension(path: Column | str) -> Column:
    """True when the name ends in '.gpx' in any letter case."""
    return F.lower(_col(path)).endswith(F.lit(".gpx"))


def decode_utf8(content: Column | str) -> Column:
    """Bytes to text as UTF-8 with a leading byte-order mark dropped; null if not valid UTF-8."""
    raw = _col(content).cast("string")
    return F.when(F.is_valid_utf8(raw), F.regexp_replace(raw, r"^\x{FEFF}", ""))


def last_number(values: Column) -> Column:
    """Last element of an array of strings that reads as a number, as a double; null if none."""
    nums = F.filter(values, lambda v: F.trim(v).rlike(DECIMAL_PATTERN))
    return F.try_element_at(nums, F.lit(-1)).try_cast("double")
