"""Display text of figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(c: Column, decimals: int) -> Column:
    """A number with exactly ``decimals`` decimals, no thousands separators, rounded on its exact value."""
    return F.call_function("format_number", c, F.lit("0." + "0" * decimals if decimals else "0"))
