"""Bounds on what one task holds: broadcast tables and Arrow batches of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many narrow rows are sent to every task.
BROADCAST_ROWS = 250_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows; otherwise a join shuffles both sides.

    Counts the table, so it should be stored or cheap to compute.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def small_batches(table: DataFrame, size: str = "4m") -> DataFrame:
    """``table`` itself, after setting the session to hand rows to Python in batches of about ``size``.

    Texts vary in length by orders of magnitude, so a fixed number of rows would not bound a batch.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return table
