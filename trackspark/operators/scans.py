"""Running values over one total order of all rows, without a task that sees them all.

Rows are cut into chunks by position. A window gives the running value inside each chunk, and what earlier chunks
contribute comes from a table with one row per chunk. That table is scanned in the same way, so it may grow, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackspark.operators.ordered import POSITION

#: How to combine values: a sum, the last non-null value up to a row, or the last one before it.
SUM, LAST, BEFORE = "sum", "last", "before"


def _over(kind: str, value: Column, order: WindowSpec, last_row: int) -> Column:
    frame = order.rowsBetween(Window.unboundedPreceding, last_row)
    return F.sum(value).over(frame) if kind == SUM else F.last(value, ignorenulls=True).over(frame)


def _join(kind: str, earlier: Column, own: Column) -> Column:
    return F.coalesce(earlier, F.lit(0)) + F.coalesce(own, F.lit(0)) if kind == SUM else F.coalesce(own, earlier)


def carried(totals: DataFrame, kinds: dict[str, str], key: str, rows: int) -> DataFrame:
    """For each row of ``totals``, in the order of ``key``, what all rows before it add up to."""
    if totals.count() <= rows:
        order = Window.orderBy(key)
        return totals.select(key, *(_over(kind, F.col(c), order, -1).alias(c) for c, kind in kinds.items()))
    upper, order = f"{key}_", Window.partitionBy(f"{key}_").orderBy(key)
    grouped = totals.withColumn(upper, F.floor(F.col(key) / rows))
    earlier = carried(_totals(grouped, {c: F.col(c) for c in kinds}, kinds, upper, key), kinds, upper, rows)
    inside = grouped.select(key, upper, *(_over(kind, F.col(c), order, -1).alias(c) for c, kind in kinds.items()))
    earlier = earlier.select(upper, *(F.col(c).alias(f"{c}_") for c in kinds))
    return inside.join(earlier, upper).select(key, *(_join(kind, F.col(f"{c}_"), F.col(c)).alias(c) for c, kind in kinds.items()))


def _totals(rows: DataFrame, values: dict[str, Column], kinds: dict[str, str], key: str, order: str) -> DataFrame:
    sums = (F.sum(values[c]) if kind == SUM else F.max_by(values[c], F.when(values[c].isNotNull(), F.col(order))) for c, kind in kinds.items())
    return rows.groupBy(key).agg(*(x.alias(c) for c, x in zip(kinds, sums)))


def running(rows: DataFrame, values: dict[str, tuple[str, Column]], chunk_rows: int = 20_000, level_rows: int = 100_000) -> DataFrame:
    """Add a running value for each entry name: (kind, column) of ``values``, in the order of the position ``g``.

    ``rows`` come from ``ordered.positioned``. They are read twice, so they should be stored or cheap to compute.
    """
    kinds, columns = ({c: x[k] for c, x in values.items()} for k in (0, 1))
    chunked = rows.withColumn("_chunk", F.floor(F.col(POSITION) / chunk_rows))
    order = Window.partitionBy("_chunk").orderBy(POSITION)
    earlier = carried(_totals(chunked, columns, kinds, "_chunk", POSITION), kinds, "_chunk", level_rows)
    earlier = earlier.select("_chunk", *(F.col(c).alias(f"_earlier_{c}") for c in kinds))
    own = [_over(kind, columns[c], order, -1 if kind == BEFORE else 0).alias(f"_own_{c}") for c, kind in kinds.items()]
    joined = chunked.select("*", *own).join(earlier, "_chunk", "left")
    return joined.select(*rows.columns, *(_join(kind, F.col(f"_earlier_{c}"), F.col(f"_own_{c}")).alias(c) for c, kind in kinds.items()))
