"""Dashboard filters: a type set and closed ranges on distance, gain and duration.

A single filter becomes one Column predicate. For a table of saved filters, lists of selected
activities come from an equi-join on (type, distance bucket) followed by the exact range tests.
Counts and sums come from totals over a grid of the measures, without a row per selected activity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.operators.summary import filter_bounds

SELECTED_COLUMNS = [
    "filter_id", "file_name", "track_id", "activity_type", "total_distance_km", "total_dplus_m", "duration_heures",
    "lat_start", "lon_start",
]


@dataclass(frozen=True)
class FilterState:
    """One dashboard selection. ``types`` None means every type on offer."""

    types: tuple[str, ...] | None
    distance_km: tuple[float | None, float | None]
    dplus_m: tuple[float | None, float | None]
    duration_h: tuple[float | None, float | None]

    def predicate(self) -> Column:
        """AND of the four conditions; a null value fails its range, an empty type set selects nothing."""
        if self.types is None:
            # The types on offer are exactly the non-null types of the summary.
            typ = F.col("activity_type").isNotNull()
        elif self.types:
            typ = F.col("activity_type").isin(list(self.types))
        else:
            typ = F.lit(False)
        return (
            typ
            & _between(F.col("total_distance_km"), *self.distance_km)
            & _between(F.col("total_dplus_m"), *self.dplus_m)
            & _between(F.col("duration_heures"), *self.duration_h)
        )


def _between(c: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(False)
    return F.coalesce(c.between(F.lit(float(lo)), F.lit(float(hi))), F.lit(False))


def default_filter(summary: DataFrame) -> FilterState:
    """The selection before any user input: every type and the full ranges of ``filter_bounds``."""
    b = filter_bounds(summary).first()
    return FilterState(
        None, (b["distance_km_min"], b["distance_km_max"]), (b["dplus_m_min"], b["dplus_m_max"]),
        (b["duration_h_min"], b["duration_h_max"]),
    )


def filter_activities(summary: DataFrame, state: FilterState) -> DataFrame:
    """Summary rows passing one filter."""
    return summary.where(state.predicate())


def located(summary: DataFrame) -> DataFrame:
    """Rows with both start coordinates."""
    return summary.where(F.col("lat_start").isNotNull() & F.col("lon_start").isNotNull())


def _filter_types(filters: DataFrame) -> DataFrame:
    """One row per filter and distinct chosen type."""
    return filters.select("*", F.explode(F.array_distinct("activity_types")).alias("activity_type")).drop("activity_types")


#: The measures that filters limit, with the columns that hold each range.
RANGES = {
    "total_distance_km": ("distance_km_min", "distance_km_max"),
    "total_dplus_m": ("dplus_m_min", "dplus_m_max"),
    "duration_heures": ("duration_h_min", "duration_h_max"),
}


def _splits(values: DataFrame, columns: list[str], buckets: int) -> dict[str, list[float]]:
    """Edges that cut each column into at most ``buckets`` buckets of about as many rows, whatever its values are."""
    probabilities = [k / buckets for k in range(1, buckets)]
    found = values.approxQuantile(columns, probabilities, 0.25 / buckets) if probabilities else [[] for _ in columns]
    return {c: [float("-inf"), *(sorted(set(x)) or [0.0]), float("inf")] for c, x in zip(columns, found)}


def _bucketed(df: DataFrame, splits: dict[str, list[float]], names: dict[str, str]) -> DataFrame:
    """Add the bucket of each column in ``names`` (column: new name); the splits are those of the measure it belongs to."""
    pairs = [(c, out, splits[c]) for c, out in names.items()]
    step = Bucketizer(splitsArray=[x[2] for x in pairs], inputCols=[x[0] for x in pairs], outputCols=[x[1] for x in pairs], handleInvalid="keep")
    return step.transform(df)


def _measured(summary: DataFrame) -> DataFrame:
    """Activities that a filter can select: those with a type and all three measures."""
    return summary.where(" AND ".join(f"{c} IS NOT NULL" for c in ("activity_type", *RANGES)))


def _by_distance(filters: DataFrame, splits: dict[str, list[float]], bucket: str) -> DataFrame:
    """One row per filter, chosen type and distance bucket that the filter's range touches."""
    low, high = RANGES["total_distance_km"]
    edges = splits["total_distance_km"]
    f = _filter_types(filters).where(" AND ".join(f"{lo} <= {hi}" for lo, hi in RANGES.values()))
    f = _bucketed(f, {low: edges, high: edges}, {low: "_from", high: "_to"})
    return f.withColumn(bucket, F.explode(F.sequence(F.col("_from").cast("int"), F.col("_to").cast("int")).cast("array<double>"))).drop("_from", "_to")


def _passes() -> Column:
    """All three exact range tests."""
    return reduce(and_, (F.col(c).between(F.col(lo), F.col(hi)) for c, (lo, hi) in RANGES.items()))


def select_for_filters(summary: DataFrame, filters: DataFrame, buckets: int = 64) -> DataFrame:
    """All (filter, activity) pairs where the activity passes every condition of the filter.

    Activities join filters on type and on a distance bucket the filter's range touches;
    the exact closed-range tests follow. Buckets hold about as many activities each, so an
    activity of absurd length adds nothing to the work. Rows carry the activity's summary values.
    """
    s = _measured(summary)
    splits = _splits(s, ["total_distance_km"], buckets)
    joined = _bucketed(s, splits, {"total_distance_km": "_b"}).join(_by_distance(filters, splits, "_b"), ["activity_type", "_b"])
    return joined.where(_passes()).select(SELECTED_COLUMNS)


def selection_totals(summary: DataFrame, filters: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per filter and short type with selected activities: their number, sums of the measures, and whether one is located.

    Activities are added up once per cell of a grid over type, distance, gain and duration. A filter takes the totals
    of the cells that lie inside its ranges, and only activities of the cells that its ranges cut are tested one by
    one. ``buckets`` per measure: by default their number grows with the activities so that both parts stay small.
    """
    s = _measured(summary)
    buckets = buckets or min(200, max(2, round((2 * s.count()) ** 0.25)))
    cell = {c: f"_cell{k}" for k, c in enumerate(RANGES)}
    splits = _splits(s, list(RANGES), buckets)
    s = _bucketed(s, splits, cell)
    keys = ["activity_type", *cell.values()]
    one = [F.lit(1).cast("long").alias("activities"), *RANGES, (F.col("lat_start").isNotNull() & F.col("lon_start").isNotNull()).alias("located")]
    sums = [F.sum(c).alias(c) for c in ("activities", *RANGES)] + [F.max("located").alias("located")]
    spans = [f(c).alias(f"{c}_{f.__name__}") for c in RANGES for f in (F.min, F.max)]
    cells = s.select(*keys, *one).groupBy(*keys).agg(*sums, *spans)
    touched = cells.join(_by_distance(filters, splits, cell["total_distance_km"]), ["activity_type", cell["total_distance_km"]])
    touched = touched.where(reduce(and_, ((F.col(f"{c}_max") >= F.col(lo)) & (F.col(f"{c}_min") <= F.col(hi)) for c, (lo, hi) in RANGES.items())))
    inside = reduce(and_, ((F.col(f"{c}_min") >= F.col(lo)) & (F.col(f"{c}_max") <= F.col(hi)) for c, (lo, hi) in RANGES.items()))
    whole = touched.where(inside).select("filter_id", "activity_type", "activities", *RANGES, "located")
    cut = touched.where(~inside).select("filter_id", *keys, *(x for pair in RANGES.values() for x in pair))
    tested = s.join(cut, keys).where(_passes()).select("filter_id", "activity_type", *one)
    return whole.unionByName(tested).groupBy("filter_id", "activity_type").agg(*sums)


def range_pass_counts(values: DataFrame, value: str, ranges: DataFrame, lo: str, hi: str, buckets: int = 1000) -> DataFrame:
    """For each range row (``filter_id``, ``lo``, ``hi``): how many non-null values lie in [lo, hi].

    Values are cut into buckets of about equal counts. Whole buckets inside the range are counted from a running
    total with one row per bucket, and only the two buckets at the range's ends are matched value by value.
    """
    v = values.select(F.col(value).alias("v")).where("v IS NOT NULL")
    splits = _splits(v, ["v"], buckets)["v"]
    v = _bucketed(v, {"v": splits}, {"v": "_b"})
    r = ranges.select("filter_id", F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    valid = _bucketed(r.where("_lo <= _hi"), {"_lo": splits, "_hi": splits}, {"_lo": "_bl", "_hi": "_bh"})
    # One row per bucket, the empty ones included.
    every = values.sparkSession.range(len(splits)).select(F.col("id").cast("double").alias("_b"))
    upto = F.sum(F.coalesce("count", F.lit(0))).over(Window.orderBy("_b"))
    total = every.join(v.groupBy("_b").count(), "_b", "left").select("_b", upto.alias("upto"))
    first, last = (F.broadcast(total.select(F.col("_b").alias(b), F.col("upto").alias(n))) for b, n in (("_bl", "_n0"), ("_last", "_n1")))
    between = valid.where("_bh - _bl >= 2").withColumn("_last", F.col("_bh") - 1).join(first, "_bl").join(last, "_last")
    ends = valid.select("filter_id", "_lo", "_hi", F.explode(F.array_distinct(F.array("_bl", "_bh"))).alias("_b"))
    tested = ends.join(v.groupBy("_b", "v").count(), "_b").where("v BETWEEN _lo AND _hi")
    parts = between.select("filter_id", (F.col("_n1") - F.col("_n0")).alias("n")).unionByName(tested.select("filter_id", F.col("count").alias("n")))
    counts = parts.groupBy("filter_id").agg(F.sum("n").alias("n"))
    return r.select("filter_id").join(counts, "filter_id", "left").select("filter_id", F.coalesce("n", F.lit(0)).cast("long").alias("passes"))


def rejection_counts(summary: DataFrame, filters: DataFrame, totals: DataFrame) -> DataFrame:
    """Per filter: activities, how many fail each condition on its own, and how many pass all (from ``selection_totals``)."""
    total = summary.count()
    type_n = summary.groupBy("activity_type").agg(F.count(F.lit(1)).alias("_n"))
    type_pass = _filter_types(filters.select("filter_id", "activity_types")).join(type_n, "activity_type").groupBy("filter_id").agg(
        F.sum("_n").alias("_tp"))
    dist = range_pass_counts(summary, "total_distance_km", filters, "distance_km_min", "distance_km_max").withColumnRenamed("passes", "_dp")
    gain = range_pass_counts(summary, "total_dplus_m", filters, "dplus_m_min", "dplus_m_max").withColumnRenamed("passes", "_gp")
    dur = range_pass_counts(summary, "duration_heures", filters, "duration_h_min", "duration_h_max").withColumnRenamed("passes", "_up")
    sel = totals.groupBy("filter_id").agg(F.sum("activities").alias("_sel"))
    n = F.lit(total).cast("long")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return (
        filters.select("filter_id")
        .join(type_pass, "filter_id", "left").join(dist, "filter_id", "left").join(gain, "filter_id", "left")
        .join(dur, "filter_id", "left").join(sel, "filter_id", "left")
        .select(
            "filter_id", n.alias("activities"), (n - z("_tp")).alias("fail_type"), (n - z("_dp")).alias("fail_distance"),
            (n - z("_gp")).alias("fail_gain"), (n - z("_up")).alias("fail_duration"), z("_sel").alias("selected"),
        )
    )
