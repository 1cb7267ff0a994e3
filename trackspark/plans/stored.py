"""Prebuilt tables at a place that the caller names, and the dashboard's opening figures from them alone.

Each run stores its tables in a new folder below that place and then adds one line to the list of runs there. A reader
takes the last line, so it sees either the old tables or the new ones, never a mixture. Nothing is deleted: whoever
owns the place may remove folders that are no longer the last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import filters, reports
from trackspark.operators.summary import activity_types, filter_bounds, overall_totals
from trackspark.plans.activities import Built, build_summary
from trackspark.session import use_utc, work_dir

TABLES = ("enriched", "summary")
RUNS = "number long, folder string"


def store(built: Built, place: str) -> None:
    """Store the enriched points and the summary at ``place``, replacing what readers find there."""
    spark, folder = built.summary.sparkSession, f"run-{uuid.uuid4().hex}"
    for name in TABLES:
        getattr(built, name).write.parquet(f"{place}/{folder}/{name}")
    spark.createDataFrame([], RUNS).write.mode("append").json(f"{place}/runs")
    last = spark.read.schema(RUNS).json(f"{place}/runs").agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], RUNS).coalesce(1).write.mode("append").json(f"{place}/runs")


def read_stored(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The tables stored last at ``place``. It is an error if there are none."""
    use_utc(spark)
    last = spark.read.schema(RUNS).json(f"{place}/runs").orderBy(F.desc("number"), F.desc("folder")).first()
    if last is None:
        raise FileNotFoundError(f"no tables are stored at {place}")
    return {name: spark.read.parquet(f"{place}/{last['folder']}/{name}") for name in TABLES}


def dashboard_opening(summary: DataFrame) -> DataFrame:
    """One row with the overall totals, the filters on offer and the headline figures of the default selection."""
    types = activity_types(summary).agg(F.array_sort(F.collect_list(F.struct("position", "activity_type"))).alias("types"))
    types = types.select(F.transform("types", lambda x: x["activity_type"]).alias("activity_types"))
    chosen = reports.kpis(filters.filter_activities(summary, filters.default_filter(summary)))
    chosen = chosen.toDF("selected_activities", "selected_km", "selected_dplus_m", "selected_hours")
    # Every table here has exactly one row.
    return overall_totals(summary).join(types).join(filter_bounds(summary)).join(chosen)


def open_dashboard(spark: SparkSession, place: str) -> DataFrame:
    """``dashboard_opening`` of the tables stored at ``place``, without touching the point export."""
    return dashboard_opening(read_stored(spark, place)["summary"])


def stored_dashboard_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the tables of the export in ``base_dir``, then open the dashboard in a session that knows only their place."""
    place = work_dir(spark, "dashboard")
    store(build_summary(spark, base_dir), place)
    return open_dashboard(spark.newSession(), place)
