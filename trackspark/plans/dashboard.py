"""Dashboard jobs: default view and per-saved-filter reports over the activity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import filters as flt
from trackspark.operators import reports as rep
from trackspark.operators.routes import route_points, route_polylines, trace_id
from trackspark.operators.summary import activity_types, filter_bounds, overall_totals
from trackspark.params import ReportParams
from trackspark.plans.activities import SUMMARY_CTE, Built, build_summary
from trackspark.session import work_dir
from trackspark.sources.tables import read_table

P = ReportParams()

START_COLUMNS = ["rank", "file_name", "track_id", "lat_start", "lon_start", "activity_type", "total_distance_km",
                 "total_dplus_m", "duration_heures"]
LONGEST_COLUMNS = ["rank", "file_name", "track_id", "activity_type", "total_distance_km", "total_dplus_m"]


def default_selection_of(built: Built) -> DataFrame:
    return flt.filter_activities(built.summary, flt.default_filter(built.summary))


def activity_type_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short types on offer, in order of first appearance."""
    return activity_types(build_summary(spark, base_dir).summary)


def filter_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default filter ranges from the whole summary."""
    return filter_bounds(build_summary(spark, base_dir).summary)


def overall_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unfiltered activity count, kilometres and gain."""
    return overall_totals(build_summary(spark, base_dir).summary)


def default_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities shown before any filter is touched (those with a distance, gain and duration)."""
    return default_selection_of(build_summary(spark, base_dir))


def activity_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per short type: activities, km, gain and hours under the default filters."""
    return rep.type_totals(default_selection_of(build_summary(spark, base_dir)))


def default_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four headline figures under the default filters."""
    return rep.kpis(default_selection_of(build_summary(spark, base_dir)))


def located_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-selection activities with a start position."""
    sel = flt.located(default_selection_of(build_summary(spark, base_dir)))
    return sel.select("file_name", "track_id", "lat_start", "lon_start", "activity_type")


def default_start_points(spark: SparkSession, base_dir: str, n: int = P.start_points) -> DataFrame:
    """The ``n`` longest located default activities, ranked."""
    sel = flt.located(default_selection_of(build_summary(spark, base_dir)))
    return rep.top_n(sel, n, rep.longest_order()).select(START_COLUMNS)


def _longest(built: Built, n: int) -> DataFrame:
    return rep.top_n(default_selection_of(built), n, rep.longest_order()).select(LONGEST_COLUMNS)


def default_longest_activities(spark: SparkSession, base_dir: str, n: int = P.routes) -> DataFrame:
    """The ``n`` longest default activities, located or not."""
    return _longest(build_summary(spark, base_dir), n)


def default_route_points(spark: SparkSession, base_dir: str, n: int = P.routes) -> DataFrame:
    """Every point of the ``n`` longest default activities with their totals and short type."""
    built = build_summary(spark, base_dir)
    return route_points(built.enriched, _longest(built, n))


def default_route_polylines(spark: SparkSession, base_dir: str, n: int = P.routes) -> DataFrame:
    """One ordered line of positions per drawn route."""
    built = build_summary(spark, base_dir)
    return route_polylines(route_points(built.enriched, _longest(built, n)))


def _filtered(spark: SparkSession, base_dir: str) -> tuple[Built, DataFrame, DataFrame]:
    built = build_summary(spark, base_dir)
    filters = read_table(spark, base_dir, "filter_states")
    return built, filters, flt.select_for_filters(built.summary, filters)


def _totals(spark: SparkSession, base_dir: str) -> tuple[Built, DataFrame, DataFrame]:
    built = build_summary(spark, base_dir)
    filters = read_table(spark, base_dir, "filter_states")
    return built, filters, flt.selection_totals(built.summary, filters)


def filtered_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (saved filter, selected activity) pair."""
    _, _, sel = _filtered(spark, base_dir)
    return sel.select("filter_id", "file_name", "track_id", "activity_type", "total_distance_km", "total_dplus_m", "duration_heures")


def filter_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, how many activities each condition rejects on its own."""
    built, filters, totals = _totals(spark, base_dir)
    return flt.rejection_counts(built.summary, filters, totals)


def selection_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, whether it selects anything and whether anything selected has a start position."""
    _, filters, totals = _totals(spark, base_dir)
    per = totals.groupBy("filter_id").agg(F.lit(True).alias("has_activities"), F.max("located").alias("has_located"))
    return filters.select("filter_id").join(per, "filter_id", "left").select(
        "filter_id", F.coalesce("has_activities", F.lit(False)).alias("has_activities"),
        F.coalesce("has_located", F.lit(False)).alias("has_located"),
    )


def filtered_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four headline figures for every saved filter."""
    _, filters, totals = _totals(spark, base_dir)
    return rep.filter_kpis(filters, totals)


def kpi_display_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of every filter as printed."""
    return rep.kpi_text(filtered_kpis(spark, base_dir))


def type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, selected activities of each short type, most frequent first."""
    return rep.type_counts(_totals(spark, base_dir)[2])


def type_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, each short type's share of the selection."""
    return rep.type_shares(type_counts(spark, base_dir))


def distance_histogram(spark: SparkSession, base_dir: str, bins: int = P.histogram_bins) -> DataFrame:
    """Per filter, distance distribution in equal-width bins."""
    _, _, sel = _filtered(spark, base_dir)
    return rep.histogram(sel, "total_distance_km", bins)


def gain_histogram(spark: SparkSession, base_dir: str, bins: int = P.histogram_bins) -> DataFrame:
    """Per filter, elevation-gain distribution in equal-width bins."""
    _, _, sel = _filtered(spark, base_dir)
    return rep.histogram(sel, "total_dplus_m", bins)


def distance_vs_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, the points of the distance-versus-gain scatter plot."""
    _, _, sel = _filtered(spark, base_dir)
    return sel.select("filter_id", "file_name", "total_distance_km", "total_dplus_m", "activity_type")


def filtered_start_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, its ``map_points`` longest located activities."""
    _, filters, sel = _filtered(spark, base_dir)
    cand = flt.located(sel).join(filters.select("filter_id", "map_points"), "filter_id")
    top = rep.top_per_group(cand, "filter_id", F.col("map_points"), rep.longest_order())
    return top.select("filter_id", *START_COLUMNS)


def filtered_longest_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, its ``trace_limit`` longest activities."""
    _, filters, sel = _filtered(spark, base_dir)
    cand = sel.join(filters.select("filter_id", "trace_limit"), "filter_id")
    top = rep.top_per_group(cand, "filter_id", F.col("trace_limit"), rep.longest_order())
    return top.select("filter_id", *LONGEST_COLUMNS)


def per_filter_route_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter, every point of its ``trace_limit`` longest activities, with the activity's rank and totals."""
    top = filtered_longest_activities(spark, base_dir).withColumn("trace_id", trace_id())
    points = build_summary(spark, base_dir).enriched.select("file_name", "point_idx", "lat", "lon", "time")
    return top.join(points, "file_name").select(
        "filter_id", "rank", "trace_id", "file_name", "track_id", "point_idx", "lat", "lon", "time", "total_distance_km", "total_dplus_m", "activity_type")


# Reports the nightly refresh precomputes, by table name.
REFRESH_REPORTS = {
    "activity_types": activity_type_list,
    "filter_bounds": filter_bounds_job,
    "overall_totals": overall_totals_job,
    "type_totals": activity_type_totals,
    "default_kpis": default_kpis,
    "default_start_points": default_start_points,
    "default_longest": default_longest_activities,
    "default_route_polylines": default_route_polylines,
    "filter_status": selection_status,
    "filter_rejections": filter_rejections,
    "filter_kpis": filtered_kpis,
    "filter_kpi_text": kpi_display_text,
    "filter_type_counts": type_counts,
    "filter_type_shares": type_shares,
    "filter_distance_histogram": distance_histogram,
    "filter_gain_histogram": gain_histogram,
    "filter_scatter": distance_vs_gain,
    "filter_start_points": filtered_start_points,
    "filter_longest": filtered_longest_activities,
}


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the summary, then write every default and per-filter report as its own table.

    Returns one row per written table: its name, row count and location. The reports all
    read the one summary table written at the start.
    """
    built = build_summary(spark, base_dir, reuse=False)
    folder = work_dir(spark, "dashboard")
    written = [("activity_summary", built.summary.count(), f"{built.folder}/summary")]
    for name, job in REFRESH_REPORTS.items():
        path = f"{folder}/{name}"
        job(spark, base_dir).write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "table string, rows long, path string")


# Reference SQL (DuckDB dialect) for the jobs above, over views track_points and
# filter_states; tests compare the Spark results with it.

_BOUNDS = """, bounds AS (
  SELECT min(total_distance_km) AS dmin, max(total_distance_km) + 1 AS dmax, min(total_dplus_m) AS gmin,
    max(total_dplus_m) + 1 AS gmax, min(duration_heures) AS hmin, max(duration_heures) AS hmax FROM summary
), dflt AS (
  SELECT s.* FROM summary s, bounds b
  WHERE s.activity_type IN (SELECT activity_type FROM summary) AND s.total_distance_km BETWEEN b.dmin AND b.dmax
    AND s.total_dplus_m BETWEEN b.gmin AND b.gmax AND s.duration_heures BETWEEN b.hmin AND b.hmax
)"""
_DEFAULT = SUMMARY_CTE + _BOUNDS
_SELECTED = SUMMARY_CTE + """, selected AS (
  SELECT f.filter_id, f.map_points, f.trace_limit, s.* FROM filter_states f JOIN summary s
    ON list_contains(f.activity_types, s.activity_type)
  WHERE s.total_distance_km BETWEEN f.distance_km_min AND f.distance_km_max
    AND s.total_dplus_m BETWEEN f.dplus_m_min AND f.dplus_m_max
    AND s.duration_heures BETWEEN f.duration_h_min AND f.duration_h_max
), kpi AS (
  SELECT f.filter_id, count(s.file_name) AS activities, coalesce(sum(s.total_distance_km), 0.0) AS total_km,
    coalesce(sum(s.total_dplus_m), 0.0) AS total_dplus_m, coalesce(sum(s.duration_heures), 0.0) AS total_hours
  FROM filter_states f LEFT JOIN selected s USING (filter_id) GROUP BY f.filter_id
), tcount AS (
  SELECT filter_id, coalesce(activity_type, 'Inconnu') AS activity_type, count(*) AS count FROM selected GROUP BY ALL
)"""


def _histogram_sql(value: str) -> str:
    return "WITH " + _SELECTED + f""", rng AS (
  SELECT filter_id, min({value}) AS lo, max({value}) AS hi FROM selected GROUP BY filter_id
), binned AS (
  SELECT s.filter_id, CASE WHEN r.hi > r.lo THEN least(floor(50 * (s.{value} - r.lo) / (r.hi - r.lo)), 49) ELSE 0 END AS bin
  FROM selected s JOIN rng r USING (filter_id)
), grid AS (
  SELECT filter_id, lo, hi, unnest(CASE WHEN hi > lo THEN range(0, 50) ELSE [0] END) AS bin FROM rng
)
SELECT g.filter_id, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.hi > g.lo THEN g.lo + g.bin * (g.hi - g.lo) / 50 ELSE g.lo END AS bin_lo,
  CASE WHEN g.hi > g.lo THEN g.lo + (g.bin + 1) * (g.hi - g.lo) / 50 ELSE g.lo END AS bin_hi,
  (SELECT count(*) FROM binned b WHERE b.filter_id = g.filter_id AND b.bin = g.bin) AS count
FROM grid g"""


ACTIVITY_TYPE_LIST_SQL = f"""WITH {SUMMARY_CTE}
SELECT activity_type, CAST(row_number() OVER (ORDER BY min(track_id)) - 1 AS INTEGER) AS position
FROM summary GROUP BY activity_type"""
FILTER_BOUNDS_SQL = f"""WITH {SUMMARY_CTE}
SELECT min(total_distance_km) AS distance_km_min, max(total_distance_km) + 1 AS distance_km_max,
  min(total_dplus_m) AS dplus_m_min, max(total_dplus_m) + 1 AS dplus_m_max,
  min(duration_heures) AS duration_h_min, max(duration_heures) AS duration_h_max FROM summary"""
OVERALL_TOTALS_SQL = f"""WITH {SUMMARY_CTE}
SELECT count(*) AS activities, coalesce(sum(total_distance_km), 0.0) AS total_km,
  coalesce(sum(total_dplus_m), 0.0) AS total_dplus_m FROM summary"""
DEFAULT_SELECTION_SQL = f"WITH {_DEFAULT} SELECT * FROM dflt"
ACTIVITY_TYPE_TOTALS_SQL = f"""WITH {_DEFAULT}
SELECT activity_type, count(*) AS activities, sum(total_distance_km) AS total_km, sum(total_dplus_m) AS total_dplus_m,
  sum(duration_heures) AS total_hours FROM dflt GROUP BY activity_type"""
DEFAULT_KPIS_SQL = f"""WITH {_DEFAULT}
SELECT count(*) AS activities, coalesce(sum(total_distance_km), 0.0) AS total_km,
  coalesce(sum(total_dplus_m), 0.0) AS total_dplus_m, coalesce(sum(duration_heures), 0.0) AS total_hours FROM dflt"""
LOCATED_ACTIVITIES_SQL = f"""WITH {_DEFAULT}
SELECT file_name, track_id, lat_start, lon_start, activity_type FROM dflt
WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL"""
DEFAULT_START_POINTS_SQL = f"""WITH {_DEFAULT}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_distance_km DESC, track_id) AS INTEGER) AS rank,
  file_name, track_id, lat_start, lon_start, activity_type, total_distance_km, total_dplus_m, duration_heures
  FROM dflt WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL) WHERE rank <= 50"""
_LONGEST = _DEFAULT + """, longest AS (
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_distance_km DESC, track_id) AS INTEGER) AS rank,
    file_name, track_id, activity_type, total_distance_km, total_dplus_m FROM dflt) WHERE rank <= 30
)"""
DEFAULT_LONGEST_ACTIVITIES_SQL = f"WITH {_LONGEST} SELECT * FROM longest"
DEFAULT_ROUTE_POINTS_SQL = f"""WITH {_LONGEST}
SELECT e.file_name || '_' || CAST(e.track_id AS VARCHAR) AS trace_id, e.file_name, e.track_id, e.point_idx, e.lat, e.lon,
  e.time, l.total_distance_km, l.total_dplus_m, l.activity_type
FROM enriched e JOIN longest l USING (file_name, track_id)"""
DEFAULT_ROUTE_POLYLINES_SQL = f"""WITH {_LONGEST}
SELECT e.file_name || '_' || CAST(e.track_id AS VARCHAR) AS trace_id, e.file_name, e.track_id, l.activity_type,
  l.total_distance_km, l.total_dplus_m, count(*) AS n_points, list({{'lat': e.lat, 'lon': e.lon}} ORDER BY e.point_idx) AS points
FROM enriched e JOIN longest l USING (file_name, track_id) GROUP BY ALL"""
FILTERED_ACTIVITIES_SQL = f"""WITH {_SELECTED}
SELECT filter_id, file_name, track_id, activity_type, total_distance_km, total_dplus_m, duration_heures FROM selected"""
FILTER_REJECTIONS_SQL = f"""WITH {_SELECTED}
SELECT f.filter_id, count(s.file_name) AS activities,
  count(s.file_name) FILTER (WHERE NOT coalesce(list_contains(f.activity_types, s.activity_type), false)) AS fail_type,
  count(s.file_name) FILTER (WHERE NOT coalesce(s.total_distance_km BETWEEN f.distance_km_min AND f.distance_km_max, false)) AS fail_distance,
  count(s.file_name) FILTER (WHERE NOT coalesce(s.total_dplus_m BETWEEN f.dplus_m_min AND f.dplus_m_max, false)) AS fail_gain,
  count(s.file_name) FILTER (WHERE NOT coalesce(s.duration_heures BETWEEN f.duration_h_min AND f.duration_h_max, false)) AS fail_duration,
  (SELECT count(*) FROM selected x WHERE x.filter_id = f.filter_id) AS selected
FROM filter_states f, summary s GROUP BY f.filter_id"""
SELECTION_STATUS_SQL = f"""WITH {_SELECTED}
SELECT f.filter_id, count(s.file_name) > 0 AS has_activities,
  coalesce(bool_or(s.lat_start IS NOT NULL AND s.lon_start IS NOT NULL), false) AS has_located
FROM filter_states f LEFT JOIN selected s USING (filter_id) GROUP BY f.filter_id"""
FILTERED_KPIS_SQL = f"WITH {_SELECTED} SELECT * FROM kpi"
KPI_DISPLAY_TEXT_SQL = f"""WITH {_SELECTED}
SELECT filter_id, CAST(activities AS VARCHAR) AS activities_text, printf('%.1f', total_km) AS km_text,
  printf('%.0f', total_dplus_m) AS dplus_text, printf('%.1f', total_hours) AS hours_text FROM kpi"""
TYPE_COUNTS_SQL = f"""WITH {_SELECTED}
SELECT filter_id, activity_type, count,
  CAST(row_number() OVER (PARTITION BY filter_id ORDER BY count DESC, activity_type) AS INTEGER) AS position FROM tcount"""
TYPE_SHARES_SQL = f"""WITH {_SELECTED}
SELECT filter_id, activity_type, count, count / sum(count) OVER (PARTITION BY filter_id) AS share FROM tcount"""
DISTANCE_HISTOGRAM_SQL = _histogram_sql("total_distance_km")
GAIN_HISTOGRAM_SQL = _histogram_sql("total_dplus_m")
DISTANCE_VS_GAIN_SQL = f"""WITH {_SELECTED}
SELECT filter_id, file_name, total_distance_km, total_dplus_m, activity_type FROM selected"""
FILTERED_START_POINTS_SQL = f"""WITH {_SELECTED}
SELECT * EXCLUDE (map_points) FROM (SELECT filter_id, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY total_distance_km DESC, track_id) AS INTEGER) AS rank,
  file_name, track_id, lat_start, lon_start, activity_type, total_distance_km, total_dplus_m, duration_heures, map_points
  FROM selected WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL) WHERE rank <= map_points"""
FILTERED_LONGEST_ACTIVITIES_SQL = f"""WITH {_SELECTED}
SELECT * EXCLUDE (trace_limit) FROM (SELECT filter_id, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY total_distance_km DESC, track_id) AS INTEGER) AS rank,
  file_name, track_id, activity_type, total_distance_km, total_dplus_m, trace_limit FROM selected) WHERE rank <= trace_limit"""

PER_FILTER_ROUTE_POINTS_SQL = f"""WITH {_SELECTED}
SELECT filter_id, rank, concat(file_name, '_', t.track_id) AS trace_id, file_name, t.track_id, point_idx, lat, lon, time, total_distance_km, total_dplus_m, t.activity_type
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY total_distance_km DESC, track_id) AS INTEGER) AS rank FROM selected) t
JOIN enriched USING (file_name) WHERE rank <= trace_limit"""
