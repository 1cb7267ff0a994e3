"""Analyses of the point export beyond the dashboard: quality, maps, trends and rankings.

Each job takes the Spark session and the folder holding ``track_points`` and returns a
DataFrame. Jobs that need the enriched points or the summary share the tables that
``build_summary`` wrote in this session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.operators import clusters, efforts, insights, tracks
from trackspark.plans.activities import SUMMARY_CTE, TYPED_POINTS_CTE, ENRICHED_CTE, build_summary, load_points, write_read
from trackspark.session import work_dir


def points_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file of the point export: damaged, missing, repeated and out-of-order lines."""
    return insights.points_quality(load_points(spark, base_dir), work_dir(spark, "points-quality"))


def short_activity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """How recorded activity types map to short labels, with their lines and files."""
    return insights.short_labels(load_points(spark, base_dir))


def merged_track_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose running distance restarts, with pieces, longest and summed kilometres."""
    return insights.merged_tracks(load_points(spark, base_dir), work_dir(spark, "merged-tracks"))


def best_efforts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity, the shortest time over 1, 5 and 10 kilometres anywhere along its way."""
    built = build_summary(spark, base_dir)
    best = efforts.best_efforts(built.enriched, work_dir(spark, "efforts"))
    types = built.summary.select("file_name", "activity_type")
    return best.join(types, "file_name").select("file_name", "target_m", "activity_type", "seconds", "start_time")


def segment_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity, how fast it went while moving."""
    built = build_summary(spark, base_dir)
    return insights.speed_profile(built.enriched, built.summary)


def repaired_track_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary of every real track of the export, written: shared names apart, repeated exports counted once."""
    path = work_dir(spark, "repaired")
    return write_read(tracks.summarize_tracks(load_points(spark, base_dir), path), f"{path}/summary")


def gain_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity, total smoothed gain for no smoothing and windows 3, 5, 7 and 9."""
    return insights.gain_by_window(load_points(spark, base_dir), work_dir(spark, "gain-sensitivity"))


def point_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and activities per 0.01-degree cell."""
    return insights.point_heatmap(load_points(spark, base_dir))


def start_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities and kilometres per 0.1-degree cell of start positions."""
    return insights.start_heatmap(build_summary(spark, base_dir).summary)


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per short type, approximate 10th, 50th and 90th distance percentiles."""
    return insights.distance_quantiles(build_summary(spark, base_dir).summary)


def approx_visited_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per short type, points and an estimate of distinct 0.01-degree cells visited."""
    return insights.visited_cells(build_summary(spark, base_dir).enriched)


def monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local month and short type: activities, kilometres, gain and hours."""
    return insights.monthly_trends(build_summary(spark, base_dir).summary)


def activity_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day: activities with a point that day, and points."""
    return insights.activity_calendar(build_summary(spark, base_dir).enriched)


def distance_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per short type, the ten longest activities, ties sharing a rank."""
    return insights.distance_leaderboard(build_summary(spark, base_dir).summary)


def untimed_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities without any readable time, which default filters drop."""
    built = build_summary(spark, base_dir)
    return insights.untimed(built.summary, built.enriched)


def start_area_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Frequented start areas: k-means centres of start positions with their activities and reach."""
    return clusters.start_areas(clusters.assign_start_areas(build_summary(spark, base_dir).summary, k))


# Reference SQL (DuckDB dialect) over a view named track_points.

POINTS_QUALITY_REPORT_SQL = f"""WITH {TYPED_POINTS_CTE},
prev AS (SELECT *, lag(time) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_time FROM typed),
per AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS bad_position,
    count(*) FILTER (WHERE altitude_m IS NULL) AS missing_altitude, count(*) FILTER (WHERE time IS NULL) AS missing_time,
    count(*) FILTER (WHERE time < prev_time) AS backward_steps, min(line_no) AS line_from, max(line_no) AS line_to
  FROM prev GROUP BY file_name
), reps AS (
  SELECT file_name, sum(n - 1) AS repeated_lines FROM (
    SELECT file_name, activity_type, lat, lon, altitude_m, distance_m, dplus_m_cum, speed_kmh, time, count(*) AS n
    FROM typed GROUP BY ALL) GROUP BY file_name
)
SELECT per.file_name, lines, bad_position, missing_altitude, missing_time, CAST(repeated_lines AS BIGINT),
  backward_steps, line_from, line_to
FROM per JOIN reps USING (file_name)"""

SHORT_ACTIVITY_LABELS_SQL = f"""WITH {ENRICHED_CTE}
SELECT activity_type AS raw_type, any_value(activity_short) AS short_label, count(*) AS lines,
  count(DISTINCT file_name) AS activities
FROM enriched GROUP BY activity_type"""

MERGED_TRACK_ACTIVITIES_SQL = f"""WITH {TYPED_POINTS_CTE},
kept AS (SELECT file_name, line_no, distance_m FROM typed WHERE distance_m IS NOT NULL),
marked AS (SELECT *, CASE WHEN distance_m < lag(distance_m) OVER (PARTITION BY file_name ORDER BY line_no) THEN 1 ELSE 0 END AS restart FROM kept),
pieces AS (SELECT *, sum(restart) OVER (PARTITION BY file_name ORDER BY line_no) AS piece FROM marked),
per_piece AS (SELECT file_name, piece, max(distance_m) AS top FROM pieces GROUP BY file_name, piece)
SELECT file_name, CAST(count(*) AS BIGINT) AS pieces, max(top) / 1000 AS longest_km, sum(top) / 1000 AS summed_km
FROM per_piece GROUP BY file_name HAVING count(*) > 1"""


def _gain_sql(half: int) -> str:
    if half == 0:
        sm = "altitude_m"
    else:
        sm = (f"list_sort(list_filter(list(altitude_m) OVER (PARTITION BY file_name ORDER BY point_idx "
              f"ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING), lambda x: x IS NOT NULL))")
    return sm


GAIN_SENSITIVITY_SQL = f"""WITH {ENRICHED_CTE},
lists AS (
  SELECT file_name, point_idx, altitude_m AS s0, {_gain_sql(1)} AS l1, {_gain_sql(2)} AS l2, {_gain_sql(3)} AS l3,
    {_gain_sql(4)} AS l4
  FROM enriched
), med AS (
  SELECT file_name, point_idx, s0,
    {', '.join(f"CASE WHEN len(l{h}) = 0 THEN NULL WHEN len(l{h}) % 2 = 1 THEN l{h}[len(l{h}) // 2 + 1] ELSE (l{h}[len(l{h}) // 2] + l{h}[len(l{h}) // 2 + 1]) / 2 END AS s{h}" for h in (1, 2, 3, 4))}
  FROM lists
), rises AS (
  SELECT file_name,
    {', '.join(f"CASE WHEN point_idx > 0 AND s{h} - lag(s{h}) OVER w > 0.8 THEN s{h} - lag(s{h}) OVER w ELSE 0 END AS r{h}" for h in (0, 1, 2, 3, 4))}
  FROM med WINDOW w AS (PARTITION BY file_name ORDER BY point_idx)
)
SELECT file_name, {', '.join(f"CAST(sum(CAST(r{h} AS DECIMAL(38, 9))) AS DOUBLE) AS {n}" for h, n in ((0, 'gain_raw'), (1, 'gain_w3'), (2, 'gain_w5'), (3, 'gain_w7'), (4, 'gain_w9')))}
FROM rises GROUP BY file_name"""

POINT_HEATMAP_SQL = f"""WITH {TYPED_POINTS_CTE}
SELECT CAST(floor(lat * 100.0) AS BIGINT) AS lat_cell, CAST(floor(lon * 100.0) AS BIGINT) AS lon_cell,
  count(*) AS points, count(DISTINCT file_name) AS activities
FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""

START_HEATMAP_SQL = f"""WITH {SUMMARY_CTE}
SELECT CAST(floor(lat_start * 10.0) AS BIGINT) AS lat_cell, CAST(floor(lon_start * 10.0) AS BIGINT) AS lon_cell,
  count(*) AS activities, coalesce(sum(total_distance_km), 0.0) AS total_km
FROM summary WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL GROUP BY ALL"""

MONTHLY_TRENDS_SQL = f"""WITH {SUMMARY_CTE}
SELECT CAST(date_trunc('month', CAST(timezone('Europe/Paris', time_debut) AS DATE)) AS DATE) AS month, activity_type,
  count(*) AS activities, coalesce(sum(total_distance_km), 0.0) AS total_km, coalesce(sum(total_dplus_m), 0.0) AS total_dplus_m,
  coalesce(sum(duration_heures), 0.0) AS total_hours
FROM summary WHERE time_debut IS NOT NULL GROUP BY ALL"""

ACTIVITY_CALENDAR_SQL = f"""WITH {ENRICHED_CTE}
SELECT date, count(DISTINCT file_name) AS activities, count(*) AS points FROM enriched WHERE date IS NOT NULL GROUP BY date"""

DISTANCE_LEADERBOARD_SQL = f"""WITH {SUMMARY_CTE}
SELECT activity_type, rank, file_name, track_id, total_distance_km, total_dplus_m, time_debut FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY activity_type ORDER BY total_distance_km DESC) AS INTEGER) AS rank
  FROM summary WHERE total_distance_km IS NOT NULL)
WHERE rank <= 10"""

UNTIMED_ACTIVITIES_SQL = f"""WITH {SUMMARY_CTE}, counts AS (SELECT file_name, count(*) AS points FROM enriched GROUP BY file_name)
SELECT file_name, track_id, activity_type, points, total_distance_km, total_dplus_m
FROM summary JOIN counts USING (file_name) WHERE duration_heures IS NULL"""

SEGMENT_SPEED_PROFILE_SQL = f"""WITH {SUMMARY_CTE}
SELECT file_name, any_value(s.track_id) AS track_id, any_value(s.activity_type) AS activity_type, count(*) AS points,
  count(*) FILTER (speed_kmh >= 1) AS moving_points, quantile_cont(speed_kmh, 0.1) FILTER (speed_kmh >= 1) AS q10_kmh,
  quantile_cont(speed_kmh, 0.5) FILTER (speed_kmh >= 1) AS q50_kmh, quantile_cont(speed_kmh, 0.9) FILTER (speed_kmh >= 1) AS q90_kmh
FROM enriched JOIN summary s USING (file_name) GROUP BY file_name"""

BEST_EFFORTS_SQL = f"""WITH {SUMMARY_CTE}, ways AS (
  SELECT file_name, time, sum(CAST(round(coalesce(distance_step_m, 0) * 100) AS BIGINT)) OVER (PARTITION BY file_name ORDER BY point_idx) AS way
  FROM enriched WHERE time IS NOT NULL)
SELECT a.file_name, target_m, s.activity_type, (epoch_us(b.time) - epoch_us(a.time)) / 1e6 AS seconds, a.time AS start_time
FROM ways a JOIN ways b USING (file_name) CROSS JOIN (VALUES (1000), (5000), (10000)) t(target_m) JOIN summary s USING (file_name)
WHERE b.way - a.way >= 100 * target_m
QUALIFY row_number() OVER (PARTITION BY a.file_name, target_m ORDER BY b.time - a.time, a.time) = 1"""
