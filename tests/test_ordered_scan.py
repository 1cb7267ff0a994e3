"""The chunked ordered scan gives the same enrichment whatever the chunk size.

Tiny chunks make every activity span many chunks, as a huge activity does at scale, so
halos, carried running sums and group starts across chunk edges are all exercised.
"""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from trackspark.operators.enrich import enrich_points
from trackspark.operators.insights import gain_by_window
from trackspark.operators.ordered import chunked, framed_median
from trackspark.params import EnrichParams
from trackspark.plans.analyses import GAIN_SENSITIVITY_SQL
from trackspark.session import work_dir


def test_single_row_and_all_null_activities(spark):
    # Odd activities built for the test: one point only, and altitude all missing.
    rows = [
        Row(line_no=1, file_name="a.gpx", activity_type=None, altitude_m=None, distance_m=0.0, time=None),
        Row(line_no=2, file_name="b.gpx", activity_type="Ride", altitude_m=None, distance_m=0.0, time=None),
        Row(line_no=3, file_name="b.gpx", activity_type="Ride", altitude_m=None, distance_m=5.0, time=None),
        Row(line_no=4, file_name="b.gpx", activity_type="Ride", altitude_m=None, distance_m=500.0, time=None),
    ]
    pts = spark.createDataFrame(rows, "line_no long, file_name string, activity_type string, altitude_m double, "
                                      "distance_m double, time timestamp")
    out = {(r.file_name, r.point_idx): r for r in enrich_points(pts, work_dir(spark, "test-odd"), EnrichParams(chunk_rows=1)).collect()}
    assert out[("a.gpx", 0)].track_id == 0 and out[("a.gpx", 0)].activity_short == "Other"
    assert out[("a.gpx", 0)].distance_step_m is None and out[("a.gpx", 0)].dplus_cum_m == 0.0
    assert [out[("b.gpx", i)].distance_step_m for i in range(3)] == [None, 5.0, 0.0]
    assert all(out[("b.gpx", i)].track_id == 1 and out[("b.gpx", i)].time_s == float(i) for i in range(3))
    assert all(out[("b.gpx", i)].altitude_smooth_m is None for i in range(3))


def test_framed_median(spark):
    """Full frames, nulls, ends of groups and of chunks, against a plain median."""
    rng = random.Random(2)
    rows = [(g, g // 23 if g < 90 else None, rng.choice([None, *range(9)]) if g % 50 < 25 else rng.random()) for g in range(140)]
    table = spark.createDataFrame([(g, k, None if v is None else float(v)) for g, k, v in rows], "g long, k long, v double")
    cr = chunked(table, len(rows), 30, 3, 3)
    got = cr.rows.withColumn("m", framed_median(cr, F.col("k"), "v", 3)).where("home").orderBy("g").collect()
    for g, k, _ in rows:
        near = [v for _, other, v in rows[max(0, g - 3) : g + 4] if other == k and v is not None]
        assert got[g]["m"] == (median(near) if near else None)
