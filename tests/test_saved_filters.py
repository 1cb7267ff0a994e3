"""Saved filters against a test of every activity with every filter, on made-up rows with absurd values."""

from __future__ import annotations

import random

import pytest

from trackspark.operators import filters as flt

SUMMARY = "file_name string, track_id long, activity_type string, total_distance_km double, total_dplus_m double, duration_heures double, lat_start double, lon_start double"
FILTERS = "filter_id long, activity_types array<string>, distance_km_min double, distance_km_max double, dplus_m_min double, dplus_m_max double, duration_h_min double, duration_h_max double"


@pytest.mark.parametrize("buckets", [None, 1, 9])
def test_totals_and_pairs(spark, buckets):
    rng = random.Random(6)
    pick = lambda: rng.choice([None, 0.0, 1e10, -5.0, *(float(rng.randrange(30)) for _ in range(20))])
    rows = [(f"{i}.gpx", i, rng.choice(["Road", "MTB", None]), pick(), pick(), pick(), rng.choice([None, 1.0]), 2.0) for i in range(300)]
    saved = []
    for i in range(25):
        ends = [sorted((rng.uniform(-9, 35), rng.choice([rng.uniform(0, 35), 1e12]))) for _ in range(3)]
        saved.append((i, rng.choice([["Road"], ["Road", "MTB", "MTB"], [], ["x"]]), *(x for pair in ends for x in pair)))
    saved.append((90, ["Road"], 9.0, 1.0, 0.0, 99.0, 0.0, 99.0))  # an empty range
    summary, filters = spark.createDataFrame(rows, SUMMARY), spark.createDataFrame(saved, FILTERS)
    pairs = []
    for x in saved:
        for row in rows:
            if row[2] in x[1] and all(v is not None and lo <= v <= hi for v, lo, hi in zip(row[3:6], x[2::2], x[3::2])):
                pairs.append((x[0], row))
    assert sorted((x["filter_id"], x["file_name"]) for x in flt.select_for_filters(summary, filters, buckets or 64).collect()) == sorted((i, row[0]) for i, row in pairs)
    want = {}
    for i, row in pairs:
        total = want.setdefault((i, row[2]), [0, 0.0, 0.0, 0.0, False])
        total[:] = [total[0] + 1, *(a + b for a, b in zip(total[1:4], row[3:6])), total[4] or row[6] is not None]
    got = {(x[0], x[1]): list(x)[2:] for x in flt.selection_totals(summary, filters, buckets).collect()}
    assert got == want
    passes = {x["filter_id"]: x["passes"] for x in flt.range_pass_counts(summary, "total_dplus_m", filters, "dplus_m_min", "dplus_m_max", buckets or 1000).collect()}
    assert passes == {x[0]: sum(row[4] is not None and x[4] <= row[4] <= x[5] for row in rows) for x in saved}
    empty = summary.where("false")
    assert flt.selection_totals(empty, filters).count() == flt.select_for_filters(empty, filters).count() == 0
    assert flt.range_pass_counts(empty, "total_dplus_m", filters, "dplus_m_min", "dplus_m_max").agg({"passes": "sum"}).first()[0] == 0
