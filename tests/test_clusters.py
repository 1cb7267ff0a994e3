"""Start areas recover well-separated groups of starts built here, against a brute-force grouping."""

from __future__ import annotations

import math

from trackspark.operators.clusters import assign_start_areas, start_areas


def test_three_separated_areas(spark):
    # Made-up start positions: three tight groups far apart, one across the date line.
    centres = [(45.0, 6.0), (-33.9, 151.2), (64.1, 179.99)]
    rows = []
    for a, (lat, lon) in enumerate(centres):
        for i in range(12):
            dlon = (i % 4 - 1.5) * 0.01
            lon_i = lon + dlon
            if lon_i > 180:
                lon_i -= 360
            rows.append((f"{a}_{i}.gpx", i, lat + (i // 4 - 1) * 0.01, lon_i, float(i), a))
    rows.append(("nowhere.gpx", 99, None, None, 1.0, -1))
    df = spark.createDataFrame(rows, "file_name string, track_id long, lat_start double, lon_start double, "
                                     "total_distance_km double, truth int")
    assigned = assign_start_areas(df, k=3).collect()
    assert len(assigned) == 36
    by_truth = {}
    for r in assigned:
        by_truth.setdefault(r.truth, set()).add(r.area)
    assert all(len(v) == 1 for v in by_truth.values())
    assert len({next(iter(v)) for v in by_truth.values()}) == 3
    areas = start_areas(assign_start_areas(df, k=3)).collect()
    assert sorted(r.activities for r in areas) == [12, 12, 12]
    for r in areas:
        assert any(abs(r.center_lat - lat) < 0.02 and abs((r.center_lon - lon + 180) % 360 - 180) < 0.02 for lat, lon in centres)
        assert r.radius_km < 3.0
        assert math.isclose(r.total_km, sum(range(12)))
