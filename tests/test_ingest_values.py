"""Distance, gain and speed at ingest against a plain loop over made-up points."""

from __future__ import annotations

import datetime as dt
import math
import random

from trackspark.operators.ingest import measure_fixes
from trackspark.schemas import FIX_COLUMNS
from trackspark.session import use_utc

FIXES = "source_path string, file_name string, track_idx int, segment_idx int, point_seq int, activity_type string, lat double, lon double, ele double, time timestamp, sensor_speed double"


def metres(a, b) -> float | None:
    """Great-circle distance by the haversine formula on a sphere with the equatorial radius."""
    if None in (*a, *b):
        return None
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_378_137 * math.asin(math.sqrt(h))


def test_point_metrics(spark):
    use_utc(spark)
    rng, rows, want = random.Random(1), [], {}
    for document in ("a/x.gpx", "b/x.gpx"):
        for track in range(2):
            distance = gain = 0.0
            for segment in range(2):
                before = None
                for k in range(40):
                    place = (45 + rng.random() / 1000, 5 + rng.choice([0.0, rng.random() / 500, 1.0]))
                    place = rng.choice([place] * 9 + [(None, place[1])])
                    ele = rng.choice([None, 100 + 10 * rng.random()])
                    time = rng.choice([None, dt.datetime(2024, 1, 1, 10, k, rng.randrange(60))])
                    sensor = rng.choice([None, None, 0.0, 4.0, 50.0, 61.5])
                    step, seconds = 0.0, 0.0
                    if before:
                        raw = metres(before[0], place)
                        step = raw if raw is not None and raw < 200 else 0.0
                        gain += max(0.0, ele - before[1]) if None not in (ele, before[1]) else 0.0
                        seconds = (time - before[2]).total_seconds() if time and before[2] else 0.0
                    distance += step
                    speed = sensor * 3.6 if sensor and sensor < 50 else sensor or (step / seconds * 3.6 if seconds > 0 else 0.0)
                    want[document, track, segment, k] = (distance, gain, speed)
                    rows.append((document, "x.gpx", track, segment, k, "Ride", *place, ele, time, sensor))
                    before = (place, ele, time)
    rng.shuffle(rows)
    fixes = spark.createDataFrame(rows, FIXES)
    assert fixes.columns == FIX_COLUMNS
    got = measure_fixes(fixes).collect()
    assert len(got) == len(want)
    for x in got:
        values = want[x["source_path"], x["track_idx"], x["segment_idx"], x["point_seq"]]
        for value, name in zip(values, ("distance_m", "dplus_m_cum", "speed_kmh")):
            assert abs(x[name] - value) <= 0.00501, (x, name, value)
            assert x[name] == round(x[name], 2)
