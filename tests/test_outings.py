"""Best efforts, real tracks, routes, encounters and streaks against plain Python versions, on made-up recordings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from trackspark.operators import efforts, tracks
from trackspark.operators.ordered import POSITION, positioned
from trackspark.operators.scans import BEFORE, LAST, SUM, running
from trackspark.session import use_utc

START = dt.datetime(2024, 3, 30, 22, 50)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def paris(time: dt.datetime) -> dt.datetime:
    return time.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Paris"))


@pytest.mark.parametrize("chunk_rows,level_rows", [(7, 3), (50, 1000)])
def test_running_values(spark, tmp_path, chunk_rows, level_rows):
    rng = random.Random(1)
    values = [rng.choice([None, None, None, rng.randrange(9)]) for _ in range(200)]
    rows, _ = positioned(spark.createDataFrame(list(enumerate(values)), "i int, v int"), [F.col("i")], str(tmp_path / "o"))
    got = running(rows, {"s": (SUM, F.col("v")), "l": (LAST, F.col("v")), "b": (BEFORE, F.col("v"))}, chunk_rows, level_rows)
    total, last, want = 0, None, []
    for i, v in enumerate(values):
        before, total, last = last, total + (v or 0), last if v is None else v
        want.append((i, total, last, before))
    assert [tuple(x) for x in got.orderBy("i").select("i", "s", "l", "b").collect()] == want


@pytest.mark.parametrize("chunk_rows,stretch_m", [(10, 1), (1000, 300)])
def test_best_efforts(spark, tmp_path, chunk_rows, stretch_m):
    use_utc(spark)
    rng = random.Random(2)
    rows, want = [], {}
    for name, n in (("a", 120), ("b", 3), ("c", 60), ("still", 20)):
        clock, points = 0.0, []
        for i in range(n):
            clock += rng.choice([0, 0.5, 3, 10, 60])
            step = 0.0 if name == "still" else rng.choice([None, 0.0, 12.34, 50.0, 199.99])
            points.append((name, i, at(clock) if i < n - 2 or name == "b" else None, step))
        rows += points
        timed = [x for x in points if x[2]]
        for target in (100, 1000):
            found = []
            for i, x in enumerate(timed):
                way = 0
                for y in timed[i + 1 :]:
                    way += round((y[3] or 0) * 100)
                    if way >= target * 100:
                        found.append(((y[2] - x[2]).total_seconds(), x[2]))
            if found:
                want[name, target] = min(found)
    enriched = spark.createDataFrame(rows, "file_name string, point_idx long, time timestamp, distance_step_m double")
    got = efforts.best_efforts(enriched, str(tmp_path), (100, 1000), stretch_m, chunk_rows).collect()
    assert {(x["file_name"], x["target_m"]): (x["seconds"], x["start_time"]) for x in got} == want and len(want) > 3
    assert efforts.best_efforts(enriched.where("false"), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_real_tracks(spark, tmp_path, chunk_rows):
    use_utc(spark)
    rng, lines = random.Random(3), []
    pieces = [[(rng.choice([None, at(60 * k)]), rng.choice([None, 10.0 * k])) for k in range(rng.randrange(1, 7))] for _ in range(5)]
    for _ in range(40):
        name = rng.choice("ab")
        lines += [(name, *x) for x in rng.choice(pieces)]
    runs, last = [], None
    for i, (name, time, distance) in enumerate(lines):
        if not runs or runs[-1][0] != name or distance is not None and last is not None and distance < last:
            runs.append((name, i, []))
            last = None
        runs[-1][2].append((time, distance))
        last = last if distance is None else distance
    sets = defaultdict(list)
    for name, first, content in runs:
        sets[name, tuple(content)].append(first)
    want = sorted((min(x), name, len(x), len(content), max((d for _, d in content if d is not None), default=None)) for (name, content), x in sets.items())
    rows = [(i, *x, "Ride", 1.0, 2.0, None) for i, x in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_no long, file_name string, time timestamp, distance_m double, activity_type string, lat double, lon double, altitude_m double")
    got = tracks.summarize_tracks(table, str(tmp_path), chunk_rows).collect()
    assert sorted((x["first_line"], x["file_name"], x["copies"], x["points"], x["total_distance_km"] and x["total_distance_km"] * 1000) for x in got) == want
    assert sum(x["copies"] * x["points"] for x in got) == len(lines)


def fixes(spark, rows):
    use_utc(spark)
    return spark.createDataFrame(rows, "source_path string, lat double, lon double, time timestamp")
