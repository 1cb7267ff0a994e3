"""Tables stored at a place that the caller names, and the summary of a storage folder."""

from __future__ import annotations

import pytest
from trackspark.plans import gpx_jobs, stored


def test_storage_folder(spark, tmp_path):
    """Made-up files in subfolders: equal names of two athletes stay apart, those of one merge."""
    point = "<trkpt lat='{}' lon='5.0'><time>2023-05-01T10:0{}:00Z</time></trkpt>"
    for path, minutes in {"up/ann/a/ride.gpx": (0, 1), "up/ann/ride.gpx": (5, 6), "up/ann/b.GPX": (1, 3), "up/bo/x/ride.gpx": (2, 4), "up/bo/no.txt": (1,), "up/bo/bad.gpx": ()}.items():
        file = tmp_path / "files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        points = "".join(point.format(45 + m / 1000, m) for m in minutes)
        file.write_text(f"<gpx><trk><trkseg>{points}</trkseg></trk></gpx>" if points else "<gpx>")
    got = gpx_jobs.storage_folder_summary(spark, f"file:{tmp_path}/files", str(tmp_path / "out")).orderBy("athlete", "track_id").collect()
    assert [(x["athlete"], x["file_name"], x["track_id"], round(x["duration_heures"] * 60)) for x in got] == [("ann", "b.GPX", 0, 2), ("ann", "ride.gpx", 1, 6), ("bo", "ride.gpx", 0, 2)]
    assert [x["source_path"] for x in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == ["up/bo/bad.gpx"]
