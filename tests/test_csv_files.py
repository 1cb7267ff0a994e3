"""CSV sinks: the single-file point export against Python's csv module, and the enriched round trip."""

from __future__ import annotations

import csv
import math
import os

import pytest

from tests.conftest import scale_dir
from trackspark.plans import gpx_jobs
from trackspark.schemas import POINT_COLUMNS
from trackspark.session import work_dir
from trackspark.sources import csv_files


def test_single_file_export_matches_points(spark):
    base = scale_dir("odd")
    folder = work_dir(spark, "test-csv")
    points = gpx_jobs.write_read(gpx_jobs.ingest_documents(gpx_jobs.folder_documents(spark, base)), f"{folder}/points")
    path = f"{folder}/track_points.csv"
    gpx_jobs.export_points_csv(points, path)
    gpx_jobs.export_points_csv(points, path)  # a second export overwrites the first
    local = path.removeprefix("file:")
    assert os.path.isfile(local)
    with open(local, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == POINT_COLUMNS
    want = points.orderBy("source_path", "track_idx", "segment_idx", "point_seq").select(POINT_COLUMNS).collect()
    assert len(lines) - 1 == len(want)
    for got, row in zip(lines[1:], want):
        for text, value in zip(got, row):
            if value is None:
                assert text == ""
            elif isinstance(value, float):
                assert float(text) == value or (math.isnan(value) and math.isnan(float(text)))
            elif isinstance(value, str):
                assert text == value
    back = gpx_jobs.read_points_csv(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(2, len(lines) + 1))
    assert [list(r)[1:] for r in back] == lines[1:]


def test_quoting_of_commas_and_quotes(spark):
    # Made-up names with a comma and a quote.
    df = spark.createDataFrame([(0, 'a,b.gpx', None), (1, 'say "hi".gpx', "Ride")], "k int, file_name string, activity_type string")
    path = f"{work_dir(spark, 'test-quote')}/x.csv"
    from trackspark.sources.csv_files import write_single_csv
    write_single_csv(df, ["file_name", "activity_type"], path, [df.k.asc()])
    with open(path.removeprefix("file:"), encoding="utf-8") as fh:
        assert fh.read() == 'file_name,activity_type\n"a,b.gpx",\n"say ""hi"".gpx",Ride\n'


def test_part_files_stay_small(spark, tmp_path):
    """One partition gives several part files, since each is read by one task; fields with line breaks stay whole."""
    rows = spark.range(0, 25, 1, 1).selectExpr("id", "concat('a\n', id) AS text")
    csv_files.write_csv_folder(rows, str(tmp_path / "rows"), part_rows=10)
    assert len(list((tmp_path / "rows").glob("part-*.csv"))) == 3
    assert sorted(csv_files.read_csv_folder(spark, str(tmp_path / "rows"), rows.schema).collect()) == sorted(rows.collect())
