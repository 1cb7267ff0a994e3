"""Damaged and unusual input: the rest of a batch goes on, and the bad item is reported. All documents are made up."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from trackspark.functions import format_fixed, parse_time
from trackspark.operators.insights import visited_cells
from trackspark.session import use_utc
from trackspark.sources import archives, csv_files, gpx
from trackspark.streaming.gpx_stream import StreamPaths, start_gpx_ingest, stored_points

POINT = '<trkpt lat="45.0" lon="5.0"><time>2023-05-01T10:00:00Z</time><extensions>{}</extensions></trkpt>'
SPEED = "<a:x><a:velocity_smooth>3.5</a:velocity_smooth><a:note>{}</a:note></a:x>"


def document(extensions: str = "", kind: str = "Ride", after: str = "") -> bytes:
    return f'<gpx xmlns="g" xmlns:a="a"><trk><type>{kind}</type><trkseg>{POINT.format(extensions)}</trkseg></trk></gpx>{after}'.encode()


def parsed(spark, *contents):
    use_utc(spark)
    rows = [(f"{i}.gpx", bytearray(x)) for i, x in enumerate(contents)]
    return gpx.parse_documents(gpx.gpx_documents(spark.createDataFrame(rows, "path string, content binary")))


@pytest.mark.parametrize("note", ["a &amp; b", "1 &lt; 2", "&lt;b&gt;"])
def test_escaped_text_beside_a_speed(spark, note):
    assert gpx.flatten_fixes(parsed(spark, document(SPEED.format(note)))).first()["sensor_speed"] == 3.5


def test_speed_is_a_grandchild(spark):
    """Not a child of the extensions, and not a grandchild's own child."""
    deep = "<a:x><a:y><a:velocity_smooth>7</a:velocity_smooth></a:y></a:x>"
    docs = parsed(spark, document(deep), document("<a:velocity_smooth>7</a:velocity_smooth>"), document(SPEED.format("") + deep))
    assert {x["source_path"]: x["sensor_speed"] for x in gpx.flatten_fixes(docs).collect()} == {"0.gpx": None, "1.gpx": None, "2.gpx": 3.5}


def test_text_after_the_root_is_not_xml(spark):
    docs = parsed(spark, document(), document(after="text"), document(after="<gpx></gpx>"), document(after="\n<!-- end -->\n"))
    assert {x["source_path"]: x["reason"] for x in gpx.quarantined(docs).collect()} == {"1.gpx": "xml", "2.gpx": "xml"}


def test_type_text_keeps_its_spaces(spark):
    assert gpx.flatten_fixes(parsed(spark, document(kind=" Ride "))).first()["activity_type"] == " Ride "


def test_damaged_member_is_kept_and_reported(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("bad.gpx", os.urandom(50) * 40)
        archive.writestr("good.gpx", document())
    content = bytearray(buffer.getvalue())
    content[37:60] = b"\xff" * 23  # inside the first member's compressed data
    members = archives.archive_members(spark.createDataFrame([("a.zip", content)], "path string, content binary"))
    docs = gpx.parse_documents(gpx.gpx_documents(archives.member_documents(archives.unpack_gpx(members))))
    assert [(x["file_name"], x["length"], x["reason"]) for x in gpx.quarantined(docs).collect()] == [("bad.gpx", 2000, "damaged")]
    assert gpx.flatten_fixes(docs).count() == 1


def test_inventory_of_unusual_archives(spark):
    """An archive without entries opens, and a damaged member keeps its listed size."""
    empty, damaged = io.BytesIO(), io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    with zipfile.ZipFile(damaged, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("bad.gpx", os.urandom(50) * 40)
    content = bytearray(damaged.getvalue())
    content[37:60] = b"\xff" * 23
    table = spark.createDataFrame([("e.zip", bytearray(empty.getvalue())), ("d.zip", content), ("x.zip", bytearray(b"no"))], "path string, content binary")
    got = archives.inventory(table, archives.archive_members(table, unpack=False)).collect()
    assert sorted(map(tuple, got)) == [("d.zip", True, 1, 1, 0, 2000), ("e.zip", True, 0, 0, 0, 0), ("x.zip", False, 0, 0, 0, 0)]


def test_csv_fields_with_line_breaks(spark, tmp_path):
    rows = [(0, 'a\n"b"', "1"), (1, "c", "x\n\ny"), (2, "d\r", None), (3, "e", "f")]
    table = spark.createDataFrame(rows, "k int, x string, y string")
    csv_files.write_single_csv(table, ["x", "y"], str(tmp_path / "one.csv"), [table.k.asc()])
    back = csv_files.read_numbered_lines(spark, str(tmp_path / "one.csv"), table.select("x", "y").schema).orderBy("line_no").collect()
    assert list(map(tuple, back)) == [(2, *rows[0][1:]), (4, *rows[1][1:]), (7, *rows[2][1:]), (8, *rows[3][1:])]
    csv_files.write_csv_folder(table, str(tmp_path / "t"))
    assert sorted(map(tuple, csv_files.read_csv_folder(spark, str(tmp_path / "t"), table.schema).collect())) == rows


def test_times_need_a_date_and_a_clock_time(spark):
    use_utc(spark)
    rows = spark.createDataFrame([("10:00:00",), ("2023",), ("2023-05-01T10:00Z",), ("2023-05-01T12:00+02:00",)], "t string")
    assert [x[0] for x in rows.select(parse_time("t")).collect()] == [None, None, *[dt.datetime(2023, 5, 1, 10)] * 2]


def test_display_text_rounds_the_exact_value(spark):
    rows = spark.createDataFrame([(0.15,), (12.45,), (1234.0,)], "v double")
    assert [x[0] for x in rows.select(format_fixed(rows.v, 1)).collect()] == ["0.1", "12.4", "1234.0"]


def test_csv_keeps_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" a ", "b")], "x string, y string")
    csv_files.write_csv_folder(rows, str(tmp_path / "t"))
    assert csv_files.read_csv_folder(spark, str(tmp_path / "t"), rows.schema).first() == rows.first()


def test_absurd_latitude_does_not_stop_the_cell_count(spark):
    rows = spark.createDataFrame([("Road", 45123456.0, 5.0), ("Road", 45.0, 5.0)], "activity_short string, lat double, lon double")
    assert visited_cells(rows).first()["cells_estimate"] == 2


def test_stream_takes_files_with_old_dates(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = StreamPaths(*(str(tmp_path / x) for x in ("points", "quarantine", "checkpoint")))
    for name, age_days in (("new.gpx", 0), ("old.gpx", 30)):
        (landing / name).write_bytes(document())
        when = dt.datetime.now().timestamp() - 86400 * age_days
        os.utime(landing / name, (when, when))
        start_gpx_ingest(spark, str(landing), paths).awaitTermination()
    assert {x["file_name"] for x in stored_points(spark, paths).collect()} == {"new.gpx", "old.gpx"}
