"""Scalar functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from trackspark.functions import  parse_number, parse_time, short_activity
from trackspark.functions.parsing import decode_utf8, has_gpx_extension, last_number, repair_timestamps
from trackspark.operators.ordered import median_of
from trackspark.session import use_utc


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_number_lenient(spark):
    vals = ["1.5", " -2 ", "abc", "nan", "", None, "1e3", ".5", "inf", "3."]
    got = [r[0] for r in one_col(spark, vals).select(parse_number("v")).collect()]
    assert got == [1.5, -2.0, None, None, None, None, 1000.0, 0.5, None, 3.0]


def test_parse_time_forms(spark):
    use_utc(spark)
    vals = ["2023-05-01T10:00:00Z", "2023-05-01T12:00:00+02:00", "2023-05-01T06:00:00-04:00",
            "2023-05-01T10:00:00.250Z", "2023-05-01T10:00:00", "", "garbage", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_time("v")).collect()]
    base = dt.datetime(2023, 5, 1, 10, 0, 0)
    assert got[:3] == [base, base, base]
    assert got[3] == base.replace(microsecond=250000)
    assert got[4] == base
    assert got[5:] == [None, None, None]


def test_repair_offset_z(spark):
    got = one_col(spark, ["<time>2023-05-01T10:00:00+02:00Z</time>"]).select(repair_timestamps("v")).first()[0]
    assert got == "<time>2023-05-01T10:00:00Z</time>"


def test_short_labels(spark):
    vals = ["Ride", "ride", "GravelRide", "Swim", None, "TrailRun"]
    got = [r[0] for r in one_col(spark, vals).select(short_activity(F.col("v"))).collect()]
    assert got == ["Road", "ride", "Gravel", "Swim", "Other", "Trail"]


def test_median_of(spark):
    df = spark.createDataFrame([([3.0, 1.0, 2.0],), ([4.0, 1.0],), ([],)], "v array<double>")
    assert [r[0] for r in df.select(median_of(F.col("v"))).collect()] == [2.0, 2.5, None]


def test_bytes_and_extensions(spark):
    # Made-up document bytes: a byte-order mark, Latin-1 text and plain text.
    df = spark.createDataFrame([(b"\xef\xbb\xbf<gpx/>", "a/x.GPX"), ("caf\xe9".encode("latin-1"), "b.gpx.bak"),
                                (b"ok", "c.gpx")], "c binary, p string")
    rows = df.select(decode_utf8("c").alias("t"), has_gpx_extension("p").alias("g")).collect()
    assert [r.t for r in rows] == ["<gpx/>", None, "ok"]
    assert [r.g for r in rows] == [True, False, True]


def test_last_number(spark):
    df = spark.createDataFrame([(["1.0", "n/a"],), (["2", "3.5"],), ([],)], "v array<string>")
    assert [r[0] for r in df.select(last_number(F.col("v"))).collect()] == [1.0, 3.5, None]
