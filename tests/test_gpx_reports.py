"""Duplicate-name and duplicate-content reports on a small listing built here, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from trackspark.plans import gpx_jobs
from trackspark.sources import gpx

# Made-up upload paths and contents: repeated base names, one copy under another folder,
# an upper-case extension and a non-GPX file.
LISTING = [
    ("uploads/a/2023/Morning_Ride.gpx", b"<gpx>1</gpx>"),
    ("uploads/b/2023/Morning_Ride.gpx", b"<gpx>2</gpx>"),
    ("uploads/c/old/Morning_Ride.GPX", b"<gpx>1</gpx>"),
    ("uploads/a/2024/track.gpx", b"<gpx>3</gpx>"),
    ("uploads/a/2024/notes.txt", b"<gpx>3</gpx>"),
    ("uploads/b/copy/other.gpx", b"<gpx>3</gpx>"),
]


def listing_df(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in LISTING],
                                 "path string, modification_time timestamp, length long, content binary")


def test_duplicate_names_and_contents(spark, monkeypatch):
    monkeypatch.setattr(gpx_jobs, "folder_listing", lambda s, b: listing_df(s))
    names = {r.file_name: (r.sources, r.distinct_contents) for r in gpx_jobs.duplicate_gpx_names(spark, "unused").collect()}
    by_name = defaultdict(list)
    for p, c in LISTING:
        if p.lower().endswith(".gpx"):
            by_name[p.rsplit("/", 1)[1]].append(c)
    want = {n: (len(cs), len(set(cs))) for n, cs in by_name.items() if len(cs) > 1}
    assert names == want

    copies = {r.path: (r.first_path, r.copies) for r in gpx_jobs.duplicate_recordings(spark, "unused").collect()}
    groups = defaultdict(list)
    for p, c in LISTING:
        if p.lower().endswith(".gpx"):
            groups[c].append(p)
    want = {p: (min(ps), len(ps)) for ps in groups.values() if len(ps) > 1 for p in ps}
    assert copies == want


def test_document_count_matches_listing(spark):
    base = scale_dir("odd")
    counts = {r.source: r.documents for r in gpx_jobs.gpx_document_count(spark, base).collect()}
    listing = gpx_jobs.folder_listing(spark, base)
    assert counts["folder"] == listing.where(F.lower("path").endswith(".gpx")).count()
    assert counts["archive"] == gpx_jobs.unpack_gpx_archives(spark, base).count()
    assert gpx.gpx_documents(listing).count() == counts["folder"]
