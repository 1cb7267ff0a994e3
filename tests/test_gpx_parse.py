"""GPX parsing against a plain-Python ElementTree reading of the same documents."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from tests.conftest import scale_dir
from trackspark.plans import gpx_jobs
from trackspark.sources import gpx


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def number(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()):
        return None
    return float(text.strip())


def brute_force(rows):
    out, bad = set(), set()
    for path, content in rows:
        if not path.lower().endswith(".gpx"):
            continue
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            bad.add((path, "encoding"))
            continue
        text = re.sub(r"\+[0-9]{2}:[0-9]{2}Z", "Z", text.lstrip("﻿"))
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            bad.add((path, "xml"))
            continue
        trks = [e for e in root if local(e.tag) == "trk"]
        for ti, trk in enumerate(trks):
            segs = [e for e in trk if local(e.tag) == "trkseg"]
            for si, seg in enumerate(segs):
                pts = [e for e in seg if local(e.tag) == "trkpt"]
                for pi, pt in enumerate(pts):
                    ele = next((e.text for e in pt if local(e.tag) == "ele"), None)
                    out.add((path, ti, si, pi, number(pt.get("lat")), number(pt.get("lon")), number(ele)))
    return out, bad


def test_parse_matches_elementtree(spark):
    base = scale_dir("odd")
    listing = gpx_jobs.folder_listing(spark, base)
    want, want_bad = brute_force((r.path, r.content) for r in listing.select("path", "content").toLocalIterator())
    fixes = gpx_jobs.gpx_parse_fixes(spark, base).select(
        "source_path", "track_idx", "segment_idx", "point_seq", "lat", "lon", "ele").collect()
    got = {tuple(r) for r in fixes}
    assert len(fixes) == len(got)
    assert got == want
    bad = {(r.source_path, r.reason) for r in gpx.quarantined(gpx.parse_documents(gpx.gpx_documents(listing))).collect()}
    assert bad == want_bad
