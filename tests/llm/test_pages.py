"""Archives, URL verdicts and the secret scan, on small made-up rows."""

from __future__ import annotations

import hashlib
import shutil

import pyarrow as pa

from trackspark.llm import secrets, url_filter, warc


def test_archive_round_trip(spark, tmp_path):
    big = "<p>" + "né " * 500
    rows = [(1, "http://a/", big), (2, None, big), (3, "http://b/\r\nX: y", None), (4, "http://c/", "x"), (5, "http://d/", "x"), (6, "u", "\x1f\x08" * 4000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    # Byte ranges far smaller than a record, so that many hold no record's start.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = {int(x["page_id"]): x for x in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id]["payload_length"], got[page_id]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert bytes(got[page_id]["payload"]) == (b"" if page_id == 1 else data)
    assert (got[1]["record_type"], got[1]["refers_to"], got[2]["record_type"]) == ("revisit", "2", "response")
    (tmp_path / "named").mkdir()
    for k, file in enumerate((tmp_path / "archives").glob("part-*")):
        shutil.copy(file, tmp_path / "named" / f"{k}.warc.gz")
    named = warc.read_archives(spark, str(tmp_path / "named"))
    assert {int(x["page_id"]): x["payload_digest"] for x in named.collect()} == {k: x["payload_digest"] for k, x in got.items()}


def test_damage_shows_in_the_digest():
    member = warc.make_record("response", "u", "1", b"as written", {"WARC-Payload-Digest": "sha1:0", "X-Payload-Length": "3"})
    record = warc.parse_record(member)
    assert (record["payload_digest"], record["payload_length"]) == (hashlib.sha1(b"as written").hexdigest(), 10)


def test_magic_near_a_start():
    """A made-up member whose header holds the gzip magic, so that its first bytes decode to nothing yet."""
    members = [warc.make_record("response", f"http://{i}/", str(i), b"text" * 50, {"X-Page-ID": str(i)}) + b"\0" for i in range(3)]
    members[1] = members[1][:3] + b"\x10" + members[1][4:10] + b"a " + warc.MAGIC + b" b\0" + members[1][10:]
    for size in (5, 20, 64, 150, 1000):  # bytes of a range; each has the chunks that begin in it
        rows, at = [], 0
        for chunk in b"".join(members).split(warc.MAGIC):
            rows.append({"chunk": chunk, "file": "f", "at": max(0, at - 1) // size * size})
            at += len(chunk) + len(warc.MAGIC)
        found = pa.Table.from_batches(warc._members(iter([pa.RecordBatch.from_pylist(rows)]))).to_pylist()
        cut = [x for x in found if not x["whole"]]
        mended = warc._mend(pa.Table.from_pylist(cut))["member"].to_pylist() if cut else []
        assert sorted([x["member"] for x in found if x["whole"]] + mended) == sorted(members)


def test_url_verdicts(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow")]
    urls = ["http://A.net/en/1?x", "http://b.a.net/de", "http://ba.net", "x", None, "https://bad.org/y", "https://sub.good.org#://z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = sorted(map(tuple, url_filter.judge_urls(pages, rules, url_filter.hosts_with_terms(pages, ["bad"])).collect()))
    assert got == [
        (0, "a.net", "/en/1", "a.net/en/", "allow"), (1, "b.a.net", "/de", "net/", "block"), (2, "ba.net", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "bad.org", "/y", None, "block"), (6, "sub.good.org", "", None, "allow"),
    ]


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) AS key", "id % 7 = 0 AS listed")
    cascade = url_filter.build_cascade(universe)
    rows = universe.toPandas()
    assert len(cascade.levels) > 1
    assert (cascade.contains(rows["key"].to_numpy()) == rows["listed"].to_numpy()).all()


def test_secret_scan(spark):
    """Made-up credentials and harmless look-alikes; the last ones are not used in training."""
    texts = []
    for i in range(80):
        digest = hashlib.sha1(str(i).encode()).hexdigest()
        texts.append((i, [f"my password={digest[:20]} ok", f"write to user{i}@mail{i}.example.com now", f"card {4 * 10**15 + i} end"][i % 3]))
    docs = spark.createDataFrame([*texts, (99, None), (98, "")], "doc_id long, text string")
    findings = secrets.find_candidates(docs, ["mail", "example", "user", "com"])
    model = secrets.fit_forest(secrets.label_by_issuer(findings.where("doc_id < 50")))
    judged = secrets.judge_findings(findings.where("doc_id >= 50"), model).collect()
    assert len(judged) == 30
    assert all(x["is_secret"] == (x["doc_id"] % 3 == 0) for x in judged)
