"""WARC archives: write web pages as compressed records and read archives of any size in parallel.

An archive is a series of gzip members, one for each record, so a reader may begin at any member. Spark's text
source serves as the byte-range reader: with the gzip magic as its line separator it cuts a file's byte ranges at
every occurrence, and gives each range the members that begin in it. The magic also turns up inside compressed
data, so each candidate is checked by decoding its start; what is no member belongs to the record before it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.sized import small_batches
from trackspark.session import work_dir

SCHEMA = pa.schema(
    [(x, pa.string()) for x in ("record_type", "target_uri", "record_id", "refers_to", "payload_digest")] + [("payload_length", pa.int64()), ("page_id", pa.string()), ("payload", pa.binary())]
)
MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD = "record_type string, target_uri string, record_id string, refers_to string, payload_digest string, payload_length long, page_id string, payload binary"


def make_record(kind: str, uri: str | None, record_id: str, payload: bytes, extra: dict[str, str]) -> bytes:
    """One WARC record as a gzip member. Line breaks in header values become spaces."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri or "", "Content-Type": "text/html"} | extra
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in head.items()] + [f"Content-Length: {len(payload)}"]
    member = gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + payload + b"\r\n\r\n", 6, mtime=0)
    # The writer ends each row with a zero byte, so a member must end in one: its size field does below 16 MB.
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def record_name(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) below ``path``, an unused folder.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads with at least ``revisit_bytes``
    bytes, the one with the largest page_id is stored; the others become revisit records that refer to it and
    have no payload of their own. Each output file is an archive, committed whole by Spark's writer.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    rows = rows.join(repeated.where("n > 1").drop("n"), "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for row in range(len(batch)):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                revisit = x["original"] is not None and x["original"] != x["page_id"]
                extra = {"WARC-Payload-Digest": f"sha1:{x['digest']}", "X-Page-ID": x["page_id"], "X-Payload-Length": len(x["payload"])}
                if revisit:
                    extra |= {"WARC-Refers-To": record_name(x["original"]), "X-Refers-To-Page-ID": x["original"]}
                members.append(make_record("revisit" if revisit else "response", x["url"], record_name(x["page_id"]), b"" if revisit else x["payload"], extra))
            yield pa.RecordBatch.from_pydict({"record": pa.array(members, pa.binary())})

    # A binary value cast to string keeps its bytes, and the text writer puts them out as they are.
    small_batches(rows.select("page_id", "url", "payload", "digest", "original")).mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def parse_record(member: bytes) -> dict[str, object] | None:
    """The fields of a record, or None for a member without one."""
    data = zlib.decompressobj(31).decompress(member)
    head, _, body = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        return None
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    body = body[: int(fields.get("Content-Length", 0))]
    digest, size = hashlib.sha1(body).hexdigest(), len(body)
    if fields.get("WARC-Type") == "revisit":  # the payload is stored elsewhere
        digest, size = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(fields.get("X-Payload-Length", 0))
    return {
        "record_type": fields.get("WARC-Type"), "target_uri": fields.get("WARC-Target-URI"), "record_id": fields.get("WARC-Record-ID"),
        "refers_to": fields.get("X-Refers-To-Page-ID"), "payload_digest": digest,
        "payload_length": size, "page_id": fields.get("X-Page-ID"), "payload": body,
    }


def begins_record(candidate: bytes) -> bool | None:
    """Whether bytes that begin with the gzip magic decode to the start of a WARC record; None if they are too few."""
    decoder = zlib.decompressobj(31)
    try:
        start = decoder.decompress(candidate[:4096], 5)
    except zlib.error:
        return False
    if len(start) == 5 or decoder.eof or len(candidate) >= 4096:
        return start == b"WARC/"
    return None


def is_whole(member: bytes) -> bool:
    """Whether the gzip member is complete."""
    decoder = zlib.decompressobj(31)
    try:
        decoder.decompress(member)
    except zlib.error:
        return False
    return decoder.eof


FRAGMENT = "file string, at long, leads boolean, whole boolean, member binary"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the chunks of each byte range together to members.

    ``at`` puts the fragments of a file in order. ``leads``: the bytes begin a record; else they go on with one of
    an earlier range; null if only the next range can tell. ``whole``: none are missing.
    """
    place, parts, leads, n = None, [], False, 0
    waiting: list[bytes] = []  # chunks that are too short to tell whether they begin a record
    for batch in batches:
        rows = []
        for chunk, file, at in zip(batch["chunk"], batch["file"], batch["at"]):
            here, piece = (file.as_py(), at.as_py()), chunk.as_py()
            if here != place:
                rows += _last(place, n, leads, parts, waiting)
            if here == place or here[1] > 0:
                piece = MAGIC + piece  # only a file's first chunk has no magic before it
            if here != place:
                place, parts, leads, n, waiting = here, [], False, 0, []
            waiting.append(piece)
            while waiting and (starts := begins_record(b"".join(waiting))) is not None:
                if starts:
                    rows.append((place[0], place[1] + n, leads, b"".join(parts)))
                    parts, leads, n = [], True, n + 1
                parts.append(waiting.pop(0))
        yield _fragments(rows)
    yield _fragments(_last(place, n, leads, parts, waiting))


def _last(place: tuple[str, int] | None, n: int, leads: bool, parts: list[bytes], waiting: list[bytes]) -> list[tuple[str, int, bool | None, bytes]]:
    """The fragments that a byte range ends with. Each has bytes of its own, so their places stay below the next range's."""
    if place is None:
        return []
    return [(place[0], place[1] + n + k, known, x) for k, (known, x) in enumerate([(leads, b"".join(parts)), *((None, x) for x in waiting)])]


def _fragments(rows: list[tuple[str, int, bool | None, bytes]]) -> pa.RecordBatch:
    rows = [(file, at, leads, bool(leads) and is_whole(member), member) for file, at, leads, member in rows if member]
    names = ("file", "at", "leads", "whole", "member")
    types = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
    return pa.RecordBatch.from_pydict({name: pa.array([x[k] for x in rows], kind) for k, (name, kind) in enumerate(zip(names, types))})


def _starts(rows: list[dict[str, object]], i: int) -> bool:
    """Whether fragment ``i`` begins a record, judged with the ones after it where it is too short."""
    leads, data = rows[i]["leads"], b""
    for row in rows[i:]:
        if leads is not None:
            break
        data += row["member"]
        leads = begins_record(data)
    return bool(leads)


def _mend(table: pa.Table) -> pa.Table:
    """Join the fragments of one file's cut members in the order of the file."""
    rows = sorted(table.to_pylist(), key=lambda x: x["at"])
    members: list[list[bytes]] = []
    for i, row in enumerate(rows):
        if not members or _starts(rows, i):
            members.append([])
        members[-1].append(row["member"])
    return pa.table({"member": pa.array([x for x in map(b"".join, members) if is_whole(x)], pa.binary())})


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [parse_record(x.as_py()) for x in batch["member"]]
        yield pa.RecordBatch.from_pylist([x for x in records if x], schema=SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, with the columns of ``RECORD``.

    Where a false magic lies in the record that a byte range ends in, the rest of that record comes with the
    next range. Such fragments, about one in 16 million bytes times the share of cut records, are joined by file.

    Digest and length are those of the payload as read; revisit records have none and give those of their headers.
    Spark does not cut files named ``.gz`` into ranges, so one task streams through each of them.
    """
    # Without a stand-in for the codec of that ending, such files would arrive unpacked and without members.
    raw = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"}
    # Hadoop's client library reads the second name, its other builds the first.
    raw |= {f"{x}io.compress.passthrough.extension": ".gz" for x in ("", "org.apache.hadoop.shaded.")}
    chunks = spark.read.options(**raw).option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    ranges = chunks.select(F.col("value").cast("binary").alias("chunk"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    stored = work_dir(spark, "warc-members")
    small_batches(ranges).mapInArrow(_members, FRAGMENT).write.parquet(stored)
    members = spark.read.parquet(stored)
    mended = members.where("NOT whole").groupBy("file").applyInArrow(_mend, "member binary")
    return members.where("whole").select("member").union(mended).mapInArrow(_parse, RECORD)
