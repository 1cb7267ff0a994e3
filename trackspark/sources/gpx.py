"""GPX documents: discovery, decoding, parsing and flattening into one row per fix.

Documents arrive as rows of (path, content bytes), either from a folder listing table or
from Spark's ``binaryFile`` source over storage. Parsing uses ``from_xml`` with a fixed
schema, so it runs inside the JVM on the executors; each document is one row, and its
points come out with ``posexplode``, which also records document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions import base_name, decode_utf8, has_gpx_extension, last_number, parse_number, parse_time, repair_timestamps
from trackspark.functions.parsing import count_repairs
from trackspark.schemas import FIX_COLUMNS, GPX_DOCUMENT
from trackspark.sources.tables import spread

# Speed readings are elements whose tag contains 'velocity_smooth' inside a child of <extensions>. The
# extensions come as text whose escaped characters are already decoded, so they need not be XML any more.
CHILD_PATTERN = r"(?s)<([\w:.\-]+)(?:\s[^>]*)?(?<!/)>(.*?)</\1\s*>"
SPEED_PATTERN = r"^<(?:[\w.\-]+:)?[\w.\-]*velocity_smooth[\w.\-]*(?:\s[^>]*)?>([^<]*)</"
# Anything but comments and processing instructions after the root element.
AFTER_ROOT_PATTERN = r"(?s)</(?:[\w.\-]+:)?gpx\s*>\s*(?:(?:<!--.*?-->|<\?.*?\?>)\s*)*(?:[^\s<]|<[^!?])"


def read_gpx_folder(spark: SparkSession, path: str) -> DataFrame:
    """List GPX files under ``path`` recursively, any letter case of '.gpx', with their bytes.

    Returns (path, modification_time, length, content), the shape of a folder listing.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[gG][pP][xX]")
        .load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def gpx_documents(listing: DataFrame) -> DataFrame:
    """GPX rows of a folder listing: (source_path, file_name, content, text, length).

    Only paths ending in '.gpx' (any case) are kept. ``text`` is the content decoded as
    UTF-8 without a leading byte-order mark, or null when the bytes are not valid UTF-8.
    """
    size = F.octet_length("content")
    if "length" in listing.columns:  # known even where the bytes could not be unpacked
        size = F.coalesce(size, "length")
    return listing.where(has_gpx_extension("path")).select(
        F.col("path").alias("source_path"), base_name("path").alias("file_name"), "content",
        decode_utf8("content").alias("text"), size.cast("long").alias("length"),
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed tree after timestamp repair) and ``reason``.

    ``reason`` is 'damaged' for documents whose bytes could not be unpacked, 'encoding' for bytes that are not UTF-8, 'xml' for text that is not
    well-formed XML, and null for readable documents.
    """
    docs = spread(docs, "source_path")
    doc = F.from_xml(repair_timestamps(F.col("text")), GPX_DOCUMENT, {"ignoreNamespace": "true", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"})
    parsed = docs.withColumn("doc", F.when(F.col("text").isNotNull(), doc))
    reason = (
        F.when(F.col("content").isNull(), F.lit("damaged"))
        .when(F.col("text").isNull(), F.lit("encoding"))
        .when(F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull() | F.col("text").rlike(AFTER_ROOT_PATTERN), F.lit("xml"))
    )
    return parsed.withColumn("reason", reason)


def sensor_speed(extensions: Column) -> Column:
    """Last numeric speed reading under a point's <extensions>, or null."""
    children = F.regexp_extract_all(extensions, F.lit(CHILD_PATTERN), F.lit(2))
    elements = F.flatten(F.transform(children, lambda child: F.regexp_extract_all(child, F.lit(CHILD_PATTERN), F.lit(0))))
    found = F.transform(elements, lambda element: F.regexp_extract(element, SPEED_PATTERN, 1))
    return F.when(extensions.contains("velocity_smooth"), last_number(found))


def rows_where(parsed: DataFrame, cond: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows of ``parsed`` where ``cond`` holds, parsing each document once.

    Written as an inline of a zero- or one-element array rather than a filter: a filter on
    the parsed tree would be pushed below the projection that parses, and parse again.
    """
    return parsed.select(F.inline(F.when(cond, F.array(F.struct(*columns)))))


def flatten_fixes(parsed: DataFrame) -> DataFrame:
    """One row per track point of readable documents, with document-order indexes.

    Waypoints and route points give no rows; empty tracks and segments give none either.
    """
    # Unreadable documents explode an absent track list (no rows) instead of being filtered
    # out: a filter on the parsed tree would be pushed below the projection and parse each
    # document again inside the filter.
    tracks = F.when(F.col("reason").isNull(), F.col("doc.trk"))
    trk = parsed.select("source_path", "file_name", F.posexplode(tracks).alias("track_idx", "trk"))
    seg = trk.select(
        "source_path", "file_name", "track_idx", F.coalesce(F.col("trk.type"), F.lit("")).alias("activity_type"),
        F.posexplode("trk.trkseg").alias("segment_idx", "seg"),
    )
    pt = seg.select("source_path", "file_name", "track_idx", "segment_idx", "activity_type",
                    F.posexplode("seg.trkpt").alias("point_seq", "pt"))
    return pt.select(
        "source_path", "file_name", "track_idx", "segment_idx", "point_seq", "activity_type",
        parse_number(F.col("pt._lat")).alias("lat"),
        parse_number(F.col("pt._lon")).alias("lon"),
        parse_number(F.col("pt.ele")).alias("ele"),
        parse_time(F.col("pt.time")).alias("time"),
        sensor_speed(F.col("pt.extensions")).alias("sensor_speed"),
    ).select(FIX_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Documents that cannot be read: (source_path, file_name, length, reason); see ``parse_documents`` for the reasons."""
    return rows_where(parsed, F.col("reason").isNotNull(), [
        F.col("source_path"), F.col("file_name"), F.col("length"), F.col("reason")])


def document_quality(parsed: DataFrame) -> DataFrame:
    """Per readable document: tracks, segments, points, missing values, repairs, waypoints, untyped tracks."""
    trk = F.coalesce(F.col("doc.trk"), F.array())
    segs = F.flatten(F.transform(trk, lambda t: F.coalesce(t["trkseg"], F.array())))
    pts = F.flatten(F.transform(segs, lambda s: F.coalesce(s["trkpt"], F.array())))

    def missing(c: Column) -> Column:
        return c.isNull() | (F.trim(c) == "")

    return rows_where(parsed, F.col("reason").isNull(), [
        F.col("source_path"),
        F.size(trk).cast("long").alias("tracks"),
        F.size(segs).cast("long").alias("segments"),
        F.size(pts).cast("long").alias("points"),
        F.size(F.filter(pts, lambda p: missing(p["ele"]))).cast("long").alias("no_elevation"),
        F.size(F.filter(pts, lambda p: missing(p["time"]))).cast("long").alias("no_time"),
        count_repairs(F.col("text")).cast("long").alias("repaired"),
        F.size(F.coalesce(F.col("doc.wpt"), F.array())).cast("long").alias("waypoints"),
        F.size(F.filter(trk, lambda t: missing(t["type"]))).cast("long").alias("untyped_tracks"),
    ])
