"""ZIP exports of recordings.

Spark has no ZIP source, so archives are opened in Python workers with ``mapInPandas``:
each archive row yields one row per member listed in its central directory. Arrow batches
are capped in bytes by Spark (``spark.sql.execution.arrow.maxBytesPerBatch``), and each
archive's members are emitted as their own batch, so memory is bounded by one archive.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.functions import base_name
from trackspark.schemas import ARCHIVE_MEMBER

MEMBER_COLUMNS = [f.name for f in ARCHIVE_MEMBER.fields]


def _members(path: str, content: bytes, unpack: bool) -> pd.DataFrame:
    rows = []
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return pd.DataFrame([(path, False, None, None, None, None, None)], columns=MEMBER_COLUMNS)
    if not infos:
        return pd.DataFrame([(path, True, None, None, None, None, None)], columns=MEMBER_COLUMNS)
    for info in infos:
        is_dir = info.is_dir()
        is_gpx = (not is_dir) and info.filename.lower().endswith(".gpx")
        data = None
        if is_gpx and unpack:
            try:
                data = zf.read(info)
            except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, NotImplementedError, RuntimeError):
                data = None
        rows.append((path, True, info.filename, is_dir, is_gpx, int(info.file_size), data))
    return pd.DataFrame(rows, columns=MEMBER_COLUMNS)


def archive_members(archives: DataFrame, unpack: bool = True) -> DataFrame:
    """One row per entry of each archive's central directory.

    An archive that does not open gives one row with ``opens`` false, and one without entries a row without a name.
    GPX members carry their uncompressed bytes (null when the member cannot be decompressed), unless ``unpack`` is
    false: then only the central directory is read."""

    def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield _members(path, bytes(content) if content is not None else b"", unpack)

    return archives.select("path", "content").mapInPandas(list_members, ARCHIVE_MEMBER)


def unpack_gpx(members: DataFrame) -> DataFrame:
    """GPX members (name ending in '.gpx' in any case, not folders, at any depth), with bytes.

    A damaged member has null ``content``. ``size`` is the uncompressed size that the central directory gives.
    """
    return members.where("is_gpx").select(
        "archive_path", "member_name", base_name("member_name").alias("file_name"), "content", "size")


def member_documents(unpacked: DataFrame) -> DataFrame:
    """Archive members shaped as a folder listing: path is 'archive!/member'."""
    return unpacked.select(F.concat("archive_path", F.lit("!/"), "member_name").alias("path"), "content", F.col("size").alias("length"))


def inventory(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Per archive: does it open, entries listed, GPX members, other members, GPX bytes."""
    taken = F.coalesce("is_gpx", F.lit(False))
    per = members.groupBy(F.col("archive_path").alias("path")).agg(
        F.max(F.col("opens").cast("int")).cast("boolean").alias("opens"),
        F.count("member_name").alias("members"),
        F.count(F.when(taken, 1)).alias("gpx_members"),
        F.count(F.when(~F.col("is_dir") & ~taken, 1)).alias("other_members"),
        F.coalesce(F.sum(F.when(taken, F.col("size"))), F.lit(0)).cast("long").alias("gpx_bytes"),
    )
    return archives.select("path").join(per, "path", "left").select(
        "path", F.coalesce("opens", F.lit(False)).alias("opens"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("members", "gpx_members", "other_members", "gpx_bytes")],
    )
