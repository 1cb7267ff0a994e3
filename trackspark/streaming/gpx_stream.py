"""Continuous GPX ingest from a landing folder, and the summary kept current from it.

Files are read with Structured Streaming's ``binaryFile`` source, which lists new files in
modification-time order and records which files each micro-batch took in the query's
checkpoint. Each batch is handled in ``foreachBatch`` and written under its batch id with
overwrite, so a batch re-run after a failure replaces its own output instead of adding to
it: every file lands in the point table exactly once across stops and restarts. There is
no watermark or lateness cutoff; a file landing months after its activity is one more file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackspark.operators.enrich import enrich_points
from trackspark.operators.ingest import EXPORT_ORDER, as_export_lines, measure_fixes
from trackspark.operators.summary import summarize_activities
from trackspark.plans.activities import write_read
from trackspark.schemas import INGESTED_COLUMNS
from trackspark.session import use_utc, work_dir
from trackspark.sources import gpx
from trackspark.streaming import summary_store

BATCH = "batch"
STORED = (
    "source_path string, file_name string, track_idx int, segment_idx int, point_seq int, activity_type string, lat double, lon double, "
    f"altitude_m double, distance_m double, dplus_m_cum double, speed_kmh double, time timestamp, {summary_store.PART} int, {BATCH} long"
)

# The binaryFile source's fixed columns; a streaming source needs them stated.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its output and progress; all must be on shared storage."""

    points: str  # point table, one folder per batch
    quarantine: str  # unreadable documents, one folder per batch
    checkpoint: str  # the streaming query's progress
    summary: str | None = None  # versioned summary table, if maintained


#: Files are ingested however old their modification time is; the source would skip those over a week
#: older than the newest one.
MAX_FILE_AGE = "36500d"


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of files landing under ``landing_dir``: (path, modification_time, length, content).

    ``path`` is relative to ``landing_dir``, as in a folder listing.
    """
    use_utc(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    root = landing_dir.rstrip("/")
    stream = reader.load(root)
    prefix = root.removeprefix("file:").lstrip("/")
    relative = F.regexp_replace(F.col("path"), "^(file:)?/*" + _quote(prefix) + "/", "")
    return stream.select(relative.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def _quote(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java regular expression."""
    return "\\Q" + text + "\\E"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def _all_points(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The points of all batches, none if no document had any."""
    return spark.read.schema(STORED).parquet(paths.points)


def ingest_batch(spark: SparkSession, listing: DataFrame, batch_id: int, paths: StreamPaths) -> DataFrame:
    """Parse one batch of landed files into the point table and set aside unreadable ones.

    The parsed documents are stored first, so each is parsed once. Everything after that runs in the session ``spark``:
    that of ``listing`` belongs to the stream, where Spark turns adaptive execution off, so that every shuffle of a few
    files would take all its partitions. Returns the batch's stored points.
    """
    folder = work_dir(spark, f"parsed-{batch_id}")
    gpx.parse_documents(gpx.gpx_documents(listing)).drop("content", "text").write.parquet(folder)
    parsed = spark.read.parquet(folder)
    _write_batch(gpx.quarantined(parsed), paths.quarantine, batch_id)
    return summary_store.write_parted(measure_fixes(gpx.flatten_fixes(parsed)), f"{paths.points}/{BATCH}={batch_id}")


def start_gpx_ingest(spark: SparkSession, landing_dir: str, paths: StreamPaths, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, paths)

    w = landed_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def update_summary(spark: SparkSession, batch_points: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Recompute the activities a batch touched from all their points so far and merge them.

    Version ``batch_id + 1`` of the summary is written from the highest committed version
    below it, so re-running a batch rewrites the same version.
    """
    so_far = _all_points(spark, paths).where(F.col(BATCH) <= batch_id)
    points = summary_store.rows_of(so_far, batch_points).select(INGESTED_COLUMNS)
    folder = work_dir(spark, f"stream-summary-{batch_id}")
    enriched = enrich_points(as_export_lines(points), folder, tiebreak=EXPORT_ORDER)
    fresh = write_read(summarize_activities(enriched), f"{folder}/summary")
    earlier = [v for v in summary_store.committed_versions(spark, paths.summary) if v <= batch_id]
    previous = summary_store.read_version(spark, paths.summary, earlier[-1] if earlier else None)
    summary_store.write_version(spark, paths.summary, batch_id + 1, previous, fresh, {"batch": batch_id},
                                f"{folder}/renumber")


def start_summary_updates(spark: SparkSession, landing_dir: str, paths: StreamPaths, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that ingests landed files and keeps the summary table current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = ingest_batch(spark, batch, batch_id, paths)
        update_summary(spark, stored, batch_id, paths)

    w = landed_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stored_points(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every point the stream has written so far."""
    return _all_points(spark, paths).select(INGESTED_COLUMNS)
