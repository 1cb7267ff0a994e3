"""GPX ingest jobs: folder listings and ZIP exports to the point table, and their audits.

Each job takes the Spark session and the folder holding the ``gpx_files`` and
``gpx_archives`` tables (rows of path and bytes, as a storage listing gives them).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trackspark.functions import has_gpx_extension
from trackspark.operators.enrich import enrich_points
from trackspark.operators.ingest import EXPORT_ORDER, as_export_lines, measure_fixes
from trackspark.operators.summary import summarize_activities
from trackspark.plans.activities import write_read
from trackspark.schemas import POINT_COLUMNS, SUMMARY_COLUMNS
from trackspark.session import use_utc, work_dir
from trackspark.sources import archives as arc
from trackspark.sources import csv_files, gpx
from trackspark.sources.tables import read_table

log = logging.getLogger(__name__)


def folder_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "gpx_files")


def archive_table(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "gpx_archives")


def folder_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return gpx.gpx_documents(folder_listing(spark, base_dir))


def archive_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    members = arc.unpack_gpx(arc.archive_members(archive_table(spark, base_dir)))
    return gpx.gpx_documents(arc.member_documents(members))


def ingest_documents(docs: DataFrame) -> DataFrame:
    """Parse, flatten and measure documents into the point table."""
    return measure_fixes(gpx.flatten_fixes(gpx.parse_documents(docs)))


def ingest(docs: DataFrame, name: str) -> DataFrame:
    """Write the point table of ``docs``, and beside it the quarantine of those that cannot be read. Returns the points.

    The parsed documents are stored first, so each is parsed once.
    """
    folder = work_dir(docs.sparkSession, name)
    parsed = write_read(gpx.parse_documents(docs).drop("content", "text"), f"{folder}/parsed")
    bad = write_read(gpx.quarantined(parsed), f"{folder}/quarantine")
    log.info("GPX documents: %d, of which %d cannot be read", parsed.count(), bad.count())
    return write_read(measure_fixes(gpx.flatten_fixes(parsed)), f"{folder}/points")


def gpx_document_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPX documents of the folder listing with base name and decoded text."""
    return folder_documents(spark, base_dir).select("source_path", "file_name", "text")


def gpx_parse_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per track point of every readable GPX document, in document order."""
    return gpx.flatten_fixes(gpx.parse_documents(folder_documents(spark, base_dir)))


def gpx_folder_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder GPX documents to the written point table; logs the number of documents read."""
    return ingest(folder_documents(spark, base_dir), "folder-ingest")


def unpack_gpx_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPX members of the ZIP exports with their bytes; a table beside them lists archives that do not open."""
    archives, folder = archive_table(spark, base_dir), work_dir(spark, "archives")
    closed = arc.archive_members(archives, unpack=False).where("NOT opens").select("archive_path")
    log.info("archives that do not open: %d, see %s", write_read(closed, f"{folder}/unopened").count(), folder)
    return arc.unpack_gpx(arc.archive_members(archives)).drop("size")


def archive_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZIP export: does it open, and how many GPX and other members it holds."""
    archives = archive_table(spark, base_dir)
    return arc.inventory(archives, arc.archive_members(archives, unpack=False))


def gpx_archive_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZIP exports to the written point table, source_path being 'archive!/member'."""
    return ingest(archive_documents(spark, base_dir), "archive-ingest")


def gpx_all_sources_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder documents and archive members together in one written point table."""
    docs = folder_documents(spark, base_dir).unionByName(archive_documents(spark, base_dir))
    return ingest(docs, "all-ingest")


def malformed_gpx_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents from the folder and the archives that cannot be read, with the reason, written."""
    docs = folder_documents(spark, base_dir).unionByName(archive_documents(spark, base_dir))
    bad = gpx.quarantined(gpx.parse_documents(docs))
    return write_read(bad, f"{work_dir(spark, 'quarantine')}/quarantine")


def duplicate_gpx_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base names shared by several GPX files, with how many distinct contents they carry."""
    docs = folder_documents(spark, base_dir).select("file_name", "source_path", "content")
    shared = docs.groupBy("file_name").count().where("count > 1").select("file_name")
    g = docs.join(shared, "file_name").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_distinct(F.sha2("content", 256), F.octet_length("content")).alias("distinct_contents"),
        F.array_sort(F.collect_list("source_path")).alias("paths"),
    )
    return g


def gpx_document_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and bytes found in the folder listing and in the archives."""
    folder = folder_listing(spark, base_dir).where(has_gpx_extension("path")).select(F.lit("folder").alias("source"), F.octet_length("content").alias("size"))
    members = arc.archive_members(archive_table(spark, base_dir), unpack=False).where("is_gpx").select(F.lit("archive").alias("source"), "size")
    sources = folder.sparkSession.createDataFrame([("folder",), ("archive",)], "source string")
    per = folder.unionByName(members).groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("bytes"))
    return sources.join(per, "source", "left").select(
        "source", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))


def gpx_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per readable GPX document: structure and missing-value counts."""
    return gpx.document_quality(gpx.parse_documents(folder_documents(spark, base_dir)))


def duplicate_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPX files uploaded more than once with identical bytes, each naming the group's first path."""
    docs = folder_listing(spark, base_dir).where(has_gpx_extension("path")).select(
        "path", F.sha2("content", 256).alias("_h"), F.octet_length("content").alias("_n"))
    groups = docs.groupBy("_h", "_n").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)
    return docs.join(groups, ["_h", "_n"]).select("path", "first_path", "copies")


def summarise_ingested(points: DataFrame, folder: str, keys: tuple[str, ...] = ("file_name",)) -> tuple[DataFrame, DataFrame]:
    """Enrich and summarise ingested points, writing both tables under ``folder``."""
    lines = as_export_lines(points)
    enriched = write_read(enrich_points(lines, folder, keys=keys, tiebreak=EXPORT_ORDER), f"{folder}/enriched")
    summary = write_read(summarize_activities(enriched, keys), f"{folder}/summary")
    return enriched, summary


def gpx_to_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw GPX recordings to the activity summary, writing points, enriched points and summary."""
    folder = work_dir(spark, "gpx-summary")
    points = write_read(ingest_documents(folder_documents(spark, base_dir)), f"{folder}/points")
    _, summary = summarise_ingested(points, folder)
    return summary.select(SUMMARY_COLUMNS)


def athlete_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete folder: activities, km, gain, hours, longest outing, first and last start."""
    folder = work_dir(spark, "athletes")
    points = ingest_documents(folder_documents(spark, base_dir)).withColumn(
        "athlete", F.element_at(F.split("source_path", "/"), 2))
    points = write_read(points, f"{folder}/points")
    _, summary = summarise_ingested(points, folder, keys=("athlete", "file_name"))
    return summary.groupBy("athlete").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("total_dplus_m"), F.lit(0.0)).alias("total_dplus_m"),
        F.coalesce(F.sum("duration_heures"), F.lit(0.0)).alias("total_hours"),
        F.max("total_distance_km").alias("longest_km"),
        F.min("time_debut").alias("first_start"),
        F.max("time_debut").alias("last_start"),
    )


def storage_folder_summary(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """The activity summary per athlete of a storage folder of GPX files, subfolders included, written to ``target``/summary.

    The athlete is the second part of a file's path below ``folder``. Files of one athlete that share a base name make
    one activity; ``track_id`` numbers an athlete's activities by name. Documents that cannot be read are listed in
    ``target``/quarantine. Nothing may be stored at ``target`` yet.
    """
    use_utc(spark)
    root = folder.split(":", 1)[-1].strip("/")
    below = F.col("path").substr(F.locate(root, F.col("path")) + len(root) + 1, F.length("path"))
    parsed = gpx.parse_documents(gpx.gpx_documents(gpx.read_gpx_folder(spark, folder).withColumn("path", below)))
    gpx.quarantined(parsed).write.parquet(f"{target}/quarantine")
    points = measure_fixes(gpx.flatten_fixes(parsed)).withColumn("athlete", F.try_element_at(F.split("source_path", "/"), F.lit(2)))
    points.write.parquet(f"{target}/points")
    lines = as_export_lines(spark.read.parquet(f"{target}/points"))
    keys = ("athlete", "file_name")
    summary = summarize_activities(enrich_points(lines, f"{target}/enriched", keys=keys, tiebreak=EXPORT_ORDER), keys)
    # Activities are numbered by athlete and name.
    first = F.min("track_id").over(Window.partitionBy("athlete"))
    summary.withColumn("track_id", F.col("track_id") - first).write.parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/summary").select("athlete", *SUMMARY_COLUMNS)


def export_points_csv(points: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the nine-column point export as one UTF-8 CSV file.

    Lines follow source path and document order.
    """
    csv_files.write_single_csv(points, POINT_COLUMNS, path, [F.col(c).asc() for c in EXPORT_ORDER])


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """The point export's data lines as text, numbered from 2 (the header is line 1)."""
    schema = StructType([StructField(c, StringType()) for c in POINT_COLUMNS])
    lines = csv_files.read_numbered_lines(spark, path, schema)
    return lines.select("line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in POINT_COLUMNS])


def points_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder GPX documents to the point table, exported as one CSV file and read back as text."""
    folder = work_dir(spark, "points-csv")
    points = write_read(ingest_documents(folder_documents(spark, base_dir)), f"{folder}/points")
    export_points_csv(points, f"{folder}/track_points.csv")
    return read_points_csv(spark, f"{folder}/track_points.csv")
