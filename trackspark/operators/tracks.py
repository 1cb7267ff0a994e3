"""Real tracks of a point export in which recordings share file names and whole files are exported again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.enrich import enrich_points
from trackspark.operators.ordered import HOME, POSITION, WINDOW_CHUNK, chunked, group_starts, positioned
from trackspark.operators.scans import BEFORE, LAST, running
from trackspark.operators.summary import summarize_activities


def split_tracks(lines: DataFrame, path: str, chunk_rows: int = 20_000) -> DataFrame:
    """Add ``track``, the position of the first line of the line's track, to typed export lines.

    A track is a run of neighbouring lines with one file name whose distance never falls. Missing distances are passed
    over. Tables are written under ``path``.
    """
    spark = lines.sparkSession
    ordered, total = positioned(lines, [F.col("line_no")], f"{path}/ordered")
    cr = chunked(ordered, total, chunk_rows, 1, 0)
    named = cr.rows.withColumn("new_name", group_starts(cr, F.col("file_name"))).where(HOME).drop(HOME, WINDOW_CHUNK)
    named.write.mode("overwrite").parquet(f"{path}/named")
    named = spark.read.parquet(f"{path}/named")
    # The first line of a name counts even without a distance, so that distances of other names are not compared.
    known = F.when(F.col("new_name") | F.col("distance_m").isNotNull(), F.struct(F.col("distance_m").alias("m")))
    seen = running(named, {"last": (BEFORE, known)}, chunk_rows)
    begins = F.col("new_name") | F.coalesce(F.col("distance_m") < F.col("last.m"), F.lit(False))
    seen.withColumn("begins", begins).drop("last", "new_name").write.mode("overwrite").parquet(f"{path}/begun")
    begun = spark.read.parquet(f"{path}/begun")
    return running(begun, {"track": (LAST, F.when(F.col("begins"), F.col(POSITION)))}, chunk_rows).drop("begins")


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """One row per set of equal tracks: track (that of the first one), first_line, points and copies.

    Tracks are equal when they share the file name and have the same times and distances in the same order. They are
    compared by 128 bits of hashes that depend on each line's place.
    """
    parts = [F.col(POSITION) - F.col("track"), *(x for c in ("time", "distance_m") for x in (F.col(c).isNull(), F.col(c)))]
    marks = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")).alias(f"mark{seed}") for seed in (1, 2)]
    sums = tracks.groupBy("track", "file_name").agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("points"), *marks)
    same = sums.groupBy("file_name", "points", "mark1", "mark2").agg(F.min(F.struct("first_line", "track")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return same.select("first.track", "first.first_line", "points", "copies")


def summarize_tracks(lines: DataFrame, path: str, chunk_rows: int = 20_000) -> DataFrame:
    """The activity summary of every real track of the export, repeated exports counted once.

    ``points`` times ``copies`` adds up to the number of lines.
    """
    spark = lines.sparkSession
    split_tracks(lines, path, chunk_rows).write.mode("overwrite").parquet(f"{path}/tracks")
    tracks = spark.read.parquet(f"{path}/tracks")
    distinct_tracks(tracks).write.mode("overwrite").parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    kept = tracks.join(distinct.select("track", "first_line"), "track").drop("track", POSITION)
    keys = ("first_line", "file_name")
    summary = summarize_activities(enrich_points(kept, f"{path}/enriched", keys=keys), keys)
    return summary.join(distinct.select("first_line", "copies", "points"), "first_line").select(
        "first_line", "file_name", "copies", "points", "activity_type", "total_distance_km", "total_dplus_m", "time_debut", "time_fin",
        "duration_heures", "lat_start", "lon_start")
