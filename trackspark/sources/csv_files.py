"""CSV files of the point tables: the single-file point export and the enriched CSV.

The dialect is plain RFC 4180: comma separated, a header line, fields with commas or
quotes quoted with inner quotes doubled, missing values as empty fields, numbers as the
shortest text that reads back to the same double, and times as ISO 8601 with microseconds
and an explicit UTC offset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackspark.operators.ordered import POSITION
from trackspark.operators.scans import LAST, SUM, running

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
DATE_FORMAT = "yyyy-MM-dd"

WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


#: Rows of one CSV part file at most. Such a file is read by one task, however large the table is.
PART_ROWS = 500_000


def write_csv_folder(df: DataFrame, path: str, part_rows: int = PART_ROWS) -> None:
    """Overwrite ``path`` with ``df`` as a folder of CSV part files of at most ``part_rows`` rows, each with the header."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "true").option("maxRecordsPerFile", part_rows).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header under an explicit schema; a missing path is an error.

    Fields may hold line breaks, so each part file is read by one task.
    """
    return spark.read.options(**READ_OPTIONS).option("header", "true").option("multiLine", "true").schema(schema).csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_single_csv(df: DataFrame, columns: list[str], path: str, order: list[Column]) -> None:
    """Overwrite ``path`` with one CSV file of ``columns`` of ``df`` in ``order``, header first.

    The rows are range-sorted and written in parallel as header-less parts; the parts,
    already in order, are then appended to the header by the storage client, byte for
    byte, so no row passes through Python. A single file is the format's requirement;
    the stitching is a sequential byte copy, the only serial step.
    """
    spark = df.sparkSession
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    df.orderBy(*order).select(*columns).write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "false").csv(parts_dir)
    jvm, target, fs = _hadoop_fs(spark, path)
    parts_path = jvm.org.apache.hadoop.fs.Path(parts_dir)
    parts = sorted((s.getPath() for s in fs.listStatus(parts_path) if s.getPath().getName().startswith("part-")),
                   key=lambda p: int(p.getName().split("-")[1]))
    out = fs.create(target, True)
    try:
        out.write(bytearray((",".join(columns) + "\n").encode("utf-8")))
        for part in parts:
            src = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, 1 << 20, False)
            finally:
                src.close()
    finally:
        out.close()
    fs.delete(parts_path, True)


def _joined_records(lines: DataFrame) -> DataFrame:
    """Join the lines of records whose quoted fields hold line breaks; files without such fields pass through."""
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    if lines.where(odd == 1).isEmpty():
        return lines
    # A line begins a record if the lines before it hold an even number of quotes.
    counted = running(lines.withColumn(POSITION, F.col("line_no")), {"quotes": (SUM, odd)})
    begins = (F.col("quotes") - odd) % 2 == 0
    records = running(counted, {"record": (LAST, F.when(begins, F.col("line_no")))}).groupBy("record")
    joined = records.agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("all"))
    return joined.select(F.col("record").alias("line_no"), F.array_join(F.transform("all", lambda x: x["value"]), "\n").alias("value"))


def read_numbered_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file's records with ``line_no``, the number of the record's first line in the file (header is 1).

    Lines are numbered from each split's start offset and the line counts of earlier
    splits (one small row per split), so a large file is read in parallel.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_mid"))
    counts = text.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"))
    rows = sorted((r["_block"], r["_n"]) for r in counts.select("_block", "_n").collect())
    offsets, seen = [], 0
    for block, n in rows:
        offsets.append((block, seen))
        seen += n
    off = spark.createDataFrame(offsets, "_block long, _before long")
    numbered = (
        text.join(F.broadcast(counts.select("_block", "_mid0")), "_block")
        .join(F.broadcast(off), "_block")
        .withColumn("line_no", F.col("_before") + F.col("_mid") - F.col("_mid0") + 1)
        .where(F.col("line_no") > 1)
    )
    numbered = _joined_records(numbered.select("line_no", "value"))
    parsed = numbered.select("line_no", F.from_csv("value", schema.simpleString(), READ_OPTIONS).alias("r"))
    return parsed.select("line_no", "r.*")
