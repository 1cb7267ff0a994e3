"""The operators applied to whole tables: each query takes the Spark session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm import alignment, decontaminate, line_dedup, main_text, merkle, packing, quality_rating, quality_rules, secrets, shingle_join, token_counts, url_filter, warc
from trackspark.session import work_dir
from trackspark.sources.tables import read_table

#: Host and path rules of the crawl.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
#: Parts of host names that mark advertising, gambling, adult and spam sites.
BLOCKED_TERMS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret-like token of the documents, with the forest's verdict."""
    docs = read_table(spark, base_dir, "documents")
    path = work_dir(spark, "secrets")
    secrets.find_candidates(docs, secrets.dictionary(docs)).write.parquet(path)
    findings = spark.read.parquet(path)
    return secrets.judge_findings(findings, secrets.fit_forest(secrets.label_by_issuer(findings)))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return shingle_join.near_duplicates(read_table(spark, base_dir, "documents"))


def document_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document. Grades: 0 toxic, 1 poor, 2 good."""
    docs = read_table(spark, base_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    ratings = read_table(spark, base_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality_rating.rate_documents(docs, quality_rating.fit(docs, ratings))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    params = line_dedup.LineParams(short_lines=line_dedup.SENTENCES)
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"), params).select("doc_id", "n_lines", "n_removed", "text")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    return quality_rules.judge_documents(docs, quality_rules.fit(docs, read_table(spark, base_dir, "labels")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records as read back."""
    pages = read_table(spark, base_dir, "pages")
    path = work_dir(spark, "warc")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast(id_type), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", F.col("refers_to").cast(id_type)
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    pages = read_table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_terms(pages, BLOCKED_TERMS))


def proved_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether its proof exposes tampering.

    For a fifth of the documents, the proof is tried on a text whose capitals were changed to small letters.
    """
    docs = read_table(spark, base_dir, "documents")
    capitals = "".join(map(chr, range(65, 91)))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    seen = F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    rest = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", merkle.row_digest(*rest, "text").alias("leaf"), merkle.row_digest(*rest, seen).alias("seen_leaf"))
    proved = merkle.build_manifest(leaves, "source", "doc_id").withColumn("folded_root", merkle.fold("seen_leaf", "proof"))
    proof = F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256")
    return proved.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, base_dir, "pages"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two vocabularies' tokens correspond in every document, with a digest of the aligned groups."""
    aligned = alignment.align_documents(read_table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select(F.col("doc_id").cast("long"), *aligned.columns[1:-1], digest)
