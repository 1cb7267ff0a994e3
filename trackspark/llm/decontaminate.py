"""Benchmark decontamination: find every passage that documents share with benchmark items.

A window is a number of consecutive words of an item. The benchmark is winnowed: of the word k-grams in each
window, the one with the smallest hash is the window's fingerprint, and neighbouring windows mostly share it.
A document that holds a window holds its fingerprint, so joining all k-grams of the documents with the
fingerprints finds every shared window. Around each hit the windows themselves are compared, which extends
hits to whole shared spans.

Only DataFrame functions are used. A document's k-grams are rows of a generator that stay inside one code
stage up to the join, so only those that occur in the benchmark leave the scan. Winnowing the documents as
well would save nothing there and cost more than the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.sized import broadcast_if_small

#: What separates words once A-Z are lower-cased: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_hashes(text: Column) -> Column:
    """The hash of each word of a text, with A-Z lower-cased; null gives an empty array."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    words = F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _window(words: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words from position ``at`` (from 0) on."""
    return F.xxhash64(F.lit(length), *(F.get(words, at + k) for k in range(length)))


def _fingerprint(words: str, at: Column, length: int, gram: int) -> Column:
    """The smallest k-gram hash of the window that begins at ``at``."""
    return F.least(*(_window(words, at + k, gram) for k in range(length - gram + 1)))


def _positions(length: int) -> Column:
    """The start of every window of ``length`` words, after a row at -1 that every text has."""
    return F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - length, F.lit(-1))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Per row of ``docs``: what it shares with the items of ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside a shared window), n_items, items_sha256 (of the items' ids,
    sorted as strings and joined by commas) and contaminated. An item with fewer words than a window, but
    not none, is a window of its own. Texts without words, null ones included, share nothing; items without
    an id are left out. Repeated rows each get a result.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", word_hashes(F.col("text")).alias("words"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_hashes(F.col("text")).alias("words"))

    full = items.select("item_id", "words", _positions(window).alias("at")).where("at >= 0")
    targets = full.select(_window("words", F.col("at"), window).alias("hash"), "item_id").distinct()
    prints = full.select(_fingerprint("words", F.col("at"), window, gram).alias("print")).distinct()

    # Every k-gram of a document is looked up. Windows around a known one begin up to `reach` words before it.
    at, reach = F.col("at"), window - gram
    grams = texts.select("row", "doc_id", "words", _positions(gram).alias("at")).withColumn("print", F.when(at >= 0, _window("words", at, gram)))
    met = grams.join(broadcast_if_small(prints.withColumn("known", F.lit(True))), "print", "left").where("known OR at = -1")
    first = F.greatest(at - reach, F.lit(0))
    around = F.when(at >= 0, F.slice("words", first + 1, window + reach))
    met = met.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), first.alias("first"), around.alias("around"))
    steps = F.explode_outer(F.when(F.size("around") >= window, F.sequence(F.lit(0), F.size("around") - window)))
    near = met.select("row", "doc_id", "n_words", "first", "around", steps.alias("step"))
    near = near.select("row", "doc_id", "n_words", F.expr("first + step").alias("start"), F.when(F.col("step").isNotNull(), _window("around", F.col("step"), window)).alias("hash"))
    hits = near.distinct().join(broadcast_if_small(targets), "hash", "left")
    start = F.when(F.col("item_id").isNotNull(), F.col("start"))
    hits = hits.select("row", "doc_id", "n_words", start.alias("start"), F.lit(window).alias("length"), "item_id")

    short = items.where(F.size("words").between(1, window - 1))
    for (length,) in short.select(F.size("words")).distinct().collect():
        whole = short.where(F.size("words") == length).select(_window("words", F.lit(0), length).alias("hash"), "item_id").distinct()
        spots = texts.select("row", "doc_id", "words", _positions(length).alias("start")).where("start >= 0")
        spots = spots.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "start", F.lit(length).alias("length"), _window("words", F.col("start"), length).alias("hash"))
        hits = hits.unionByName(spots.join(broadcast_if_small(whole), "hash").drop("hash"))

    found = hits.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    # Spans in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda sofar, span: F.struct(
            (sofar["total"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(sofar["end"], span["start"]))).alias("total"),
            F.greatest(sofar["end"], span["start"] + span["length"]).alias("end"),
        ),
        lambda sofar: sofar["total"],
    )
    return found.select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )
