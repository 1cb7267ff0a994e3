"""Quality rules: repetition rules and a word likelihood ratio decide which documents stay.

The likelihood ratio compares how many documents hold a word, or the signs between two words: among
trusted documents and in the whole corpus. Most words are neutral, so only those that trusted documents
clearly avoid count; a few insults in ordinary prose would not show otherwise. A document's score is the
mean over its different words, so every document is held against the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm import count_vectors, quality_rating
from trackspark.llm.sized import small_batches
from trackspark.llm.text_arrays import Texts, mix, owners, pieces, windows

BUCKETS = quality_rating.BUCKETS
#: Documents added to both counts of a word, so that rare words count as neutral.
PRIOR_DOCUMENTS = 2
#: A word is clearly avoided if its log ratio is below this.
AVOIDED = -1.0
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityParams:
    """``min_score``: the least score of a kept document. At -0.01, one word in 100 to 400 may be clearly avoided.

    ``trusted_rows`` bounds how many trusted documents are counted; the corpus model counts them all.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    trusted_rows: int = 20_000
    min_score: float = -0.01


def distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's different words and signs, whatever their case, and where each text's share begins."""
    buckets, edges = quality_rating.features(replace(texts, lower=True))
    keys = np.unique(owners(edges) * BUCKETS + buckets)
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def measures(texts: Texts, window: int) -> dict[str, np.ndarray]:
    """The repetition measures of each text, named as in ``MEASURES``."""
    starts, ends = texts.words
    edges, n = texts.edges_in(starts), len(texts)
    letters = texts.in_word & ((texts.data & 0xC0) != 0x80)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    # A line ends at the next line feed or at the end of its text.
    feeds = np.append(np.flatnonzero(texts.data == 10), len(texts.data))
    begins = np.unique(np.concatenate([texts.edges[:-1], feeds[:-1] + 1]))
    begins = begins[begins < len(texts.data)]
    stops = np.minimum(feeds[np.searchsorted(feeds, begins)], texts.edges[np.searchsorted(texts.edges, begins, "right")])
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[worded], stops[worded]
    line_owner = owners(texts.edges_in(begins))
    _, again = _repeats(texts.hashes(begins, stops), line_owner)

    hashes, first = windows(texts.hashes(starts, ends), edges, window)
    owner = owners(edges)
    repeated = np.zeros(len(starts) + window, bool)
    for positions in _repeats(hashes, owner[first]):
        repeated[first[positions]] = True
    covered = np.zeros(len(starts), bool)
    for k in range(window):
        covered[k:] |= repeated[: max(0, len(starts) - k)]
    return {
        "n_words": np.diff(edges),
        "word_chars": texts.sums(letters),
        "n_symbols": texts.sums(symbol[texts.data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that hold equal items of one owner, next to each other in sorted order."""
    keys = hashes + mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    return order[:-1][same], order[1:][same]


def fit(docs: DataFrame, labels: DataFrame, params: QualityParams = QualityParams()) -> np.ndarray:
    """Log likelihood ratio of each bucket that trusted documents clearly avoid, against all of ``docs``; else 0.

    ``labels`` (doc_id, quality, toxic) names the trusted documents: good and not toxic. With none,
    or no documents, every ratio is 0 and the score rejects nothing.
    """
    trusted = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(params.trusted_rows).withColumn("trusted", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.asarray(batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False), bool)
            for texts in pieces(batch["text"]):
                buckets, edges = distinct_words(texts)
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                chosen = np.repeat(good[texts.first : texts.first + len(texts)], np.diff(edges))
                total[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield count_vectors.as_batch(total.reshape(-1))

    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select("text", "trusted")
    corpus, good = count_vectors.summed(small_batches(marked).mapInArrow(count, count_vectors.SCHEMA), 2 * BUCKETS).reshape(2, BUCKETS)
    if not good.sum():
        return np.zeros(BUCKETS, np.float32)
    expected = corpus * (good.sum() / corpus.sum())
    ratios = np.log((good + PRIOR_DOCUMENTS) / (expected + PRIOR_DOCUMENTS))
    return np.where(ratios < AVOIDED, ratios, 0).astype(np.float32)


def _judge(texts: Texts, ratios: np.ndarray, params: QualityParams) -> dict[str, np.ndarray]:
    out = measures(texts, params.window)
    buckets, edges = distinct_words(texts)
    total = np.concatenate([[0.0], np.cumsum(ratios[buckets], dtype=np.float64)])
    score = (total[edges[1:]] - total[edges[:-1]]) / np.maximum(1, np.diff(edges))
    failed = (out["n_words"] < params.min_words) | (100 * out["n_repeat_words"] > params.max_repeat_percent * out["n_words"])
    return out | {"base_failed": failed, "score": score, "kept": ~failed & (score >= params.min_score)}


def judge_documents(docs: DataFrame, ratios: np.ndarray, params: QualityParams = QualityParams()) -> DataFrame:
    """Per document: the repetition measures, ``base_failed``, the likelihood ``score`` and ``kept``.

    A null or empty text has no words and fails the base rules. Repeated rows are judged alike.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(texts.first, len(texts))} | _judge(texts, ratios, params))

    longs = ", ".join(f"{x} long" for x in MEASURES)
    return small_batches(docs.select("doc_id", "text")).mapInArrow(judge, f"doc_id {id_type}, {longs}, base_failed boolean, score double, kept boolean")


def keep_documents(docs: DataFrame, ratios: np.ndarray, params: QualityParams = QualityParams()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass without an exchange."""

    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(at)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(_judge(texts, ratios, params)["kept"]))

    return small_batches(docs).mapInArrow(keep, docs.schema)
