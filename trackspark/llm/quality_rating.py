"""Quality ratings of texts by ordinal regression.

Ratings are grades from 0 up. One weight for each hashed feature gives a text its score, and ordered thresholds cut
the scores into grades: P(grade > k) is the logistic function of score minus threshold k. Features are the
text's words, the signs between them, and words said twice in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.sized import small_batches
from trackspark.llm.text_arrays import Texts, owners, pieces

BUCKETS = 1 << 18
REPEAT = 0


@dataclass(frozen=True)
class RatingParams:
    """``train_rows`` bounds the labelled texts that the model is fitted on; all texts are rated."""

    train_rows: int = 8_000
    steps: int = 200
    rate: float = 0.2
    decay: float = 1e-6


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of each text, sorted by text, and where each text's share begins."""
    word = np.zeros(256, bool)
    word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    inside = word[texts.data]
    # Runs of word bytes and of other bytes take turns; each run is a feature.
    change = np.ones(len(inside), bool)
    change[1:] = inside[1:] != inside[:-1]
    change[texts.edges[:-1][texts.edges[:-1] < len(inside)]] = True
    starts = np.flatnonzero(change)
    hashes = texts.hashes(starts, np.append(starts[1:], len(inside)))
    buckets = (hashes >> np.uint64(46)).astype(np.int64)
    edges = texts.edges_in(starts)
    owner = owners(edges)
    again = np.flatnonzero((hashes[2:] == hashes[:-2]) & inside[starts[2:]] & (owner[2:] == owner[:-2])) + 2
    buckets[again] = REPEAT
    return buckets, edges


@dataclass
class RatingModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, buckets: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - _scores(self.weights, buckets, edges)[:, None], -50, 50)))


def _scores(weights: np.ndarray, buckets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.append(0.0, np.cumsum(weights[buckets], dtype=np.float64))
    return (total[edges[1:]] - total[edges[:-1]]) / np.sqrt(np.maximum(1, np.diff(edges)))


def fit_ratings(buckets: np.ndarray, edges: np.ndarray, grades: np.ndarray, params: RatingParams) -> RatingModel:
    """Maximum likelihood fit of weights and thresholds by Adam on all rows at once."""
    top = max(1, int(grades.max(initial=0)))
    scale = 1 / np.sqrt(np.maximum(1, np.diff(edges)))
    owner = owners(edges)
    weights, free = np.zeros(BUCKETS), np.append(-1.0, np.zeros(top - 1))  # first threshold, then log gaps
    moments = [np.zeros((2, BUCKETS)), np.zeros((2, top))]
    for step in range(1, params.steps + 1):
        thresholds = np.cumsum(np.append(free[0], np.exp(free[1:])))
        cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
        score = _scores(weights, buckets, edges)
        below = 1 / (1 + np.exp(-np.clip(cuts - score[:, None], -50, 50)))  # P(grade < k), k from 0 on
        row = np.arange(len(grades))
        low, high = below[row, grades], below[row, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        low_slope, high_slope = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (high_slope - low_slope) / max(1, len(grades))  # slope of the loss in the score
        by_cut = np.bincount(grades, low_slope, top + 1)[1:] - np.bincount(grades, high_slope, top + 1)[:-1]
        by_cut = by_cut / max(1, len(grades))
        by_free = np.cumsum(by_cut[::-1])[::-1] * np.append(1.0, np.exp(free[1:]))
        by_weight = np.bincount(buckets, (by_score * scale)[owner], BUCKETS) + params.decay * weights
        for value, slope, (mean, square) in ((weights, by_weight, moments[0]), (free, by_free, moments[1])):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= params.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return RatingModel(weights.astype(np.float32), np.cumsum(np.append(free[0], np.exp(free[1:]))))


def fit(docs: DataFrame, ratings: DataFrame, params: RatingParams = RatingParams()) -> RatingModel:
    """Fit on the texts that ``ratings`` (doc_id, grade) covers, at most ``params.train_rows`` of them."""
    chosen = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(params.train_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"], lower=True):
                buckets, edges = features(texts)
                own = [x.astype("<i4").tobytes() for x in np.split(buckets, edges[1:-1])]
                yield pa.RecordBatch.from_pydict({"grade": batch["grade"].slice(texts.first, len(texts)), "buckets": pa.array(own, pa.binary())})

    rows = small_batches(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")).mapInArrow(extract, "grade int, buckets binary").limit(params.train_rows).collect()
    own = [np.frombuffer(x["buckets"], "<i4") for x in rows]
    edges = np.cumsum([0, *map(len, own)])
    return fit_ratings(np.concatenate([*own, np.zeros(0, np.int32)]).astype(np.int64), edges, np.array([x["grade"] for x in rows], np.int64), params)


def rate_documents(docs: DataFrame, model: RatingModel, least_top: float = 0.5) -> DataFrame:
    """Per document: doc_id, expected_grade, tails (P(grade > k) for k from 0 on) and selected.

    A document is selected if its probability of the top grade is at least ``least_top``. A null or empty
    text has no features and a score of 0. Repeated rows are rated alike.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"], lower=True):
                tails = model.tails(*features(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(texts.first, len(texts)), "expected_grade": tails.sum(axis=1),
                    "tails": pa.array(tails.tolist(), pa.list_(pa.float64())), "selected": tails[:, -1] >= least_top,
                })

    return small_batches(docs.select("doc_id", "text")).mapInArrow(rate, f"doc_id {id_type}, expected_grade double, tails array<double>, selected boolean")
