"""Secret scan: find candidate secrets in texts and tell real ones from false alarms with a random forest.

Candidates are long tokens that hold a digit. The forest looks at a candidate's length, how often its characters
change between letters, digits and signs, how much of it dictionary words cover, whether it looks like a path or
an address, and which words stand before it. It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.sized import small_batches

#: A token of at least 12 characters; `=` and `:` end one, as in `password=...`.
CANDIDATE = re.compile(r"[A-Za-z0-9_\-+/.@]{12,}")
#: Words that announce a secret.
ANNOUNCERS = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "credential", "auth")
FEATURES = ["length", "digit_share", "upper_share", "changes", "coverage", "path_signs", "address_signs", "assigned", "announced"]
DICTIONARY_WORDS = 5_000
_KINDS = str.maketrans({**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}, **{chr(c): "9" for c in range(48, 58)}})


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more in all texts, at most ``size``."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, 20))
    return [x["word"] for x in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def features(token: str, before: str, words: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a candidate and the text before it."""
    kinds, lower, n = token.translate(_KINDS), token.lower(), len(token)
    covered, at = 0, 0
    while at < n:  # longest dictionary word first, from the left
        step = next((k for k in range(min(12, n - at), 2, -1) if lower[at : at + k] in words), 0)
        covered += step
        at += step or 1
    lead = before.rstrip(" \"'")
    last = re.split(r"[^a-z_]+", lead.rstrip(" =:").lower())[-1]
    return (
        float(n), kinds.count("9") / n, kinds.count("A") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n, covered / n,
        float(token.count("/")), float(token.count("@") + token.count(".")), float(lead.endswith(("=", ":"))), float(last in ANNOUNCERS),
    )


def find_candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """Every candidate of every text: doc_id, start (in characters), token, and its features.

    A null or empty text has none. A document's repeated tokens are all listed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = frozenset(words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owner = [], []
            for row, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                for match in CANDIDATE.finditer(text):
                    token = match[0].strip(".-")
                    if any(c.isdigit() for c in token) and len(token) >= 12:
                        rows.append((match.start(), token, *features(token, text[max(0, match.start() - 40) : match.start()], known)))
                        owner.append(row)
            columns = list(zip(*rows)) if rows else [()] * (2 + len(FEATURES))
            types = [pa.int64(), pa.string()] + [pa.float64()] * len(FEATURES)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"].take(pa.array(owner, pa.int64()))} | {k: pa.array(x, t) for k, x, t in zip(["start", "token", *FEATURES], columns, types)}
            )

    return small_batches(docs.select("doc_id", "text")).mapInArrow(find, f"doc_id {id_type}, start long, token string, " + ", ".join(f"{x} double" for x in FEATURES))


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel:
    """A forest trained on labelled findings: the columns ``FEATURES`` and label (1.0: a secret)."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(findings)


def judge_findings(findings: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``findings`` with the forest's ``score`` in place of the features, and ``is_secret``."""
    scored = model.transform(findings).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "token", "score", (F.col("score") >= threshold).alias("is_secret"))


def label_by_issuer(findings: DataFrame) -> DataFrame:
    """The findings whose kind is certain from their form alone, with ``label``.

    Secrets: cloud access keys with their issuer's prefix, and hexadecimal strings of 16 characters or more.
    False alarms: mail addresses, dotted numbers, and digits only, such as card and telephone numbers.
    """
    token = F.col("token")
    secret = token.rlike(r"^(AKIA|ASIA)[A-Z0-9]{16}$") | (token.rlike(r"^[0-9a-f]{16,}$") & token.rlike("[a-f]"))
    harmless = token.rlike(r"^[^@]+@[^@]+$") | token.rlike(r"^[0-9.\-+/]+$")
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")
