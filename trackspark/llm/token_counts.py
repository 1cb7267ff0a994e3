"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are spliced at a boundary that both
encodings have inside their overlap and that no merge can cross: a token that begins with a space after a
token that does not end in one. The vocabulary proves it, as it has no piece with a space after another
character. Where an overlap has no such boundary, the next chunk starts earlier and the overlap widens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackspark.llm.sized import small_batches

SPACE = "▁"


class TokenCounter:
    """Counts the tokens that a SentencePiece model gives, without begin, end or added tokens."""

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 1 << 10):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Text bytes of each token; a byte token stands for one byte.
        self.bytes = np.array([1 if self.model.is_byte(i) else len(x.replace(SPACE, " ").encode()) for i, x in enumerate(pieces)])
        self.opens = np.array([x.startswith(SPACE) for x in pieces])
        self.closes = np.array([x.endswith(SPACE) for x in pieces])
        # Offsets need a token for every byte; without byte tokens, unknown characters have none.
        self.separable = any(map(self.model.is_byte, range(len(pieces)))) and not any(SPACE in x.lstrip(SPACE) for x in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        whole = [x if len(x) <= self.chunk or not self.separable else "" for x in texts]
        return [len(ids) if text == part else self.spliced(text) for text, part, ids in zip(texts, whole, self.encode(whole))]

    def _boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Byte offsets of the stable boundaries in ``text``, the tokens before each, and all tokens."""
        ids = np.array(self.encode([text])[0], np.int64)
        at = np.cumsum(self.bytes[ids]) - self.bytes[ids] - 1  # the model puts one space before a text
        stable = np.flatnonzero(self.opens[ids[1:]] & ~self.closes[ids[:-1]]) + 1
        return at[stable], stable, len(ids)

    def spliced(self, text: str) -> int:
        """Tokens of a huge text, from overlapping chunks."""
        text = text.replace(SPACE, " ")  # the model takes both for the same, but offsets need the bytes of one
        start, total = 0, 0
        at, before, n = self._boundaries(text[: self.chunk])
        base, stop = 0, min(len(text), self.chunk)  # base: bytes of the text before the current chunk
        skipped = 0  # tokens of the current chunk that an earlier chunk has counted
        while stop < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, stop - overlap)
                end = min(len(text), stop + max(self.chunk, stop - start))  # doubles while no boundary turns up
                shift = base + len(text[start:begin].encode())
                next_at, next_before, next_n = self._boundaries(text[begin:end])
                limit = base + len(text[start:stop].encode())
                common, own, other = np.intersect1d(at + base, next_at + shift, return_indices=True)
                usable = np.flatnonzero((common < limit) & (before[own] >= skipped))
                if len(usable) or begin == start:
                    break
                overlap *= 4
            if not len(usable):  # no boundary at all: the longer chunk replaces the current one
                at, before, n, stop = next_at, next_before, next_n, end
                continue
            k = usable[len(usable) // 2]
            total += int(before[own[k]]) - skipped
            skipped = int(next_before[other[k]])
            start, base, at, before, n, stop = begin, shift, next_at, next_before, next_n, end
        return total + n - skipped


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit. A null text counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_path)
        for batch in batches:
            for lo in range(0, len(batch), 100):
                part = batch.slice(lo, 100)
                texts = [x or "" for x in part["text"].to_pylist()]
                tokens = np.array(counter.counts(texts), np.int64)
                sizes = np.array([len(x.encode()) for x in texts], np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_bytes": sizes, "n_tokens": tokens, "over_limit": tokens > limit})

    return small_batches(docs.select("doc_id", "text")).mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
