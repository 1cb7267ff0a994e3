"""Which tokens of two tokenizers cover the same bytes of a text.

A token-byte incidence matrix has a row for each token and a column for each byte of the text. With A and B the
matrices of both tokenizers, the product A Bᵀ holds the tokens that overlap, and by how many bytes. With only each
token's last byte set, it holds those that end together. Where tokens of both end, the text is cut into groups, and
with a column for each group in place of each byte the product holds the tokens that share a group.

Neither tokenizer joins a space to the visible character before it, so texts are cut there. Every different part is
encoded and aligned once for all the texts of a task that hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.packing import TextEncoder
from trackspark.llm.sized import small_batches

#: A space that follows a visible character and does not end the text.
CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: After this many different parts, a task starts its memory of them anew.
KNOWN_PARTS = 200_000


@dataclass
class Rows:
    """A sparse 0/1 matrix in compressed rows: row i holds ``columns[edges[i]:edges[i + 1]]``."""

    edges: np.ndarray
    columns: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, ends: np.ndarray) -> Rows:
        """Row i holds all columns from ``starts[i]`` up to ``ends[i]``."""
        edges = np.concatenate([[0], np.cumsum(ends - starts)])
        return cls(edges, np.arange(edges[-1]) + np.repeat(starts - edges[:-1], ends - starts))

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.searchsorted(self.columns[order], np.arange(width + 1)), self.owners()[order])

    def times(self, other: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry of the product with ``other``, which has ``width`` columns.

        Row by row (Gustavson, 1978): the rows of ``other`` that a row's columns name are added up.
        """
        named = Rows.ranges(other.edges[self.columns], other.edges[self.columns + 1])
        rows = np.repeat(self.owners(), np.diff(named.edges))
        cells, values = np.unique(rows * width + other.columns[named.columns], return_counts=True)
        return cells // width, cells % width, values


def link(a_ends: np.ndarray, b_ends: np.ndarray, kind: str = "end") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token of A, token of B and weight of each link between two encodings of the same bytes, ordered by both.

    ``a_ends`` and ``b_ends`` hold the offset where each token ends. ``kind``: "end" (tokens that end together),
    "overlap" (the weight is the number of shared bytes) or "group" (tokens of one group).
    """
    both = (a_ends, b_ends)
    if kind == "group":
        cuts = np.intersect1d(*both)
        groups = [np.searchsorted(cuts, x) for x in both]
        a, b = (Rows.ranges(x, x + 1) for x in groups)
        width = len(cuts)
    else:
        a, b = (Rows.ranges(x - 1 if kind == "end" else np.concatenate([[0], x])[:-1], x) for x in both)
        width = int(a_ends.max(initial=0))
    return a.times(b.transposed(width), len(b_ends))


class PairCounts:
    """How many links of the corpus hold each pair of token ids, and whether another A id has more links with the same B id."""

    def __init__(self, table: pa.Table):
        codes = _codes(table["a_id"].to_numpy(), table["b_id"].to_numpy())
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], table["n_links"].to_numpy()[order]
        most = np.zeros(int((codes & _LOW).max(initial=-1)) + 1, np.int64)
        np.maximum.at(most, self.codes & _LOW, self.counts)
        self.best = self.counts == most[self.codes & _LOW]

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.codes, codes)
        return self.counts[at], self.best[at]


_LOW = (1 << 32) - 1


def _codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


class Aligner:
    """Encodes parts of texts with both tokenizers and remembers each part's tokens, groups and links.

    ``a_path`` is a byte-level BPE file of ``tokenizers``; ``b_path`` is a SentencePiece model that puts a space
    before every text, so A gets one, too.
    """

    def __init__(self, a_path: str, b_path: str, kind: str = "end", pairs: PairCounts | None = None):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b, self.kind, self.pairs = TextEncoder(a_path), SentencePieceProcessor(model_file=b_path), kind, pairs
        self.a.tokenizer.encode_special_tokens = True
        # The file writes each byte as a printable character: itself if it has one, else one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(sorted({*range(256)} - {*plain}))}
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(map(byte.__getitem__, x)) for x, i in vocabulary.items() if all(c in byte for c in x)}
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # An id as it stands in the groups: inside its half of a group, at the half's end, and at the part's end.
        self.names = [f"{i}{end}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for end in (",", "|", ";", "\n")]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 6), np.int64)  # of each part: tokens of A and B, groups, links, best links, sum of their counts
        self.codes: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []

    def _encode_a(self, text: str) -> np.ndarray:
        if self.a.fast:
            try:
                return self.a.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # such as a million spaces on end
                pass
        return np.array(self.a.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of both tokenizers for ``parts`` end to end, and whether their bytes are those of the parts.

        Parts that end in a visible character are encoded together, as they would be in a text.
        """
        runs, run = [], []
        for part in parts:
            run.append(part)
            if part[-1:].isspace() or len(run) == 4096:
                runs.append(" ".join(run))
                run = []
        runs += [" ".join(run)] if run else []
        a = np.concatenate([self._encode_a(" " + x) for x in runs]).astype(np.int64)
        b = np.array([i for ids in self.b.encode(runs, num_threads=1) for i in ids], np.int64)
        text = "".join(" " + x for x in runs).encode()
        return a, b, all(b"".join(map(own.__getitem__, ids.tolist())) == text for own, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def _names(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, last: np.ndarray) -> list[str]:
        """Each part's groups as text. ``last`` says which tokens of B end a part."""
        ends = [np.append(x[1:] != x[:-1], True) for x in (a_groups, b_groups)]
        names = np.concatenate([a * 4 + ends[0], b * 4 + np.where(last, 3, 2 * ends[1])])
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_groups, b_groups])))
        return "".join(map(self.names.__getitem__, names[order].tolist())).split("\n")[:-1]

    def _learn(self, parts: list[str]) -> None:
        """Align parts not known yet, end to end. A part whose bytes the tokens do not give back gets no tokens."""
        a, b, same = self._encode(parts)
        if not same:
            good = {x for x in parts if self._encode([x])[2]}
            bad = [x for x in parts if x not in good]
            self.known.update(zip(bad, range(len(self.known), len(self.known) + len(bad))))
            self.sizes = np.concatenate([self.sizes, np.zeros((len(bad), 6), np.int64)])
            self.groups += [""] * len(bad)
            parts = [x for x in parts if x in good]
            if not parts:
                return
            a, b, _ = self._encode(parts)
        ends = np.cumsum([len(x.encode()) + 1 for x in parts])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        own, other, _ = link(a_ends, b_ends, self.kind)
        codes = _codes(a[own], b[other])
        edges = [np.concatenate([[0], np.searchsorted(x, ends, "right")]) for x in (a_ends, b_ends, cuts, a_ends[own])]
        sums = np.zeros((len(own) + 1, 2), np.int64)
        if self.pairs:
            counts, best = self.pairs.look_up(codes)
            np.cumsum(np.stack([best, counts], 1), axis=0, out=sums[1:])
            self.groups += self._names(a, b, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends), np.isin(b_ends, ends, assume_unique=True))
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.owners.append(len(self.sizes) + np.repeat(np.arange(len(parts)), np.diff(edges[3])))
        self.codes.append(codes)
        self.sizes = np.concatenate([self.sizes, np.column_stack([*map(np.diff, edges), np.diff(sums[edges[3]], axis=0)])])

    def parts(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's parts; none for a text that is null or empty, or that its tokens do not give back."""
        cut = [CUT.split(x) if x else [] for x in texts]
        if new := list({x for parts in cut for x in parts} - self.known.keys()):
            self._learn(new)
        found = [np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)) for x in cut]
        return [x if self.sizes[x, 0].all() else x[:0] for x in found]

    def pair_counts(self, uses: np.ndarray) -> pa.RecordBatch:
        """Links of each pair of ids, for parts that were used ``uses`` times."""
        codes, at = np.unique(np.concatenate([*self.codes, np.zeros(0, np.int64)]), return_inverse=True)
        n = np.zeros(len(codes), np.int64)
        np.add.at(n, at, uses[np.concatenate([*self.owners, np.zeros(0, np.int64)])])
        return pa.RecordBatch.from_pydict({"a_id": (codes >> 32).astype(np.int32), "b_id": (codes & _LOW).astype(np.int32), "n_links": n})


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch.slice(lo, rows)


def count_links(docs: DataFrame, a_path: str, b_path: str, kind: str = "end") -> DataFrame:
    """For each pair of token ids that some text of ``docs`` links: a_id, b_id and n_links, the number of links.

    Texts that are null or empty, or that one of the tokenizers does not give back byte by byte, have no links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, uses = Aligner(a_path, b_path, kind), np.zeros(0, np.int64)
        for batch in _slices(batches):
            if len(aligner.known) > KNOWN_PARTS:
                yield aligner.pair_counts(uses)
                aligner.forget()
                uses = uses[:0]
            used = np.concatenate([*aligner.parts(batch["text"].to_pylist()), np.zeros(0, np.int64)])
            uses = np.bincount(used, minlength=len(aligner.known)) + np.pad(uses, (0, len(aligner.known) - len(uses)))
        yield aligner.pair_counts(uses)

    pairs = small_batches(docs.select("text")).mapInArrow(count, "a_id int, b_id int, n_links long")
    return pairs.groupBy("a_id", "b_id").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of A and B correspond in each document: links between tokens that end together.

    Per row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the most frequent one of its
    B id in all documents, ties included), count_sum (the links of the whole corpus that hold the same pair, summed
    over the row's links) and groups, as ``a1,a2|b1;a3|b2``. Where ``count_links`` finds nothing, all are 0 and ''.

    Every task gets the corpus-wide counts. Of two tokens that end together one is the other's ending, so there are no
    more pairs than bytes in both vocabularies.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    pairs = spark.sparkContext.broadcast(PairCounts(count_links(docs, a_path, b_path).toArrow()))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path, pairs=pairs.value)
        for batch in _slices(batches):
            if len(aligner.known) > KNOWN_PARTS:
                aligner.forget()
            found = aligner.parts(batch["text"].to_pylist())
            sums = np.array([aligner.sizes[x].sum(axis=0) for x in found], np.int64).reshape(-1, len(names))
            groups = [";".join(map(aligner.groups.__getitem__, x.tolist())) for x in found]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **dict(zip(names, sums.T)), "groups": groups})

    return small_batches(docs.select("doc_id", "text")).mapInArrow(align, f"doc_id {id_type}, {', '.join(f'{x} long' for x in names)}, groups string")
