"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only lengths matter for packing, and there are at most ``capacity`` of them. So the driver packs the
histogram of lengths, whatever the number of documents, and the tasks then look up every piece's place
from its rank among the pieces of its length.

The histogram is first reduced by Martello and Toth's dominance rules: a set of pieces that is at least as
good as any other set around the largest piece is fixed for good. Best fit decreasing packs the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.llm.sized import small_batches
from trackspark.session import work_dir

#: How byte-level BPE vocabularies of this kind split a text; merges never cross these chunks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids of whole texts under a byte-level BPE vocabulary in a ``tokenizers`` file.

    The file's merges come in the order of their ids, so the vocabulary is also a rank table, which
    ``tiktoken`` applies several times faster with the same ids. The few texts that it refuses (a million
    spaces on end) go through ``tokenizers``, and so does every text if the merges have another order.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], {x["content"]: x["id"] for x in content["added_tokens"]}
        merged = [model["vocab"]["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
        # The file writes each byte as a printable character: itself if it has one, else one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in added}
        self.fast = Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added) if merged == sorted(merged) else None

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise each text, end it with ``end_id``, and cut what is longer than ``capacity``.

    All pieces of a cut document are full, but for the first. A null text counts as empty: one piece that
    holds the end token. Returns doc_id, piece, start, length and ids_crc32, the checksum of the piece's ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                n, start, piece = len(ids), 0, 0
                while start < n:
                    stop = start + ((n - start - 1) % capacity + 1)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, piece = stop, piece + 1
            if rows:
                row, piece, start, length, crc = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(row), "piece": piece.cast(pa.int32()), "start": start, "length": length, "ids_crc32": crc})

    return small_batches(docs.select("doc_id", "text")).mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class Packer:
    """Packs a histogram of lengths. ``plan`` lists where the pieces of each length go.

    A row (length, rank, count, each, sequence, offset) says: the ``count`` pieces of ``length`` from ``rank``
    on go to consecutive sequences from ``sequence`` on, ``each`` side by side from ``offset`` on.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity = capacity
        self.left = counts.astype(np.int64).copy()
        self.rank = np.zeros_like(self.left)
        self.sequences = 0
        self.plan: list[tuple[int, int, int, int, int, int]] = []

    def _put(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.plan.append((length, int(self.rank[length]), count, each, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def _fix(self, lengths: list[int]) -> None:
        """Fill as many new sequences with exactly these lengths as the pieces left allow."""
        times = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        offset = 0
        for length in lengths:
            self._put(length, times, 1, self.sequences, offset)
            offset += length
        self.sequences += times

    def _dominant(self, length: int) -> list[int] | None:
        """A set with one piece of ``length`` that no other such set can beat, if a rule proves one."""
        room = self.capacity - length
        left = self.left.copy()
        left[length] -= 1
        there = np.flatnonzero(left[: room + 1])
        if not len(there):
            return [length]
        best = int(there[-1])
        smallest = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3]
        # The best partner fills the sequence, or no two partners fit: any other choice can be swapped for it.
        if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return [length, best]
        if len(smallest) == 3 and smallest.sum() <= room:
            return None
        # At most two partners fit. For each first partner, the largest second one:
        seconds = np.searchsorted(there, room - there, "right") - 1
        pairs = [(int(a), int(there[k])) for a, k in zip(there, seconds) if k >= 0 and (there[k] != a or left[a] > 1)]
        if all(a + b <= best for a, b in pairs):
            return [length, best]
        partner = max((b for a, b in pairs if a == best), default=0)
        # {best, partner} beats every pair if no pair's smaller piece exceeds partner.
        if partner and max(min(pair) for pair in pairs) <= partner:
            return [length, best, partner]
        return None

    def reduce(self) -> None:
        """Fix dominating sets, from the largest length down."""
        for length in range(self.capacity, self.capacity // 3, -1):
            while self.left[length] and (lengths := self._dominant(length)):
                self._fix(lengths)

    def best_fit(self) -> None:
        """Put each remaining piece, largest first, where it leaves the least room; open sequences as needed."""
        rooms: dict[int, list[tuple[int, int]]] = {}
        for length in np.flatnonzero(self.left)[::-1].tolist():
            for room in sorted(x for x in rooms if x >= length):
                while self.left[length] and rooms.get(room):
                    self._fill(rooms, room, *rooms[room].pop(), length)
            if self.left[length]:
                each = self.capacity // length
                new = -(-int(self.left[length]) // each)
                first, self.sequences = self.sequences, self.sequences + new
                self._fill(rooms, self.capacity, first, new, length)

    def _fill(self, rooms: dict[int, list[tuple[int, int]]], room: int, first: int, many: int, length: int) -> None:
        """Fill up ``many`` sequences with equal room, one after the other, with pieces of ``length``."""
        each, left = room // length, int(self.left[length])
        full = min(many, left // each)
        rest = min(left - full * each, each) if full < many else 0
        for start, count, n in ((first, full, each), (first + full, 1 if rest else 0, rest)):
            if count:
                self._put(length, count * n, n, start, self.capacity - room)
                rooms.setdefault(room - n * length, []).append((start, count))
        used = full + (1 if rest else 0)
        if used < many:
            rooms.setdefault(room, []).append((first + used, many - used))


def pack_lengths(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The packing plan for ``counts[length]`` pieces, sorted by length and rank (see ``Packer``)."""
    packer = Packer(counts, capacity)
    packer.reduce()
    packer.best_fit()
    return np.array(sorted(packer.plan), np.int64).reshape(-1, 6)


def pack_pieces(pieces: DataFrame, capacity: int, rank_group_rows: int = 200_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, ...), each at most ``capacity`` long.

    Ranks are given within groups of about ``rank_group_rows`` pieces of one length, so a length that most
    pieces share is ranked by many tasks. The pieces are written once, and the result reads that copy.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "packing")
    pieces.write.parquet(path)
    stored = spark.read.parquet(path)
    groups = max(1, -(-stored.count() // rank_group_rows))
    keyed = stored.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = keyed.groupBy("length", "pack_group").agg(F.count("*").alias("n"))
    bases = sizes.withColumn("base", F.sum("n").over(Window.partitionBy("length").orderBy("pack_group")) - F.col("n"))

    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = pack_lengths(counts, capacity)
    span = np.int64(counts.max(initial=0) + 1)
    keys = plan[:, 0] * span + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() * span + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 4] + nth // row[:, 3], "offset": row[:, 5] + nth % row[:, 3] * row[:, 0]})

    order = Window.partitionBy("length", "pack_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("in_group", F.row_number().over(order) - 1).join(bases.drop("n"), ["length", "pack_group"])
    return ranked.withColumn("place", place("length", F.col("base") + F.col("in_group"))).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and its place there; an empty table gives no rows."""
    return pack_pieces(cut_documents(docs, tokenizer_path, capacity, end_id), capacity)
