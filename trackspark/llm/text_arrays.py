"""Whole batches of texts as NumPy arrays: words, lines and windows without a Python loop per word.

The texts of an Arrow batch lie end to end in one buffer. One pass over that buffer gives every
word's start, end and 64-bit hash. Work is cut into pieces of about 256 KB of text (a longer
text makes a piece of its own), so memory does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _codes(lower) for lower in (False, True)}
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        size = max(n + 1, PIECE_BYTES + 1)
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """Consecutive texts: ``data`` holds their bytes, text i spans ``edges[i]:edges[i + 1]``."""

    first: int
    data: np.ndarray
    edges: np.ndarray
    lower: bool = False

    def __len__(self) -> int:
        return len(self.edges) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        power, _ = _powers_to(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.lower][self.data] * power[: len(self.data)], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        _, inverse = _powers_to(len(self.data))
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def in_word(self) -> np.ndarray:
        table = np.ones(256, bool)
        table[list(SPACES)] = False
        return table[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word: a longest run without spaces inside one text."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = self.in_word
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.edges[1:-1]
        cuts = cuts[(inside[cuts] & inside[cuts + 1])]
        starts[cuts] = True
        ends[cuts] = True
        return np.flatnonzero(starts), np.flatnonzero(ends)

    def edges_in(self, positions: np.ndarray) -> np.ndarray:
        """For sorted positions in ``data``: where each text's share begins; one more entry than texts."""
        return np.searchsorted(positions, self.edges)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.edges[1:]] - total[self.edges[:-1]]


def pieces(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """Cut a string column into ``Texts`` of bounded size; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + PIECE_BYTES, "right")) - 1)
        yield Texts(lo, data[edges[lo] : edges[hi]], edges[lo : hi + 1] - edges[lo], lower)
        lo = hi


def owners(edges: np.ndarray) -> np.ndarray:
    """The text number of each item, from the edges of the texts' shares."""
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def windows(hashes: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` consecutive words within one text.

    Returns the windows' hashes and the index of their first word.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += hashes[k : k + n]
    last = np.repeat(edges[1:], np.diff(edges))[:n]
    first = np.flatnonzero(np.arange(n) + width <= last)
    return mix(out[first]), first
