"""Words of whole texts as arrays, straight from Arrow's buffers.

A word is a run of digits, ASCII letters (lower-cased) and characters beyond
ASCII.  Texts are handled in slices of about a megabyte, so memory depends on
the slice and on the longest single text, never on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

# An odd multiplier and its inverse modulo 2**64 turn prefix sums into word hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gets the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of stretches of bytes; equal stretches have equal hashes."""
    return mix((sums[start + length] - sums[start]) * _powers(_INVERSE, len(sums))[start])


@dataclass
class Slice:
    """Rows ``first`` to ``last`` of a column of texts, and their words.

    ``data`` holds the lower-cased bytes, ``offsets`` the bounds of each text in it
    and ``inside`` tells which of these belong to words.
    Word i covers data[start[i]:end[i]] and has hash ``code[i]``; the words of
    row r are those from ``bound[r]`` to ``bound[r + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bound: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bound)

    def row(self) -> np.ndarray:
        """The row within the slice that each word belongs to."""
        return np.repeat(np.arange(self.last - self.first), self.counts)

    def text(self, i: int, n: int) -> str:
        """Words i to i + n, joined by spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i : i + n], self.end[i : i + n])).decode()


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, offsets) of runs of rows; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    _, index, data = column.buffers()
    bounds = np.frombuffer(index, dtype=np.int32, count=len(column) + column.offset + 1)[column.offset :].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, whole[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_slices(column: pa.Array) -> Iterator[Slice]:
    """The words of every text of ``column``."""
    for first, last, raw, offsets in byte_slices(column):
        data = _LOWER[raw]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        # A word ends with its text, even if the next text begins with a letter.
        edge = offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(data))]
        edge = edge[inside[edge] & inside[edge + 1]]
        opens[edge] = True
        closes[edge - 1] = True
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        code = span_hash(prefix_sums(data), start, end - start)
        yield Slice(first, last, data, offsets, inside[1:-1], start, end, code, np.searchsorted(start, offsets))


def grams(code: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words that begin at each position of ``at``."""
    out = np.zeros(len(at), dtype=np.uint64)
    for j in range(n):
        out = (out + code[at + j]) * np.uint64(_BASE)
    return mix(out)
