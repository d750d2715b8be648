"""Texts of an Arrow batch as flat byte arrays, with words and word runs hashed by numpy.

The operators that read every byte of a corpus work on these arrays instead of Python
strings: a slice holds many texts back to back, so one numpy call covers all of them.
Slices are cut at about four megabytes of text, which bounds a task's memory whatever the
batch size; a longer single text makes a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_TEXTS = 1 << 16

_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False
LETTER = np.zeros(256, bool)
LETTER[ord("a") : ord("z") + 1] = LETTER[ord("A") : ord("Z") + 1] = LETTER[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Slice:
    """Texts back to back: text i is data[offsets[i]:offsets[i + 1]], row first + i of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words in order: byte range, and counts[i] words in text i."""

    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The batch's texts in slices; a null text counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = min(int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1, at + SLICE_TEXTS, len(column))
        to = max(at + 1, to)
        yield Slice(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(32)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def words(piece: Slice, keep: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the bytes in ``keep``, never crossing two texts."""
    inside = keep[piece.data]
    n = len(inside)
    begin, last = inside.copy(), inside.copy()
    if n:
        begin[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = piece.offsets[:-1][piece.offsets[:-1] < piece.offsets[1:]]
        begin[edges] = inside[edges]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(begin)
    return Words(start, np.flatnonzero(last) + 1, np.diff(np.searchsorted(start, piece.offsets)))


def hash_ranges(piece: Slice, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range of the slice; equal bytes have equal hashes."""
    data = _LOWER[piece.data] if lower else piece.data
    return range_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), start, end)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Karp-Rabin sums of 64-bit values, from which range_hashes() gets the hash of any range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(sums))[start])


def run_hashes(codes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and the index of each run's first word.

    Runs never cross two texts. A text with fewer words has no run here.
    """
    total = len(codes) - length + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = codes[:total].copy()
    for j in range(1, length):
        out *= _STEP
        out += codes[j : j + total]
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))
    at = np.flatnonzero(left[:total] >= length)
    return mix(out[at]), at


def short_hashes(codes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts with 1 to ``length`` - 1 words: a hash of the whole sequence, and the text's index."""
    texts = np.flatnonzero((counts > 0) & (counts < length))
    first = (np.cumsum(counts) - counts)[texts]
    out = counts[texts].astype(np.uint64)
    for j in range(length - 1):
        has = counts[texts] > j
        out[has] = out[has] * _STEP + codes[first[has] + j]
    return mix(out), texts
