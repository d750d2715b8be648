"""Suffix arrays by induced sorting, with numpy doing a whole bucket at a time.

A suffix is smaller (S) or larger (L) than the one after it. The leftmost smaller suffixes of
each ascent are sorted first, by their substrings and then recursively by the names of those,
and all other suffixes follow from them in two linear passes over the buckets.
"""

from __future__ import annotations

import numpy as np

from grantscope.llm import text_arrays as ta

#: A recursion step works bucket by bucket up to so many different names.
BUCKETS = 4_096


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last symbol is the unique smallest."""
    n = len(text)
    differs = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    at = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.append(text, -1)[at + 1] > text[at]
    smaller[-1] = True
    return smaller


def _spread(values: np.ndarray, symbols: np.ndarray, heads: np.ndarray, out: np.ndarray, step: int) -> None:
    """Appends each value to its symbol's bucket, in order, moving the bucket's head by ``step``."""
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    begin = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    sizes = np.diff(np.append(begin, len(symbols)))
    out[heads[symbols] + step * (np.arange(len(symbols)) - np.repeat(begin, sizes))] = values[order]
    heads[symbols[begin]] += step * sizes


def _with_runs(batch: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each position of ``batch`` and those before it in its run of one symbol, the nearest of all runs first."""
    steps = batch - first[batch] + 1
    if len(steps) == steps.sum():
        return batch
    step = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    return (np.repeat(batch, steps) - step)[np.argsort(step, kind="stable")]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    A run of one symbol fills its bucket at once, so a bucket takes one step however long its runs.
    """
    begins = np.append(0, ends[:-1])
    seeds = np.append(0, np.cumsum(np.bincount(text[leftmost], minlength=len(ends))))
    first = np.maximum.accumulate(np.where(np.append(True, text[1:] != text[:-1]), np.arange(len(text)), 0))
    out = np.full(len(text), -1, np.int64)

    def spread_before(batch: np.ndarray, symbol: int, kind: bool, heads: np.ndarray, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[(smaller[before] == kind) & (text[before] != symbol)]
        if len(before):
            _spread(before, text[before], heads, out, step)

    larger = begins.copy()
    for c in range(len(ends)):
        batch = _with_runs(out[begins[c] : larger[c]], first)
        larger[c] = begins[c] + len(batch)
        out[begins[c] : larger[c]] = batch
        spread_before(batch, c, False, larger, 1)
        spread_before(leftmost[seeds[c] : seeds[c + 1]], c, False, larger, 1)
    tails = ends - 1
    for c in range(len(ends) - 1, -1, -1):
        batch = _with_runs(out[tails[c] + 1 : ends[c]][::-1], first)
        out[ends[c] - len(batch) : ends[c]] = batch[::-1]
        spread_before(batch, c, True, tails, -1)
        spread_before(out[begins[c] : larger[c]][::-1], c, True, tails, -1)
    out[0] = len(text) - 1
    return out


def _doubled(names: np.ndarray) -> np.ndarray:
    """Suffixes of a text with very many symbols, ranked by their first 1, 2, 4, 8 .. symbols."""
    rank, step = names, 1
    while True:
        key = (rank + 1) * (len(names) + 1)
        key[: len(names) - step] += rank[step:] + 1
        order = np.argsort(key)
        rank = np.empty_like(names)
        rank[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        if rank[order[-1]] == len(names) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` holds 0 .. symbols - 1 and ends with its only 0."""
    smaller = _smaller(text)
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(places) < 2:
        return _induce(text, smaller, places, ends)
    # Seeds in any order sort the substrings between leftmost smaller suffixes.
    rough = places[np.argsort(text[places], kind="stable")]
    is_place = np.zeros(len(text), bool)
    is_place[places] = True
    sorted_places = _induce(text, smaller, rough, ends)
    sorted_places = sorted_places[is_place[sorted_places]]
    until = np.zeros(len(text), np.int64)
    until[places] = np.append(places[1:], len(text) - 1) + 1
    sums = ta.prefix_sums(text.astype(np.uint64) + np.uint64(1))
    content = ta.range_hashes(sums, sorted_places, until[sorted_places])
    names = np.zeros(len(text), np.int64)
    names[sorted_places] = np.append(0, np.cumsum(content[1:] != content[:-1]))
    names = names[places]
    if names.max() + 1 < len(places):
        if names.max() < BUCKETS:
            order = suffix_array(names, int(names.max()) + 1)
        else:
            order = _doubled(names)
    else:
        order = np.argsort(names)
    return _induce(text, smaller, places[order], ends)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and the length of their common prefix.

    The lengths are permuted to text order, where one is at most one less than the one before.
    So only positions whose match can't be extended to the left are measured, by hashes; the
    others follow.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    left = np.append(-1, text)
    at = np.flatnonzero((before <= 0) | (left[np.arange(n)] != left[before]))
    at = at[before[at] >= 0]
    other, length = before[at], np.zeros(len(at), np.int64)
    sums = ta.prefix_sums(text.astype(np.uint64) + np.uint64(1))
    for top in (256, 1 << n.bit_length()):  # few reach the end of the first search, which finds up to 511
        open_ends = np.flatnonzero(length == (511 if top > 256 else 0))
        step = top
        while step and len(open_ends):
            fits = open_ends[np.maximum(at, other)[open_ends] + length[open_ends] + step <= n]
            a, b = at[fits] + length[fits], other[fits] + length[fits]
            same = ta.range_hashes(sums, a, a + step) == ta.range_hashes(sums, b, b + step)
            length[fits[same]] += step
            step >>= 1
    reach = np.zeros(n, np.int64)
    reach[at] = at + length
    return before, np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
