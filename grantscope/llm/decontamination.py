"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are sequences of words, A-Z lower-cased. Runs of five words
that a document shares with an item are the seeds. For each such pair, the longest run of
unmarked words that both hold is marked, again and again, by Karp-Rabin hashes of all runs
of one length, down to five words. The share of the item's words that end up marked is its
coverage. As the order of the tiles doesn't matter, reordered passages are found too. Of equally
long runs the first in the document is marked, at the first place in the item that holds it.

The benchmark is a stated query set: it is sent to the tasks in blocks of at most
``BLOCK_CHARS`` characters, and every block is held against all documents. Null and empty
texts, and items or documents with fewer than five words, match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm import text_arrays as ta

SEED = 5
COVERAGE = 0.6
BLOCK_CHARS = 8_000_000


@dataclass
class Items:
    """Benchmark items back to back: words hashed, and every seed with the word it starts at."""

    ids: pa.Array
    codes: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray
    marks: np.ndarray


def _codes(column: pa.Array) -> Iterator[tuple[ta.Slice, np.ndarray, np.ndarray]]:
    for piece in ta.slices(column):
        found = ta.words(piece)
        yield piece, ta.hash_ranges(piece, found.start, found.end, lower=True), found.counts


def prepare(ids: pa.Array, texts: pa.Array) -> Items:
    parts = [(codes, counts) for _, codes, counts in _codes(texts)]
    codes = np.concatenate([np.empty(0, np.uint64), *(x for x, _ in parts)])
    counts = np.concatenate([np.empty(0, np.int64), *(x for _, x in parts)])
    seeds, at = ta.run_hashes(codes, counts, SEED)
    order = np.argsort(seeds, kind="stable")
    marks = np.zeros(1 << 22, bool)
    marks[seeds >> np.uint64(42)] = True
    return Items(ids, codes, np.cumsum(counts) - counts, counts, seeds[order], at[order], marks)


def tiles(item: np.ndarray, text: np.ndarray, starts: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """(start in item, start in text, words) of each tile, longest first.

    ``starts`` are the places in ``text`` where a run of ``least`` words of the item begins.
    """
    sums = ta.prefix_sums(item), ta.prefix_sums(text)
    taken = [np.zeros(len(item) + 1, np.int64), np.zeros(len(text) + 1, np.int64)]
    places = np.arange(len(item)), starts
    found: list[tuple[int, int, int]] = []

    def match(size: int) -> tuple[int, int] | None:
        """The first run of unmarked words of this size that both hold."""
        runs = []
        for total, used, at in zip(sums, taken, places, strict=True):
            at = at[at + size < len(used)]
            at = at[used[at + size] == used[at]]
            runs.append((ta.range_hashes(total, at, at + size), at))
        (a, at_a), (b, at_b) = runs
        hit = np.flatnonzero(np.isin(b, a))
        if not len(hit):
            return None
        return int(at_a[np.flatnonzero(a == b[hit[0]])[0]]), int(at_b[hit[0]])

    high = len(item)
    while high >= least:
        best = match(high)
        if best is None:  # the longest match lies below: halve the range
            low, high = least - 1, high - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if match(middle) else (low, middle - 1)
            continue
        found.append((*best, high))
        for used, start in zip(taken, best, strict=True):
            used[start + 1 :] += np.minimum(np.arange(1, len(used) - start), high)
    return found


def _matches(items: Items, codes: np.ndarray, counts: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, words covered, tiles, longest tile) of every pair with enough coverage."""
    runs, at = ta.run_hashes(codes, counts, SEED)
    maybe = np.flatnonzero(items.marks[runs >> np.uint64(42)])
    # A text counts each of its seeds once here, however often it repeats it.
    holder = np.searchsorted(np.cumsum(counts), at[maybe], "right")
    order = np.lexsort((runs[maybe], holder))
    holder, own_seed = holder[order], runs[maybe][order]
    new = np.concatenate([[True], (holder[1:] != holder[:-1]) | (own_seed[1:] != own_seed[:-1])])[: len(holder)]
    holder, own_seed = holder[new], own_seed[new]
    low = np.searchsorted(items.seeds, own_seed, "left")
    n = np.searchsorted(items.seeds, own_seed, "right") - low
    text = np.repeat(holder, n)
    seed = items.seed_at[np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
    first = np.cumsum(counts) - counts
    item = np.searchsorted(items.first + items.counts, seed, "right")
    order = np.lexsort((seed, item, text))
    text, item, seed = text[order], item[order], seed[order]
    if not len(text):
        return
    begin = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])]))
    # Each seed adds at most the words from the seed before it: this bounds the coverage.
    gain = np.concatenate([[SEED], np.minimum(np.diff(seed), SEED)])
    gain[begin] = SEED
    bound = np.add.reduceat(gain, begin)
    for k in np.flatnonzero(bound >= coverage * items.counts[item[begin]]):
        i, t = item[begin[k]], text[begin[k]]
        own = items.codes[items.first[i] : items.first[i] + items.counts[i]]
        body = codes[first[t] : first[t] + counts[t]]
        inside = slice(*np.searchsorted(at, [first[t], first[t] + counts[t]]))
        starts = at[inside][np.isin(runs[inside], ta.run_hashes(own, np.array([len(own)]), SEED)[0])] - first[t]
        found = tiles(own, body, starts)
        covered = sum(x[2] for x in found)
        if covered >= coverage * items.counts[i]:
            yield t, i, covered, len(found), found[0][2]


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast[Items]]:
    """The benchmark in bounded blocks, each sent to the tasks."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        texts = rows.column("text").cast(pa.large_string()).combine_chunks()
        yield benchmark.sparkSession.sparkContext.broadcast(prepare(rows.column("item_id").combine_chunks(), texts))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``coverage``.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id,
    coverage, n_tiles and longest_tile (words). Repeated rows match one by one; ids may be null.
    """
    schema = "doc_id bigint, item_id bigint, coverage double, n_tiles int, longest_tile int"

    def against(shared: Broadcast[Items]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for piece, codes, counts in _codes(batch.column("text")):
                    rows = np.array(list(_matches(items, codes, counts, coverage)), np.int64).reshape(-1, 5)
                    text, item, covered, n, longest = rows.T
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(piece.first, len(piece)).take(pa.array(text)),
                            items.ids.take(pa.array(item)), pa.array(covered / items.counts[item]),
                            pa.array(n, pa.int32()), pa.array(longest, pa.int32()),
                        ],
                        ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"],
                    )

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, map(against, _blocks(benchmark)))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns, that match no benchmark item."""

    def clean(rows: DataFrame, shared: Broadcast[Items]) -> DataFrame:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for piece, codes, counts in _codes(batch.column("text")):
                    for text, *_ in _matches(shared.value, codes, counts, coverage):
                        keep[piece.first + text] = False
                yield batch.filter(pa.array(keep))

        return rows.mapInArrow(kept, docs.schema)

    return reduce(clean, _blocks(benchmark), docs)
