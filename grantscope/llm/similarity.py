"""Near-duplicate documents: a Jaccard join on word shingles, filtered by count vectors.

A document's set holds its distinct runs of five words, A-Z lower-cased; with fewer words,
the whole sequence is its one element. Sets link when they share at least 80 % of their
union. The work goes in steps, all exact:

1. Equal sets become one, known by a fingerprint.
2. Tokens are hashed into groups. Two similar sets differ in few tokens, so among the first
   groups of each, slightly more than they can differ in, one is equal in both. Sets that
   share such a group go to the same block. Groups that many sets have come last in this
   order, so that a passage shared by many documents doesn't bring them together. A table of
   counts by hash, summed over all tasks, tells which; its size doesn't grow with the corpus.
3. The sets' token counts by group are points of an R-tree. The sum of coordinate minima
   bounds the overlap of two points, or of all points of two nodes, and the search drops
   whatever can't reach 80 %. Candidates that form a large component are searched by their
   counts alone first, which splits it before any text is read.
4. Surviving pairs are verified on their tokens. Links found make connected components, and
   pairs already connected are not verified again.

A block holds a bounded number of tokens or counts. What is too large for one block is cut
by set size, and every pair of its parts that can match makes a block.

Null, empty and blank texts have an empty set and link with nothing. Repeated rows link.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm import text_arrays as ta
from grantscope.llm.components import component_roots
from grantscope.session import checkpoint_root

SHINGLE = 5
#: Similarity in percent.
SIMILAR = 80
#: Cells of the table that counts in how many sets a group occurs.
CELLS = 1 << 22
#: Tokens of one block.
BLOCK_TOKENS = 600_000
#: Counts of one block.
BLOCK_COUNTS = 400_000
#: Groups whose counts are compared: so many at least, and one for every eight tokens.
GROUPS = 64
FANOUT = 16

#: How far the names of two similar sets can differ in size: log2(100 / SIMILAR) in 128ths, rounded up.
_SIZE_STEPS = int(np.log2(100 / SIMILAR) * 128) + 2
_HASH = np.uint64((1 << 48) - 1)
#: Sets of up to two to this power of tokens are small: each token is a group.
_SMALL = 6


def shingle_sets(piece: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes, ascending within each text, and the number of them by text."""
    found = ta.words(piece)
    codes = ta.hash_ranges(piece, found.start, found.end, lower=True)
    runs, at = ta.run_hashes(codes, found.counts, SHINGLE)
    short, texts = ta.short_hashes(codes, found.counts, SHINGLE)
    text = np.concatenate([found.text[at], texts]).astype(np.uint64)
    packed = np.sort(text << np.uint64(48) | np.concatenate([runs, short]) >> np.uint64(16))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    counts = np.bincount((packed >> np.uint64(48)).astype(np.int64), minlength=len(piece))
    return packed & _HASH, counts


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's values, modulo 2 ** 64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _fingerprints(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A name for each set: the logarithm of its size in steps of 1/128, then 50 bits of hash."""
    size = np.floor(np.log2(np.maximum(counts, 1)) * 128).astype(np.int64)
    return size << 50 | (ta.mix(_sums(ta.mix(tokens), counts) + counts.astype(np.uint64)) >> np.uint64(14)).astype(np.int64)


def count_vectors(tokens: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """How many tokens of each set fall into each group, one byte a group."""
    bits = np.ceil(np.log2(np.maximum(counts / 8, GROUPS))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(1 << bits)])
    group = (tokens >> np.repeat(48 - bits, counts).astype(np.uint64)).astype(np.int64)
    cells = np.bincount(np.repeat(ends[:-1], counts) + group, minlength=ends[-1])
    data = pa.py_buffer(np.minimum(cells, 255).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), data])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the task's counts of groups by cell, in chunks without doc_id."""
    cells, seen = np.zeros(CELLS, np.int32), np.empty(0, np.int64)
    names = ["doc_id", "n", "print", "counts"]
    for batch in batches:
        for piece in ta.slices(batch.column("text")):
            tokens, counts = shingle_sets(piece)
            prints = _fingerprints(tokens, counts)
            fresh, seen = _unseen(prints, seen)
            keys = block_keys(tokens[np.repeat(fresh, counts)], np.where(fresh, counts, 0), None)[1]
            cells += np.bincount((keys >> np.uint64(42)).astype(np.int64), minlength=CELLS).astype(np.int32)
            ids = batch.column("doc_id").slice(piece.first, len(piece))
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(prints), count_vectors(tokens, counts)], names)
    if len(seen):
        chunks = np.minimum(cells, 255).astype(np.uint8).reshape(-1, 1 << 14)
        n = len(chunks)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.array(np.arange(n)), pa.nulls(n, pa.int64()), pa.array([zlib.compress(c, 1) for c in chunks])],
            names,
        )


def _unseen(prints: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the first row of each fingerprint that is not in ``seen``, and adds them to it."""
    new, first = np.unique(prints, return_index=True)
    fresh = np.zeros(len(prints), bool)
    fresh[first[~np.isin(new, seen)]] = True
    return fresh, np.union1d(seen, new)


def _summed(chunk: pa.Table) -> pa.Table:
    total = np.zeros(1 << 14, np.int64)
    for part in chunk.column("counts"):
        total += np.frombuffer(zlib.decompress(part.as_buffer()), np.uint8)
    return pa.table({"n": chunk.column("n")[:1], "total": pa.array([total.astype(np.int32).tobytes()])})


def _frequent(profiles: DataFrame) -> np.ndarray:
    """For each cell, whether the groups in it occur clearly more often than an average cell's."""
    chunks = profiles.filter("print is null").select("n", "counts").groupBy("n").applyInArrow(_summed, "n bigint, total binary")
    rows = sorted(chunks.collect())
    total = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(r.total, np.int32) for r in rows)])
    return total > total.mean() + 6 * np.sqrt(total.mean()) + 4 if len(total) else np.zeros(CELLS, bool)


def block_keys(tokens: np.ndarray, counts: np.ndarray, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) pairs such that any two similar sets share a key; without ``frequent``, all keys.

    Two similar sets of a and b tokens differ in at most (a + b) / 9, which is at most a
    quarter of either. So many groups and one more, the first in a fixed order, always hold
    one that is equal in both. Groups with more tokens come first, since unrelated sets
    seldom have several tokens in common. The number of groups follows the larger set's size
    class, so a set near the end of its class also gives the keys of the next.

    In sets of up to 64 tokens every token is a group. One more of them always holds two
    that are in both, so each two make a key.
    """
    own = np.ceil(np.log2(np.maximum(counts, 1 << _SMALL))).astype(np.int64)
    above = np.ceil(np.log2(np.maximum(counts * 5 // 4, 1 << _SMALL))).astype(np.int64)
    sets, keys = [], []
    for level, chosen in ((own, counts > 0), (above, above > own)):
        inside = np.repeat(chosen, counts)
        size = np.repeat(level, counts)[inside]
        text = np.repeat(np.arange(len(counts)), counts)[inside]
        token = tokens[inside]
        if not len(token):
            continue
        parts = np.where(size > _SMALL, (1 << size) * 8 // 25, 0).astype(np.uint64)
        # 28 bits of the hash choose the group; with no group count, every token is its own.
        group = np.where(parts > 0, (token >> np.uint64(20)) * parts >> np.uint64(28), token)
        begin = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (text[1:] != text[:-1])]))
        key = ta.mix(np.add.reduceat(ta.mix(token), begin) + size[begin].astype(np.uint64))
        owner = text[begin]
        if frequent is None:
            sets.append(owner)
            keys.append(key)
            continue
        late = frequent[key >> np.uint64(42)]
        held = np.minimum(np.diff(np.append(begin, len(token))), 3)
        order = np.argsort(owner * 8 + late * 4 + 3 - held, kind="stable")
        owner, key, group = owner[order], key[order], group[begin][order]
        found = np.bincount(owner, minlength=len(counts))
        place = np.arange(len(owner)) - (np.cumsum(found) - found)[owner]
        needed = counts // 4 + 1
        small = level == _SMALL
        keep = (place < needed[owner]) & ~small[owner]
        sets.append(owner[keep])
        keys.append(key[keep])
        first = np.flatnonzero(small[owner] & (place <= needed[owner]))
        for step in range(1, (1 << _SMALL) // 4 + 2):
            one, other = first[:-step], first[step:]
            same = owner[one] == owner[other]
            sets.append(owner[one[same]])
            keys.append(ta.mix(ta.mix(key[one[same]]) + key[other[same]]))
        for i in np.flatnonzero(chosen & ~small & (found < needed)):  # too few groups hold tokens: empty ones count too
            empty = np.setdiff1d(np.arange((1 << int(level[i])) * 8 // 25, dtype=np.uint64), group[owner == i])
            sets.append(np.full(len(empty), i))
            keys.append(~ta.mix(empty + (np.uint64(level[i]) << np.uint64(40))))
    if not sets:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(sets), np.concatenate(keys)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each set to the one before it that has the same key and is not too small to be similar.

    Rows come in order of key and name, so of size. Two similar sets have no gap in size
    between them that is too large, so these links connect them.
    """
    key, name = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key = np.concatenate([key[-1:], batch.column("key").to_numpy()])
        name = np.concatenate([name[-1:], batch.column("print").to_numpy()])
        steps = (name[1:] >> 50) - (name[:-1] >> 50)
        near = (key[1:] == key[:-1]) & (name[1:] != name[:-1]) & (steps <= _SIZE_STEPS)
        links = np.unique(np.stack([name[:-1][near], name[1:][near]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


class CountTree:
    """An R-tree over token counts by group; nodes keep their largest counts and smallest set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][1]) > 1:
            points, sizes = self.levels[-1]
            begin = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(points, begin), np.minimum.reduceat(sizes, begin)))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i < j) whose bound allows the similarity, in portions."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        most = max(1, (1 << 22) // self.levels[0][0].shape[1])
        while stack:
            level, a, b = stack.pop()
            if len(a) > most:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            points, sizes = self.levels[level]
            near = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR * np.maximum(sizes[a], sizes[b]) if not level else a >= 0
            a, b = a[near], b[near]
            overlap = np.minimum(points[a], points[b]).sum(1, dtype=np.int64)
            possible = (100 + SIMILAR) * overlap >= SIMILAR * (sizes[a] + sizes[b])
            a, b = a[possible], b[possible]
            if not level:
                yield a[a < b], b[a < b]
            elif len(a):
                below = len(self.levels[level - 1][1])
                steps = np.arange(FANOUT)
                a, b = np.broadcast_arrays((a[:, None] * FANOUT + steps)[:, :, None], (b[:, None] * FANOUT + steps)[:, None])
                a, b = a.ravel(), b.ravel()
                real = (a <= b) & (b < below)
                stack.append((level - 1, a[real], b[real]))


def spanning_links(tree: CountTree, linked: Callable[[int, int], bool]) -> np.ndarray:
    """Links that connect all points which linked pairs connect; connected pairs are not tried again."""
    n = len(tree.levels[0][1])
    members = {i: [i] for i in range(n)}
    label = np.arange(n)
    links = []
    for a, b in tree.pairs():
        apart = label[a] != label[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            if label[i] != label[j] and linked(i, j):
                links.append((i, j))
                into, out = sorted((int(label[i]), int(label[j])), key=lambda k: -len(members[k]))
                label[members[out]] = into
                members[into] += members.pop(out)
    return np.array(links, np.int64).reshape(-1, 2)


def linked_sets(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Links that connect every two similar sets, directly or through others."""
    n, ends = len(counts), np.cumsum(counts)
    place = np.repeat(np.arange(n), counts) * GROUPS + (tokens >> np.uint64(42)).astype(np.int64)
    points = np.bincount(place, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)

    def similar(i: int, j: int) -> bool:
        both = np.sort(np.concatenate([tokens[ends[k] - counts[k] : ends[k]] for k in (i, j)]))
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= SIMILAR * (len(both) - shared)

    return spanning_links(CountTree(points, counts), similar)


def _possible_links(block: pa.Table) -> pa.Table:
    """Links that connect all sets of the block whose counts allow them to be similar."""
    block = block.sort_by([("n", "ascending"), ("print", "ascending")])
    names, sizes = block.column("print").to_numpy(), block.column("n").to_numpy()
    vectors = [np.frombuffer(v.as_buffer(), np.uint8) for v in block.column("counts")]
    widths = np.array([len(v) for v in vectors])
    found = [np.empty((0, 2), np.int64)]
    for width in np.unique(widths):
        # A similar set of the next width has at most so many tokens; its counts are summed to this width.
        at = np.flatnonzero((widths == width) | (widths == 2 * width) & (sizes * SIMILAR <= 800 * width))
        points = np.stack([vectors[i].reshape(width, -1).sum(1, dtype=np.int32) for i in at])
        found.append(at[spanning_links(CountTree(points, sizes[at]), lambda i, j: True)])
    links = np.concatenate(found)
    return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})


def _block_links(block: pa.Table) -> pa.Table:
    block = block.sort_by([("root", "ascending"), ("n", "ascending"), ("print", "ascending")])
    names = block.column("print").to_numpy()
    tokens, counts, kept = [], [], []
    for piece in ta.slices(block.column("text").combine_chunks()):
        found, n = shingle_sets(piece)
        own = names[piece.first : piece.first + len(piece)]
        fits = _fingerprints(found, n) == own  # a repeated doc_id may bring another text along
        at = np.flatnonzero(fits)
        fits[at[1:][own[at[1:]] == own[at[:-1]]]] = False
        tokens.append(found[np.repeat(fits, n)])
        counts.append(n[fits])
        kept.append(own[fits])
    names = np.concatenate(kept)
    links = linked_sets(np.concatenate(tokens), np.concatenate(counts))
    return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id it is linked to) of every row of ``docs``.

    ``docs`` needs doc_id and text. Rows with a null doc_id are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null")
    profiles = texts.mapInArrow(_profiles, "doc_id bigint, n bigint, print bigint, counts binary").checkpoint()
    rows = profiles.filter("print is not null")
    sets = rows.filter("n > 0").groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    vectors = rows.select("doc_id", "print", "counts")
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(profiles))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in batches:
            for piece in ta.slices(batch.column("text")):
                tokens, counts = shingle_sets(piece)
                prints = _fingerprints(tokens, counts)
                fresh, seen = _unseen(prints, seen)
                owner, key = block_keys(tokens[np.repeat(fresh, counts)], np.where(fresh, counts, 0), shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(prints[owner])], ["key", "print"])

    keys = texts.select("text").mapInArrow(keyed, "key bigint, print bigint")
    candidates = (
        keys.repartition("key").sortWithinPartitions("key", "print").mapInArrow(_neighbours, "a bigint, b bigint")
    )
    roots = component_roots(candidates)
    return _components(rows.select("doc_id", "n", "print"), _verified(texts, sets, _split(vectors, sets, roots)))


def _blocks(placed: DataFrame, limit: int) -> DataFrame:
    """(root, part, block) that brings every two sets of a component which can be similar to one block.

    ``placed`` has root, part, n and weight. Components that fit share blocks of about ``limit``;
    every pair of parts of a larger one that can match by size makes a block of its own.
    """
    parts = placed.groupBy("root", "part").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    blocks = max(1, -(-(placed.agg(F.sum("weight")).first()[0] or 0) // limit))
    close = (F.col("a.root") == F.col("b.root")) & (F.col("a.part") <= F.col("b.part"))
    close &= F.col("b.least") * SIMILAR <= F.col("a.most") * 100
    pairs = parts.alias("a").join(parts.alias("b"), close).select("a.root", F.col("a.part").alias("one"), F.col("b.part").alias("other"))
    large = parts.groupBy("root").agg((F.max("part") > 0).alias("large"))
    name = F.when(F.col("large"), F.xxhash64("root", "one", "other")).otherwise(F.pmod(F.xxhash64("root"), F.lit(blocks)))
    part = F.explode(F.array_distinct(F.array("one", "other"))).alias("part")
    return pairs.join(large, "root").select("root", part, name.alias("block"))


def _placed(sets: DataFrame, roots: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Sets with their component and the part of it they belong to, cut in order of size."""
    before = Window.partitionBy("root").orderBy("n", "print").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("weight").over(before), F.lit(0)) / limit)
    rows = sets.join(roots, sets["print"] == roots["node"]).select("print", "doc_id", "n", "root", weight.alias("weight"))
    return rows.withColumn("part", part)


def _split(vectors: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Components of candidates, the large ones split where counts rule out any similar pair."""
    weight = F.greatest(F.col("n") / 8, F.lit(GROUPS)).cast("bigint")
    placed = _placed(sets, roots, weight, BLOCK_COUNTS).checkpoint()
    large = placed.groupBy("root").agg(F.sum("n").alias("tokens")).filter(F.col("tokens") > BLOCK_TOKENS // 8).select("root")
    searched = placed.join(large, "root").checkpoint()
    wanted = searched.join(_blocks(searched, BLOCK_COUNTS), ["root", "part"]).select("doc_id", "print", "n", "block")
    links = (
        vectors.join(wanted, ["doc_id", "print"]).select("block", "n", "print", "counts")
        .groupBy("block").applyInArrow(_possible_links, "a bigint, b bigint")
    )
    rest = placed.join(large, "root", "left_anti").select(F.col("print").alias("node"), "root")
    return rest.unionByName(component_roots(links))


def _verified(texts: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between the fingerprints of similar sets, searched in every candidate component."""
    placed = _placed(sets, roots, F.col("n"), BLOCK_TOKENS).checkpoint()
    wanted = placed.join(_blocks(placed, BLOCK_TOKENS), ["root", "part"]).select("doc_id", "print", "n", "root", "block")
    return (
        texts.join(wanted, "doc_id").select("block", "root", "n", "print", "text")
        .groupBy("block").applyInArrow(_block_links, "a bigint, b bigint")
    )


def _components(rows: DataFrame, links: DataFrame) -> DataFrame:
    roots = component_roots(links)
    named = rows.join(roots, rows["print"] == roots["node"], "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "print")).alias("root")
    )
    least = named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
