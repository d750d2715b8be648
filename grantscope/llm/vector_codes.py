"""Short codes for vectors: each part of a vector becomes the number of its nearest entry in a codebook.

Components turn into integers, vectors are cut into equal consecutive parts, and each part
position has its own codebook, learned by alternating nearest entries and means. All sums
are of integers, so a result doesn't depend on how Spark splits the work.

The search for the nearest entry works by grid cells. The first part that falls into a cell
compares the least and greatest distance of each entry to the cell's box: an entry whose
least distance exceeds another's greatest is nearest to no point of the box. Tasks remember
the entries left for each cell, and only these are compared with the parts in it.

Vectors that are null, hold a null or non-finite component, or have another length than the
first one by vec_id are left out. Components count as at most ``LARGEST`` in size. Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps of one unit.
SCALE = 4096
#: Edge of a grid cell in steps.
CELL = 512
#: Cells that a task remembers for each part position.
REMEMBERED = 1 << 16
#: Largest component in steps; squares of sums stay within 64 bits.
LARGEST = 1 << 26


def _usable(column: pa.Array) -> np.ndarray:
    """The length of each vector, or 0 if it can't be used."""
    sizes = np.where(column.is_valid(), column.value_lengths().fill_null(0), 0)
    wrong = np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(_components(column))]
    sizes[wrong] = 0
    return sizes


def _components(column: pa.Array) -> np.ndarray:
    """All components of all vectors; nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)


def _integers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks the rows with a usable vector of ``width`` components, and returns these as integers."""
    rows = _usable(column) == width
    kept = _components(column.filter(pa.array(rows))).reshape(-1, width)
    return rows, np.clip(np.floor(kept * SCALE), -LARGEST, LARGEST).astype(np.int64)


class NearestEntries:
    """Finds the nearest entries of one codebook, remembering which can be nearest in a cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.mix = np.random.default_rng(3).integers(1, 1 << 62, entries.shape[1]) | 1
        self._forget()

    def _forget(self) -> None:
        width = self.entries.shape[1]
        self.keys, self.cells = np.empty(0, np.int64), np.empty((0, width), np.int64)
        self.possible = np.empty((0, len(self.entries)), bool)

    def _entries_for(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that no other beats everywhere in its box."""
        low = cells[:, None] * CELL - self.entries
        high = low + CELL - 1
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equals, and its squared distance."""
        cells = points // CELL
        keys, first, place = np.unique(cells @ self.mix, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if len(self.keys) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        fresh = cells[first[new]]
        order = np.argsort(np.concatenate([self.keys, keys[new]]), kind="stable")
        self.keys = np.concatenate([self.keys, keys[new]])[order]
        self.cells = np.concatenate([self.cells, fresh])[order]
        self.possible = np.concatenate([self.possible, self._entries_for(fresh)])[order]
        at = np.searchsorted(self.keys, keys)[place]
        possible = self.possible[at] | (self.cells[at] != cells).any(1, keepdims=True)  # two cells may share a key
        distances = np.full(possible.shape, np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(possible[:, k])
            distances[rows, k] = ((points[rows] - entry) ** 2).sum(1)
        nearest = distances.argmin(1)
        return nearest, distances[np.arange(len(points)), nearest]


def _search(codebooks: np.ndarray) -> list[NearestEntries]:
    return [NearestEntries(entries) for entries in codebooks]


def _first_vectors(vectors: DataFrame) -> np.ndarray:
    """The usable vectors with the smallest ids, as integers."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("vec_id")))
            sizes = _usable(batch.column("embedding"))
            for size in np.unique(sizes[sizes > 0]):
                yield batch.take(pa.array(np.flatnonzero(sizes == size)[:ENTRIES]))

    usable = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) embedding").filter("vec_id is not null")
    found = usable.mapInArrow(smallest, usable.schema).withColumn("width", F.size("embedding"))
    first = found.orderBy("vec_id", "embedding").select("width").first()
    if not first:
        return np.empty((0, PARTS), np.int64)
    got = found.filter(F.col("width") == first.width).orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    return _integers(got.column("embedding").combine_chunks(), first.width)[1]


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks by part position, entry and component, from ``vectors`` (vec_id, embedding).

    They start from the vectors with the smallest ids; fewer vectors than ``ENTRIES`` make
    fewer entries. Each round sends only sums by entry to the driver.
    """
    first = _first_vectors(vectors)
    width = first.shape[1]
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    codebooks = first.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    shape = (PARTS, len(first), width // PARTS + 1)

    def sums(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
        total, search = np.zeros(shape, np.int64), _search(known)
        for batch in batches:
            _, points = _integers(batch.column("embedding"), width)
            for part, own in enumerate(np.split(points, PARTS, 1)):
                nearest, _ = search[part].find(own)
                total[part, :, -1] += np.bincount(nearest, minlength=shape[1])
                for entry in range(shape[1]):
                    total[part, entry, :-1] += own[nearest == entry].sum(0)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "total"])

    for _ in range(ROUNDS if len(first) else 0):
        added = vectors.select("embedding").mapInArrow(lambda b, known=codebooks: sums(b, known), "cell bigint, total bigint")
        total = np.zeros(shape, np.int64)
        for row in added.groupBy("cell").agg(F.sum("total")).collect():
            total.flat[row[0]] = row[1]
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The usable rows of ``vectors`` with code (an entry number for each part) and error in place of embedding.

    error is the squared distance, in steps, between a vector and what its code stands for.
    """
    width = codebooks.shape[0] * codebooks.shape[2]
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(codebooks)
        for batch in batches:
            rows, points = _integers(batch.column("embedding"), width)
            found = [search[part].find(own) for part, own in enumerate(np.split(points, PARTS, 1))]
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * PARTS, pa.int32()), pa.array(codes.ravel()))
            error = pa.array(np.sum([distance for _, distance in found], 0, dtype=np.int64))
            kept = batch.select(others).filter(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, lists, error], [*others, "code", "error"])

    schema = vectors.select(*others, F.array(F.lit(0)).alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    if not codebooks.shape[1]:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select(*others, "embedding").mapInArrow(encoded, schema)


def decode(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with embedding, the vector that each code stands for."""
    tables = F.array(*(F.array(*(F.array(*(F.lit(float(x) / SCALE) for x in entry)) for entry in book)) for book in codebooks))
    part = F.transform("code", lambda entry, i: F.element_at(F.element_at(tables, i + 1), entry + 1))
    return codes.withColumn("embedding", F.flatten(part))
