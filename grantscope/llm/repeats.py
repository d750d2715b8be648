"""Removing every byte that a repeated 200-byte string covers, by suffix arrays.

1. The least hash of the 32-byte strings inside a 200-byte string is its key. Neighbouring
   strings mostly share theirs, so a text is cut into short runs of equal keys. Only runs
   whose key occurs again matter, and only keys and places are shuffled to tell which.
2. The bytes of those runs go to the shard of their key. A suffix array with common prefixes
   over the shard tells which strings of 200 bytes start there more than once.
3. What they cover is removed from each text. Overlaps count, and strings are judged on the
   input, not on what is left.

Equal texts are searched once and known by a 64-bit hash; as copies they repeat as a whole.
Strings never cross two documents. Null and empty texts stay empty; ids may be null or repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm import text_arrays as ta
from grantscope.llm.suffix_array import common_prefixes, suffix_array
from grantscope.session import checkpoint_root

LENGTH = 200
ANCHOR = 32
#: Bytes of one shard.
SHARD_BYTES = 3_000_000
_WIDTH = LENGTH - ANCHOR + 1


def key_runs(piece: ta.Slice) -> np.ndarray:
    """Rows (text, key, start, count, again) for each run of 200-byte strings with one key.

    ``again`` says that the key's hash occurs twice within the run, which may then repeat itself.
    """
    starts = np.arange(max(0, len(piece.data) - ANCHOR + 1))
    hashes = ta.hash_ranges(piece, starts, starts + ANCHOR).astype(np.int64)
    found = [np.empty((0, 5), np.int64)]
    for text, (begin, end) in enumerate(zip(piece.offsets[:-1], piece.offsets[1:], strict=True)):
        count = end - begin - LENGTH + 1
        if count <= 0:
            continue
        own = hashes[begin : end - ANCHOR + 1]
        rows = np.full(-(-len(own) // _WIDTH) * _WIDTH, np.iinfo(np.int64).max)
        rows[: len(own)] = own
        rows = rows.reshape(-1, _WIDTH)
        up_to = np.minimum.accumulate(rows, 1).ravel()
        from_on = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(from_on[:count], up_to[_WIDTH - 1 : _WIDTH - 1 + count])
        at = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        n = np.diff(np.append(at, count))
        span = n + _WIDTH - 1
        first = np.cumsum(span) - span
        inside = own[np.repeat(at - first, span) + np.arange(int(span.sum()))] == np.repeat(least[at], span)
        again = np.add.reduceat(inside, first, dtype=np.int64) > 1
        found.append(np.stack([np.full(len(at), text), least[at], at, n, again], 1))
    return np.concatenate(found)


_RUN = "key bigint, name bigint, start bigint, count bigint, again bigint"
_RUN_NAMES = ["key", "name", "start", "count", "again"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in ta.slices(batch.column("text")):
            text, key, start, count, again = key_runs(piece).T
            names = batch.column("name").slice(piece.first, len(piece)).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, names[text], start, count, again)], _RUN_NAMES)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose key occurs again, in another run or their own; rows come in order of key."""
    held, earlier = np.empty((0, 5), np.int64), False

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], _RUN_NAMES)

    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
        if len(rows):
            same = rows[1:, 0] == rows[:-1, 0]
            before = np.append(earlier, same)
            marks = before | np.append(same, False) | (rows[:, 4] > 0)
            yield batch_of(rows[:-1][marks[:-1]])
            held, earlier = rows[-1:], bool(before[-1])
    yield batch_of(held[[earlier or r[4] > 0 for r in held]])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of a text; null from the third equal run of a task on.

    Two equal runs already show that all their strings repeat, so a common passage costs each
    task two runs, not one per text.
    """
    seen: dict[int, int] = {}
    for batch in batches:
        rows, content = [], []
        texts, runs = batch.column("text"), batch.column("runs").to_pylist()
        for text, name, own in zip(texts, batch.column("name").to_pylist(), runs, strict=True):
            data = text.as_py().encode()
            for run in own:
                end = run["start"] + run["count"] + LENGTH - 1
                part = data[run["start"] : end]
                times = seen[hash(part)] = seen.get(hash(part), 0) + 1
                rows.append((run["key"], name, run["start"], end))
                content.append(part if times < 3 else None)
        columns = [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], ["key", "name", "start", "end", "content"])


def repeated_starts(contents: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each byte string, where a string of ``length`` bytes starts that also starts elsewhere in them."""
    sizes = np.array([len(c) for c in contents])
    data = np.frombuffer(b"".join(c + b"-" for c in contents), np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes + 1) - 1
    data[ends] = 1
    text = np.append(data, 0)
    before, shared = common_prefixes(text, suffix_array(text, 258))
    hits = np.flatnonzero(shared >= length)
    hits = np.unique(np.append(hits, before[hits]))
    owner = np.searchsorted(ends, hits)
    inside = ends[owner] - hits >= length  # two equal ends may look alike beyond them
    hits, owner = hits[inside], owner[inside]
    return np.split(hits - (ends - sizes)[owner], np.searchsorted(owner, np.arange(1, len(contents))))


def _shard(rows: pa.Table) -> pa.Table:
    """Covered ranges of the texts. A run holds exactly the strings that start in it, each place once.

    Equal runs are sorted once: every string that starts in them repeats. So do those of runs without content.
    """
    known = rows.filter(pc.field("content").is_null()).select(["name", "start", "end"])
    rows = rows.filter(pc.field("content").is_valid())
    if not len(rows):
        return known
    name, start = rows.column("name").to_numpy(), rows.column("start").to_numpy()
    contents = rows.column("content").combine_chunks().dictionary_encode()
    run = contents.indices.to_numpy()
    different = contents.dictionary.to_pylist()
    found = repeated_starts(different)
    for i in np.flatnonzero(np.bincount(run) > 1):
        found[i] = np.arange(len(different[i]) - LENGTH + 1)
    out = []
    for i, places in enumerate(found[k] for k in run):
        if len(places):
            at = start[i] + places
            parts = np.split(at, np.flatnonzero(np.diff(at) > LENGTH) + 1)
            out += [(name[i], p[0], p[-1] + LENGTH) for p in parts]
    columns = np.array(out, np.int64).reshape(-1, 3).T
    return pa.concat_tables([known, pa.table(dict(zip(("name", "start", "end"), columns, strict=True)))])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges, copies in zip(
            batch.column("text"), batch.column("ranges").to_pylist(), batch.column("copies").to_pylist(), strict=True
        ):
            data = text.as_py().encode()
            if copies > 1 and len(data) >= LENGTH:
                ranges = [{"start": 0, "end": len(data)}]
            kept, at, spans = [], 0, 0
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                if r["start"] > at or not spans:
                    kept.append(data[at : r["start"]])
                    spans += 1
                at = max(at, r["end"])
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256 of every row of ``docs`` (doc_id, text)."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("name"))
    copies = texts.groupBy("name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")).checkpoint()
    runs = texts.select("name", "text").mapInArrow(_runs, _RUN).distinct()
    repeated = runs.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, _RUN).checkpoint()
    size = repeated.agg(F.sum(F.col("count") + LENGTH)).first()[0] or 0
    by_text = repeated.groupBy("name").agg(F.collect_list(F.struct("key", "start", "count")).alias("runs"))
    wanted = by_text.join(copies.select("name", "doc_id"), "name").alias("wanted")
    same = (F.col("wanted.name") == F.col("own.name")) & F.col("wanted.doc_id").eqNullSafe(F.col("own.doc_id"))
    contents = texts.alias("own").join(wanted, same).select("own.name", "text", "runs").mapInArrow(
        _contents, "key bigint, name bigint, start bigint, end bigint, content binary"
    )
    spread = F.when(F.col("content").isNull(), F.xxhash64("name")).otherwise(F.xxhash64("key"))
    shard = F.pmod(spread, F.lit(max(1, -(-size // SHARD_BYTES))))
    covered = contents.groupBy(shard.alias("shard")).applyInArrow(
        _shard, "name bigint, start bigint, end bigint"
    )
    ranges = covered.groupBy("name").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    known = copies.select("name", "copies").join(ranges, "name", "left")
    return texts.join(known, "name").select("doc_id", "text", "copies", "ranges").mapInArrow(
        _keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
