"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

A text is first cut by the vocabulary's split pattern. Within a piece, the two neighbours
whose joined bytes have the least rank merge first, the leftmost of equals, until no joined
neighbours are in the vocabulary. Positions wait in one bucket per rank, and a bitmap of
two levels finds the least rank in use with find-first-set. An entry whose neighbours
have merged meanwhile is stale and skipped. Pieces don't touch each other, so all new pieces
of a batch share one queue and each bucket merges at once; a piece of millions of bytes takes
time in proportion to its length. Workers remember the ids of short pieces, which recur.

Null and empty texts have no ids; texts are read whole. A vocabulary file has one token a
line, base64 and rank, and must hold all single bytes. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from grantscope.llm import text_arrays as ta

#: Contractions, letters, digits, other characters (each with a space before), and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers, and the longest of them.
REMEMBERED = 1 << 18
SHORT = 32
#: Pieces that are looked up at once.
PORTION = 1 << 20


class RankQueue:
    """Positions by the rank they wait for. Each bit of a group is one rank, each bit of ``used`` a group."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups: dict[int, int] = {}
        self.used = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        ends = [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else []
        begin = 0
        for end in ends:
            rank, part = int(ranks[begin]), positions[begin:end]
            begin = end
            if rank in self.buckets:
                self.buckets[rank].append(part)
                continue
            self.buckets[rank] = [part]
            self.groups[rank >> 8] = self.groups.get(rank >> 8, 0) | 1 << (rank & 255)
            self.used |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The least rank and its positions in order, repeats included."""
        group = (self.used & -self.used).bit_length() - 1
        bits = self.groups[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.groups[group] = bits & (bits - 1)
        if not self.groups[group]:
            self.used &= self.used - 1
        parts = self.buckets.pop(rank)
        return rank, np.sort(parts[0] if len(parts) == 1 else np.concatenate(parts))


class Merges:
    """What the neighbours of a vocabulary merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        found = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        ]
        pairs = np.array(sorted(found) or [(-1, -1)], np.int64)
        self.keys, self.ranks = pairs[:, 0].copy(), pairs[:, 1].copy()
        # Tokens that can merge on at a lower rank than their own; then the queue has to go back.
        left, right = self.keys >> 32, self.keys & 0xFFFFFFFF
        self.goes_back = {*left[self.ranks < left].tolist(), *right[self.ranks < right].tolist()}

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids joined, or -1; an id of -1 stands for the end of a piece."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def _until_lower(self, rank: int, at: np.ndarray, left: np.ndarray, right: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Marks the places of each piece up to the first whose merge makes a pair of lower rank, which goes first."""
        own = np.full(len(at), rank)
        lower = np.zeros(len(at), bool)
        for found in (self.find(left, own), self.find(own, right), self.find(own, own)):
            lower |= (found >= 0) & (found < rank)
        if not lower.any():
            return ~lower
        earlier = np.cumsum(lower) - lower
        piece = np.searchsorted(marks, at)
        return earlier == earlier[np.searchsorted(piece, piece)]

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        # Every piece has an end mark behind it, and there is one before the first.
        sizes = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        marks = np.concatenate([[0], np.cumsum(sizes + 1)])
        ids = self.single[data]
        ids[marks] = -1
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        wanted = np.append(self.find(ids[:-1], ids[1:]), -1)
        queue = RankQueue()
        some = np.flatnonzero(wanted >= 0)
        queue.push(wanted[some], some)
        while queue.used:
            rank, at = queue.pop()
            at = at[wanted[at] == rank]  # the others have merged meanwhile
            if len(at) > 1:
                at = at[np.append(True, at[1:] != at[:-1])]
                if rank in self.goes_back:
                    ready = self._until_lower(rank, at, ids[before[at]], ids[after[after[at]]], marks)
                    queue.push(np.full(len(at) - ready.sum(), rank), at[~ready])
                    at = at[ready]
                if (chained := after[at[:-1]] == at[1:]).any():  # of overlapping pairs, every other one
                    places = np.arange(len(at))
                    starts = np.maximum.accumulate(np.where(np.append(False, chained), 0, places))
                    at = at[(places - starts) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            after[at], before[end] = end, at
            ids[at], ids[gone], wanted[gone] = rank, -1, -1
            changed = np.concatenate([at, before[at]])
            now = self.find(ids[changed], ids[after[changed]])
            wanted[changed] = now
            queue.push(now[now >= 0], changed[now >= 0])
        left = np.flatnonzero(ids >= 0)
        ends = (4 * np.searchsorted(left, marks)).tolist()
        flat = ids[left].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class Memory:
    """Ids by piece. Forgets all when full, and long pieces after use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}
        self.long: list[str] = []

    def learn(self, pieces: list[str]) -> None:
        """Works out the pieces not known yet, all together."""
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set(pieces)
        if new:
            listed = list(new)
            self.known.update(zip(listed, self.merges.ids([p.encode() for p in listed]), strict=True))
            self.long += [p for p in listed if len(p) > SHORT]

    def ids(self, pieces: list[str], new: bool = True) -> bytes:
        """The ids of all pieces, one after another, as 32-bit integers; ``new`` if some may not be known yet."""
        if new:
            self.learn(pieces)
        return b"".join(map(self.known.__getitem__, pieces))

    def forget_long(self) -> None:
        for piece in self.long:
            self.known.pop(piece, None)
        self.long = []


#: What this worker process remembers of each vocabulary; later tasks go on with it.
_memories: dict[bytes, Memory] = {}


class Vocabulary:
    """Tokens by rank, read from a file that the Spark driver sees; tasks get a copy."""

    def __init__(self, path: str, split: str = SPLIT):
        self.lines = Path(path).read_bytes()
        self.split = split

    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}

    def memory(self) -> Memory:
        if self.lines not in _memories:
            _memories.clear()
            _memories[self.lines] = Memory(self.ranks())
        return _memories[self.lines]


def encoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids for batches of doc_id and text."""
    known, split = vocabulary.memory(), regex.compile(vocabulary.split)
    for batch in batches:
        for piece in ta.slices(batch.column("text")):
            texts = [piece.text(i).decode() for i in range(len(piece))]
            split_up = [split.findall(t) if len(t) <= PORTION else [] for t in texts]
            known.learn([*chain.from_iterable(split_up)])
            all_short = all(len(t) <= PORTION for t in texts)
            ids, ends = bytearray(), [0]
            for text, parts in zip(texts, split_up, strict=True):
                ids += known.ids(parts, new=not all_short)
                rest = (m[0] for m in split.finditer(text)) if len(text) > PORTION else iter(())
                while portion := [*islice(rest, PORTION)]:
                    ids += known.ids(portion)
                ends.append(len(ids) // 4)
            known.forget_long()
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, len(piece)), lists], ["doc_id", "ids"])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ids of every row of ``docs`` (doc_id, text)."""
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return texts.mapInArrow(lambda batches: encoded_batches(batches, vocabulary), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ids and text (the bytes that the ids stand for) of every row; null ids count as none."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in vocabulary.ranks().items()}
        for batch in batches:
            lists = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in batch.column("ids"))
            texts = pa.array([b"".join(map(tokens.__getitem__, ids)) for ids in lists], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, text binary")
