"""Findings inside texts: kind, start and end in code points, and their digests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.llm import text_arrays as ta

#: kind, start, end (exclusive, in bytes), whether a fixed rule found it, score.
Span = tuple[str, int, int, bool, float]

SCHEMA = "doc_id bigint, findings array<struct<kind:string,start:bigint,end:bigint,fixed:boolean,score:double>>"
_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_()), ("score", pa.float64())]
    )
)


def in_code_points(text: bytes, spans: list[Span]) -> list[Span]:
    """The spans with byte offsets turned into code point offsets."""
    if not spans or text.isascii():
        return spans
    begins = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    before = np.concatenate([[0], begins])
    return [(kind, int(before[a]), int(before[b]), *rest) for kind, a, b, *rest in spans]


def replaced(text: bytes, spans: list[Span], mark: bytes) -> bytes:
    """The text with the spans, given in bytes, replaced; overlapping spans get one mark."""
    parts, at = [], 0
    for _, start, end, *_ in sorted(spans, key=lambda s: s[1:3]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return b"".join([*parts, text[at:]])


def scan(
    batches: Iterator[pa.RecordBatch], find: Callable[[ta.Slice], list[list[Span]]], limit: int = ta.SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Applies ``find``, which returns the spans of every text of a slice, to batches of doc_id and text."""
    for batch in batches:
        for piece in ta.slices(batch.column("text"), limit):
            found = [in_code_points(piece.text(i), x) if x else [] for i, x in enumerate(find(piece))]
            names = ("kind", "start", "end", "fixed", "score")
            rows = pa.array([[dict(zip(names, s, strict=True)) for s in x] for x in found], _TYPE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(piece.first, len(piece)), rows], ["doc_id", "findings"]
            )


def listed(findings: str) -> Column:
    """kind:start:end of every finding, comma-joined."""
    one = f"concat_ws(':', x.kind, x.start, x.end)"
    return F.expr(f"array_join(transform({findings}, x -> {one}), ',')")


def counted(kind: str) -> Column:
    """How many findings of this kind the fixed rules made."""
    return F.expr(f"cast(size(filter(findings, x -> x.fixed and x.kind = '{kind}')) as bigint)")
