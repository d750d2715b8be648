"""Personal data in texts: fixed rules, and identifiers learned from the words around them.

Fixed rules find e-mail and network addresses, card and phone numbers. These are the seeds.
The words before and after a seed are patterns; every other word that looks like an
identifier (an ``@`` or four digits) is an instance that may share them; neighbouring groups
of digits are one instance. Spark scores the
graph of patterns and instances in turns: a pattern is as reliable as the instances it
surrounds, an instance as likely as its reliable patterns make it. Instances that end up
above ``CONFIDENT`` are added wherever they occur.

Null and empty texts have no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm import spans
from grantscope.llm import text_arrays as ta
from grantscope.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENT = 0.8
#: A pattern counts once so many different instances have it.
SUPPORT = 3

_MAIL_RUN = re.compile(rb"[A-Za-z0-9._%+@-]+")
_MAIL_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(rb"[0-9][0-9.]*")
#: Matches begin with a run of digits and never give digits back, so a long run is read once.
_IP = re.compile(rb"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(rb"[^0-9]+")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A group of digits as in written numbers, perhaps with the end of a sentence.
_GROUP = re.compile(rb"\(?[0-9][0-9()./-]*+[.,;:!?]*+")


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. What precedes an @ in a run is its local part, so no start is tried twice."""
    for run in _MAIL_RUN.finditer(text) if b"@" in text else ():
        at, end = run.span()
        while (mark := text.find(b"@", at, end)) >= 0:
            domain = _MAIL_DOMAIN.match(text, mark + 1) if mark > at else None
            if domain:
                yield at, domain.end()
            at = domain.end() if domain else mark + 1


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def fixed_findings(text: bytes, has_digits: bool = True) -> list[spans.Span]:
    """What the fixed rules find, by kind as listed, then start."""
    found = [("email", *s, True, 1.0) for s in _emails(text)]
    if not has_digits:
        return found
    for run in _DOTTED.finditer(text):
        if run[0].count(b".") >= 3:
            for m in _IP.finditer(text, *run.span()):
                if all(len(x.lstrip(b"0")) <= 3 and int(x) <= 255 for x in m[0].split(b".")):
                    found.append(("ip", *m.span(), True, 1.0))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub(b"", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span(), True, 1.0))
    for m in _PHONE.finditer(text) if b"+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub(b"", m[0])) <= 15:
            found.append(("phone", *m.span(), True, 1.0))
    return found


def _clues(text: bytes, fixed: list[spans.Span]) -> list[dict]:
    """Seeds and possible identifiers with the words around them; offsets in code points."""
    found = [(s, e, True) for _, s, e, *_ in fixed]
    covered = sorted((s, e) for _, s, e, *_ in fixed)
    k = 0
    words: list[tuple[int, int]] = []
    goes_on = -1
    for m in _WORD.finditer(text):
        start, end = m.span()
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if k < len(covered) and covered[k][0] < end:
            continue
        group = text[start] in b"(0123456789" and _GROUP.fullmatch(text, start, end)
        if group and goes_on == start and text[start - 1] == 0x20:
            start = words.pop()[0]
        words.append((start, end))
        goes_on = end + 1 if group and text[end - 1] in b")0123456789" else -1
    found += [(s, e, False) for s, e in words if text.find(b"@", s, e) >= 0 or len(_NOT_DIGIT.sub(b"", text[s:e])) >= 4]
    out = []
    for (start, end, seed), (_, a, b, *_) in zip(
        found, spans.in_code_points(text, [("", s, e, seed, 0.0) for s, e, seed in found]), strict=True
    ):
        before = _WORD.findall(text[max(0, start - 80) : start])[-2:]
        after = _WORD.findall(text[end : end + 40])[:1]
        patterns = [b"< " + b" ".join(before[-n:]).lower() for n in range(1, len(before) + 1)] + [b"> " + w.lower() for w in after]
        value = text[start:end].strip(b".,;:!?\"'()")
        out.append(
            {"value": value.decode(errors="replace"), "start": a, "end": b, "seed": seed,
             "patterns": [p.decode(errors="replace") for p in patterns]}
        )
    return out


_CLUE = "struct<value:string,start:bigint,end:bigint,seed:boolean,patterns:array<string>>"
_CLUE_TYPE = pa.list_(
    pa.struct(
        [("value", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))]
    )
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_digit = np.zeros(256, bool)
    is_digit[list(b"0123456789")] = True
    for batch in batches:
        for piece in ta.slices(batch.column("text")):
            digits = np.concatenate([[0], np.cumsum(is_digit[piece.data])])[piece.offsets]
            texts = [piece.text(i) for i in range(len(piece))]
            fixed = [fixed_findings(t, n > 0) for t, n in zip(texts, np.diff(digits), strict=True)]
            clues = [_clues(t, f) if f or n >= 4 or b"@" in t else [] for t, f, n in zip(texts, fixed, np.diff(digits), strict=True)]
            one = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, len(piece)), pa.array(texts, pa.binary())], ["doc_id", "text"])
            found = next(spans.scan(iter([one.set_column(1, "text", one.column(1).cast(pa.string()))]), lambda _: fixed))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(clues, _CLUE_TYPE)], ["doc_id", "findings", "clues"])


def learned_values(clues: DataFrame) -> DataFrame:
    """value and score of the instances that the patterns around known ones make likely.

    ``clues`` has value, seed and patterns. Each round aggregates by pattern, then by value.
    """
    edges = clues.select("value", "seed", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(
        F.max("seed").alias("seed")
    ).checkpoint()
    known = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
    scores = edges.select("value").limit(0).withColumn("score", F.lit(0.0))
    for _ in range(ROUNDS):
        patterns = (
            edges.join(scores, "value", "left").groupBy("pattern")
            .agg((F.sum(known) / (F.count("*") + 1)).alias("reliable"), F.count("*").alias("n"))
            .filter((F.col("n") >= SUPPORT) & (F.col("reliable") > 0.5))
        )
        doubt = F.exp(F.sum(F.log(1.0001 - F.col("reliable"))))
        scores = edges.filter("not seed").join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("score")).checkpoint()
    return scores.filter(F.col("score") >= CONFIDENT)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and findings (kind, start, end, fixed, score) of every row, by kind, then start.

    Kinds are those of the fixed rules, then ``learned`` for what the patterns add.
    """
    checkpoint_root(docs.sparkSession)
    schema = f"{spans.SCHEMA}, clues array<{_CLUE}>"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scan, schema)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    clues = rows.select("row", F.explode("clues").alias("clue")).select("row", "clue.*")
    finding = F.struct(F.lit("learned").alias("kind"), "start", "end", F.lit(False).alias("fixed"), "score")
    added = (
        clues.filter("not seed").join(learned_values(clues), "value")
        .groupBy("row").agg(F.array_sort(F.collect_list(finding)).alias("added"))
    )
    empty = F.expr("filter(findings, x -> false)")
    return rows.join(added, "row", "left").select("doc_id", F.concat("findings", F.coalesce("added", empty)).alias("findings"))
