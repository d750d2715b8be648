"""Vector codes against plain Python over made-up vectors, odd ones among them."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from grantscope.llm import queries, vector_codes

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def _rows(n=400, width=24, seed=1):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(width)] for _ in range(30)]
    # Multiples of 1/4096, so that single precision holds them as they are; many parts are equal.
    rows = [(3 * i + 2, [round((c + draw.choice([0, 0.05])) * 4096) / 4096 for c in draw.choice(centres)], i % 5 or None) for i in range(n)]
    odd = [None, [], [1.0], [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] + [0.0] * (width - 1)]
    return rows + [(k, v, 1) for k, v in enumerate(odd, 10_000)] + [(1, None, 2), rows[7], (20_000, [0.0] * width, None)]


def _expected(rows, parts=8):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and len(v) > 1 and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    first = sorted(kept, key=lambda r: r[0])[:16]
    books = [[v[p * size : p * size + size] for _, v, _ in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            own = [v[p * size : p * size + size] for _, v, _ in kept]
            groups = {}
            for x in own:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else entry for k, entry in enumerate(book)]
    out, by_label = [], {}
    for i, v, label in kept:
        found = [nearest(v[p * size : p * size + size], books[p]) for p in range(parts)]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label))
        by_label[label] = by_label.get(label, 0) + out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("n,cell,memory", [(400, 512, 1 << 16), (400, 64, 20), (5, 512, 1 << 16)])
def test_codes_match_plain_python(spark, tmp_path, monkeypatch, n, cell, memory):
    monkeypatch.setattr(vector_codes, "CELL", cell)
    monkeypatch.setattr(vector_codes, "REMEMBERED", memory)
    rows = _rows(n) if n > 7 else _rows(8)[:n]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, queries.vector_code_errors(spark, str(tmp_path)).collect())) == _expected(rows)


def test_codes_stand_for_vectors_near_by(spark):
    vectors = spark.createDataFrame(_rows(), COLUMNS).withColumns({c: F.lit("x") for c in ("code", "error", "part", "width")})
    codebooks = vector_codes.learn_codebooks(vectors)
    codes = vector_codes.encode(vectors, codebooks)
    assert set(codes.columns) == set(vectors.columns) - {"embedding"} | {"code", "error"}
    near = vector_codes.decode(codes, codebooks).select("vec_id", "error", F.col("embedding").alias("near")).join(vectors.drop("error"), "vec_id")
    distance = F.aggregate(F.zip_with("near", "embedding", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    assert near.filter(F.abs(distance * 4096 * 4096 - F.col("error")) > 0.5).count() == 0


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1)], COLUMNS)
    assert vector_codes.encode(empty, vector_codes.learn_codebooks(empty)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.learn_codebooks(spark.createDataFrame([(1, [1.0] * 12, 1)], COLUMNS))
