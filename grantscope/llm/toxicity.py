"""Toxicity scores from a factorization machine over hashed terms.

The model adds to the weight of each term a learned interaction of every pair of terms, so
that an insult next to a group mention can weigh more than the two alone. Terms are runs of
letters, A-Z lower-cased, and the beginnings of longer runs, which inflected forms share;
all are hashed, and a document counts each of its terms once.

The model is fitted in one Spark task on a bounded sample of labelled documents: at most
``max_rows`` of them, and as many of these as have ``SAMPLE_TERMS`` terms in all. Only the
finished model reaches the driver. Scoring runs inside Spark tasks over every whole text.
Null and empty texts get the score of a document without known terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm import text_arrays as ta

TERM_BITS = 20
MAX_ROWS = 8_000
#: Bytes of a longer term that also count as a term.
BEGINNINGS = (5, 7)
#: Terms of all documents that a model is fitted on; 8,000 of 3 kB have about 4.5 million.
SAMPLE_TERMS = 16_000_000
#: Standard deviations from chance beyond which a term, or a pair of terms, tells toxic documents.
CHANCE = 4.5
#: Pairs are searched among the terms that so many toxic documents have.
PAIR_DOCS = 16
#: Terms whose pairs are counted at once.
PAIR_BLOCK = 512
#: A document with this score or more counts as toxic.
THRESHOLD = 0.3


@dataclass
class Model:
    """bias, and the hash, weight and factor vector of each kept term; hashes ascend."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def slots(self) -> np.ndarray:
        """The place of each hashed term among the kept ones, or -1."""
        slot = np.full(1 << TERM_BITS, -1, np.int32)
        slot[self.terms] = np.arange(len(self.terms))
        return slot

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """The log-odds of n documents, given their (row, place of a kept term) pairs."""
        out = np.full(n, self.bias) + np.bincount(rows, self.weights[terms], n)
        for f in self.factors.T:
            v = f[terms]
            out += 0.5 * (np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n))
        return out


def _terms(piece: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed term) of every term of the slice, repeats included."""
    found = ta.words(piece, ta.LETTER)
    texts, codes = [found.text], [ta.hash_ranges(piece, found.start, found.end, lower=True)]
    for size in BEGINNINGS:
        longer = found.end - found.start > size
        start = found.start[longer]
        texts.append(texts[0][longer])
        codes.append(~ta.hash_ranges(piece, start, start + size, lower=True))
    return np.concatenate(texts), (np.concatenate(codes) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in ta.slices(batch.column("text")):
            text, term = _terms(piece)
            pairs = np.unique(text << TERM_BITS | term)
            ends = np.searchsorted(pairs >> TERM_BITS, np.arange(len(piece) + 1))
            terms = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array((pairs & ((1 << TERM_BITS) - 1)).astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(piece.first, len(piece)) for c in ("order", "label")), terms], ["order", "label", "terms"]
            )


def _telling(seen: np.ndarray, toxic: np.ndarray, n: int, positives: float) -> np.ndarray:
    """Marks terms with more or fewer toxic documents than chance explains."""
    rate = (positives + 0.5) / (n + 1)
    spread = np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9) * np.maximum(1 - seen / n, 1 / n))
    return (seen >= 3) & (np.abs(toxic - seen * rate) > CHANCE * np.maximum(spread, 0.5))


def _telling_in_pairs(label: np.ndarray, rows: np.ndarray, terms: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Marks terms that tell together with another: neither their own rates nor both explain the pair's.

    ``terms`` ascends and numbers the terms from 0; ``rates`` has the toxic share of each.
    """
    place = np.argsort(np.argsort(-label, kind="stable"), kind="stable").astype(np.int32)
    n, toxic, odds = len(label), int(label.sum()), rates / (1 - rates)
    ends = np.searchsorted(terms, np.arange(0, len(rates) + PAIR_BLOCK, PAIR_BLOCK))
    limit = CHANCE**2 + 2 * np.log(max(1, len(rates) ** 2 / 2))
    out = np.zeros(len(rates), bool)

    def dense(k: int) -> np.ndarray:
        cells = np.zeros((n, min(PAIR_BLOCK, len(rates) - k * PAIR_BLOCK)), np.float32)
        at = slice(ends[k], ends[k + 1])
        cells[place[rows[at]], terms[at] - k * PAIR_BLOCK] = 1
        return cells

    for i in range(len(ends) - 1):
        one = dense(i)
        for j in range(i, len(ends) - 1):
            other = dense(j) if j > i else one
            hits = one[:toxic].T @ other[:toxic]
            seen = hits + one[toxic:].T @ other[toxic:]
            a, b = (slice(k * PAIR_BLOCK, (k + 1) * PAIR_BLOCK) for k in (i, j))
            both = odds[a, None] * odds[b] * (n - toxic) / toxic
            alone = np.stack([np.broadcast_to(x, both.shape) for x in (rates[a, None], rates[b], both / (1 + both))])
            for rate, sign in ((alone.max(0), 1), (alone.min(0), -1)):
                off = np.maximum(sign * (hits - seen * rate), 0)
                # Bernstein's bound: far deviations of few documents are likelier than a normal spread says.
                found = off**2 > limit * (seen * rate * (1 - rate) + off / 3)
                out[a] |= found.any(1)
                out[b] |= found.any(0)
    return out


def _kept_terms(label: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Hashes of the terms that tell, alone or in pairs."""
    n, positives = len(label), float(label.sum())
    seen = np.bincount(terms, minlength=1 << TERM_BITS)
    toxic = np.bincount(terms[label[rows] > 0], minlength=1 << TERM_BITS)
    alone = _telling(seen, toxic, n, positives)
    common = np.flatnonzero((toxic >= PAIR_DOCS) & (seen < n))
    slot = np.full(1 << TERM_BITS, -1, np.int32)
    slot[common] = np.arange(len(common))
    # One more term stands for any that tells toxic documents, as each may be rare by itself.
    marked = np.unique(rows[(alone & (toxic * n > seen * positives))[terms]])
    inside = slot[terms] >= 0
    rows, terms = np.append(rows[inside], marked), np.append(slot[terms[inside]], np.full(len(marked), len(common), np.int32))
    order = np.argsort(terms, kind="stable")
    share = positives / n
    rates = (np.append(toxic[common], label[marked].sum()) + share) / (np.append(seen[common], len(marked)) + 1)
    alone[common[_telling_in_pairs(label, rows[order], terms[order], rates)[:-1]]] = True
    return np.flatnonzero(alone)


def fit_arrays(label: np.ndarray, rows: np.ndarray, terms: np.ndarray, factors: int = 4, steps: int = 400) -> Model:
    """Fit on documents 0 .. len(label) - 1, given their distinct (row, hashed term) pairs.

    Terms that tell toxic documents no better than chance, neither alone nor in a pair, are
    left out first; the rest is fitted by full-batch gradient steps with a fixed seed.
    """
    n, positives = len(label), float(label.sum())
    rate = (positives + 0.5) / (n + 1) if n else 0.01
    kept = _kept_terms(label, rows, terms) if 0 < positives < n else np.empty(0, np.int64)
    m = len(kept)
    model = Model(float(np.log(rate / (1 - rate))), kept, np.zeros(m), np.random.default_rng(7).normal(0, 0.05, (m, factors)))
    if not m:
        return model
    places = model.slots()[terms]
    rows, terms = rows[places >= 0], places[places >= 0]
    state = [np.full(1, 1e-8), np.full_like(model.weights, 1e-8), np.full_like(model.factors, 1e-8)]
    for _ in range(steps):
        error = 1 / (1 + np.exp(-model.margins(rows, terms, n))) - label
        g_bias = error.sum() / n
        g_weights = np.bincount(terms, error[rows], m) / n + 1e-5 * model.weights
        g_factors = np.empty_like(model.factors)
        for j, f in enumerate(model.factors.T):
            v = f[terms]
            total = np.bincount(rows, v, n)
            g_factors[:, j] = np.bincount(terms, error[rows] * (total[rows] - v), m) / n + 1e-4 * f
        for s, g in zip(state, (g_bias, g_weights, g_factors), strict=True):
            s += g * g
        model.bias -= 0.2 * g_bias / float(np.sqrt(state[0][0]))
        model.weights -= 0.2 * g_weights / np.sqrt(state[1])
        model.factors -= 0.05 * g_factors / np.sqrt(state[2])
    return model


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model of the documents in all batches, up to ``SAMPLE_TERMS`` terms."""
    labels, sizes, terms, room = [np.empty(0)], [np.empty(0, np.int64)], [np.empty(0, np.int32)], SAMPLE_TERMS
    for batch in batches:
        lists = batch.column("terms")
        size = np.diff(lists.offsets.to_numpy())
        fits = int(np.searchsorted(np.cumsum(size), room, "right"))
        room = room - int(size[:fits].sum()) if fits == len(size) else 0
        labels.append(batch.column("label").to_numpy()[:fits])
        sizes.append(size[:fits])
        terms.append(lists.flatten().to_numpy()[: size[:fits].sum()])
    label, size = np.concatenate(labels), np.concatenate(sizes)
    model = fit_arrays(label, np.repeat(np.arange(len(label), dtype=np.int32), size), np.concatenate(terms))
    row = {"bias": model.bias, "terms": model.terms, "weights": model.weights, "factors": model.factors.ravel()}
    yield pa.RecordBatch.from_pylist([row], _MODEL_TYPE)


_MODEL_TYPE = pa.schema(
    [("bias", pa.float64()), ("terms", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64())), ("factors", pa.list_(pa.float64()))]
)
_MODEL = "bias double, terms array<bigint>, weights array<double>, factors array<double>"


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit on ``docs`` (doc_id, text) marked by ``labels`` (doc_id, toxic 0/1).

    At most ``max_rows`` labelled documents take part, chosen by a hash of their id. Rows
    with a null id or label are left out.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("double").alias("label"), order.alias("order"))
        .dropna()
        .orderBy("order", "doc_id")
        .limit(max_rows)
    )
    marked = docs.select("doc_id", "text").join(chosen, "doc_id").select("order", "label", "text")
    listed = marked.mapInArrow(_term_lists, "order bigint, label double, terms array<int>")
    model = listed.repartition(1).sortWithinPartitions("order", "terms").mapInArrow(_fit_sample, _MODEL).first()
    if not model or not model.terms:
        return Model(model.bias if model else float(np.log(0.01)), np.empty(0, np.int64), np.empty(0), np.empty((0, 1)))
    terms, weights, factors = (np.array(model[k]) for k in ("terms", "weights", "factors"))
    return Model(model.bias, terms, weights, factors.reshape(len(terms), -1))


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores texts; each task makes its own."""
    slots, n = model.slots(), max(1, len(model.terms))

    def scores(texts: pa.Array) -> np.ndarray:
        parts = [np.empty(0)]
        for piece in ta.slices(texts):
            text, term = _terms(piece)
            slot = slots[term]
            pairs = np.unique(text[slot >= 0] * n + slot[slot >= 0])
            margins = model.margins(pairs // n, pairs % n, len(piece))
            parts.append(1 / (1 + np.exp(-np.clip(margins, -30, 30))))
        return np.concatenate(parts)

    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, repeated rows included."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scored, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text")) < threshold))

    return docs.mapInArrow(kept, docs.schema)
