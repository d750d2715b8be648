"""Operators across documents, against brute force over small made-up corpora."""

import hashlib
import random
import time
import tracemalloc
from collections import Counter

import numpy as np

import corpus_pipeline
from grantscope.llm import decontamination, mixture, repeats, similarity
from grantscope.llm.suffix_array import suffix_array


def _corpus(seed=3):
    """Made-up texts: exact and near copies, a shared passage, repeated rows and empty ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [None, "", "  ", "one", "ONE", "a b c d", "x" * 500]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(5, 400))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 20):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).capitalize())
        texts.append(passage + " " + " ".join(draw.choices(words, k=150)))
    return list(enumerate(texts))


def test_near_duplicates_match_brute_force(frame):
    rows = _corpus()
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(frame(rows)).collect()}
    assert found == {i: (len(sets[i]), find(i)) for i in sets}
    assert similarity.near_duplicates(frame([])).count() == 0


def test_repeats_match_brute_force(frame):
    rows = _corpus(5)
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(frame(rows)).collect()}
    for i, d in data.items():
        covered = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(d, covered, strict=True) if not c)
        assert found[i] == (len(d), sum(covered), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(frame([])).count() == 0


def test_one_passage_in_many_texts(frame):
    passage = "".join(random.Random(8).choices("abcdef", k=700))
    rows = [(i, f"{i:03d}" * 30 + passage + f"{i:03d}" * (i % 40)) for i in range(120)]
    found = repeats.remove_repeats(frame(rows)).collect()
    assert len(found) == 120 and all(r.n_removed >= 700 and r.n_spans == 1 and r.n_removed < 720 for r in found)


def test_long_runs_of_one_byte_are_sorted_at_once():
    begun = time.monotonic()
    for text in (b"a" * 1_000_000, b"ab" * 500_000, (b"=" * 70 + b"\n") * 14_000):
        (starts,) = repeats.repeated_starts([text])
        assert len(text) - 7_000 < len(starts) <= len(text) - 199
    assert time.monotonic() - begun < 60


def test_suffix_array_sorts():
    draw = np.random.default_rng(1)
    for n, symbols in ((1, 3), (200, 3), (300, 20), (64, 2)):
        text = np.append(np.tile(draw.integers(1, symbols, n), 3), 0)
        assert suffix_array(text, symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    for _ in range(300):  # runs of one symbol, of all lengths
        n = draw.integers(1, 40)
        text = np.append(np.repeat(draw.integers(1, 4, n), draw.integers(1, 6, n)), 0)
        assert suffix_array(text, 4).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_reordered_benchmark_passages_are_found(frame):
    item = [f"q{i}" for i in range(40)]
    rows = [(1, "intro " + " ".join(item).upper()), (2, " ".join([*item[20:], "x", *item[:20]])), (3, " ".join(item[:10]) + " other words"), (4, None), (5, "")]
    benchmark = frame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in decontamination.benchmark_matches(frame(rows), benchmark).collect()}
    assert found == {1: (7, 1.0, 1), 2: (7, 1.0, 2)}
    assert decontamination.benchmark_matches(frame(rows), benchmark.limit(0)).count() == 0


def _tiled(item, text):
    """Greedy string tiling by trying every pair of places: words covered, tiles, longest tile."""
    used, found = (set(), set()), []
    while True:
        best = (4, 0, 0)
        for j in range(len(text)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used[0] and j + n not in used[1]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best
        if n < 5:
            return sum(found), len(found), max(found, default=0)
        found.append(n)
        used[0].update(range(-i, n - i))
        used[1].update(range(-j, n - j))


def test_tiles_match_plain_tiling(frame):
    # Made-up texts of few words, so that passages repeat, overlap and tie.
    draw = random.Random(12)
    items = [draw.choices("abc", k=draw.randint(5, 25)) for _ in range(12)] + [["a"] * 20, list("abcde")]
    texts = [draw.choices("abc", k=draw.randint(0, 40)) for _ in range(40)] + [["a"] * 60, []]
    texts += [item[9:] + ["x"] + item[:9] for item in items]
    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            covered, n, longest = _tiled(item, text)
            if covered and covered >= 0.6 * len(item):
                expected[i, k] = (round(covered / len(item), 9), n, longest)
    benchmark = frame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = decontamination.benchmark_matches(frame([(i, " ".join(t)) for i, t in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id): (round(r.coverage, 9), r.n_tiles, r.longest_tile) for r in found} == expected


def test_tiling_a_repetitive_text_needs_little_memory():
    # Made-up text: one word, a million times; listing every pair of equal seeds would take gigabytes.
    words = np.full(1_000_000, 7, np.uint64)
    items = decontamination.prepare(decontamination.pa.array([1]), decontamination.pa.array(["word " * 200]))
    items.codes[:], counts = 7, np.array([len(words)])
    items.seeds[:] = decontamination.ta.run_hashes(items.codes, items.counts, decontamination.SEED)[0]
    items.marks[items.seeds >> np.uint64(42)] = True
    tracemalloc.start()
    found = list(decontamination._matches(items, words, counts, 0.6))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [tuple(map(int, f)) for f in found] == [(0, 0, 200, 1, 200)] and peak < 300e6


def test_mix_meets_its_targets(frame):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 60), draw.choice(["a", "b", "c", None])) for i in range(900)] + [(900, None, "a"), (901, "", None)]
    docs = frame(rows, "doc_id bigint, text string, source string")
    mixed = mixture.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mixture.mix_sources(docs).collect()), key=str)
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert abs(sum(targets.values()) - 1.5 * total) < 1
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1 and all(r.taken <= 2 * r.size for r in own)


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) < set(result.columns)
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.3 * docs.count() < len(ids) < docs.count()


def _keys_by_set(sets):
    tokens = np.concatenate([np.sort(s) for s in sets]).astype(np.uint64)
    owner, key = similarity.block_keys(tokens, np.array([len(s) for s in sets]), np.zeros(similarity.CELLS, bool))
    return [set(key[owner == i].tolist()) for i in range(len(sets))]


def test_similar_sets_share_a_key_and_unrelated_ones_seldom_do():
    draw = np.random.default_rng(1)
    for n in [4, 5, 9, 20, 51, 52, 64, 65, 80, 103, 128, 129, 300, 1000]:
        for _ in range(20):
            tokens = draw.permutation(np.unique(draw.integers(0, 1 << 48, 2 * n)))
            union, shared = n, -(-n * similarity.SIMILAR // 100)
            cut = draw.integers(shared, union + 1)
            one, other = tokens[:cut], np.concatenate([tokens[:shared], tokens[cut:union]])
            keys = _keys_by_set([one, other])
            assert len(other) < 2 or keys[0] & keys[1], (n, cut)
    # A tenth of the tokens in common, as with a few stock phrases, must not bring texts together.
    common = draw.integers(0, 1 << 48, 10)
    related = 0
    for _ in range(100):
        keys = _keys_by_set([np.unique(np.concatenate([common, draw.integers(0, 1 << 48, 90)])) for _ in range(2)])
        related += bool(keys[0] & keys[1])
    assert related < 20
