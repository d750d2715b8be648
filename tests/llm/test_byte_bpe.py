"""Token ids against the tiktoken library, and the way back to the text."""

import os
import random

import pytest
import tiktoken

from grantscope.llm import byte_bpe

# Made-up texts: contractions, several scripts, white space of all kinds, and long pieces without a break.
TEXTS = [
    None, "", " ", "\n\n  x", "Don't  stop, it's 12345 o'clock…\r\n\tÉté  ", "<|endoftext|> is plain text", "日本語のテキスト 한국어 🙂🙂👍🏽 a b c",
    "a" * 5000, "ab" * 3000 + "ba" * 3000, "=" * 999 + " " * 999 + "-", "é" * 300, "\x00\x1c\x85﻿", "x " * 4000,
]


def numbers(ids):
    return list(memoryview(ids).cast("i"))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks(), special_tokens={})


def test_ids_equal_those_of_tiktoken(frame, vocabulary, reference):
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choices("aeinrst  \n.,'0é中🙂", k=draw.randint(1, 400))) for _ in range(300)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    found = byte_bpe.decode(byte_bpe.encode(frame(rows), vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text) and bytes(row.text) == text.encode()
    assert byte_bpe.encode(frame([]), vocabulary).count() == 0


def test_pieces_merge_in_order_of_rank():
    # Made-up ranks where a merge makes a pair of lower rank than its own: the queue must go back to it.
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 400, b"ab": 300, b"abc": 280, b"aa": 290, b"abcabc": 270}
    expected = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    draw, merges = random.Random(9), byte_bpe.Merges(ranks)
    assert merges.goes_back
    pieces = ["".join(draw.choices("abc", k=draw.randint(1, 40))) for _ in range(3000)]
    assert [*map(numbers, merges.ids([p.encode() for p in pieces]))] == [expected.encode_ordinary(p) for p in pieces]


def test_memory_forgets_when_full(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    known = byte_bpe.Memory(vocabulary.ranks())
    for words in (["zyxw", "qqqzz"], ["zyxw", "xkcdq", "x" * 50], ["zyxw"]):
        assert numbers(known.ids(words)) == [i for word in words for i in reference.encode_ordinary(word)]
        known.forget_long()
        assert len(known.known) <= 3 and "x" * 50 not in known.known


def test_long_texts_are_split_in_portions(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PORTION", 7)
    batch = byte_bpe.pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in enumerate(TEXTS)])
    found = [ids for out in byte_bpe.encoded_batches(iter([batch]), vocabulary) for ids in out.column("ids").to_pylist()]
    assert found == [reference.encode_ordinary(t or "") for t in TEXTS]
