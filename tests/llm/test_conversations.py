"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random

import pytest

from grantscope.llm import conversations

COLUMNS = "conv_id bigint, turn int, role string, text string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """First fault of each turn, in order."""
    seen, out = set(), []
    for _, role, text in turns:
        said = (text or "").strip(conversations.SPACES)
        key = (role or " ", text or " ")
        out.append("blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(key)
    return out


def cheapest(turns):
    """Cost and edits of the cheapest repair, the first in order of letters; searches every way."""
    found, heap, done = faults(turns), [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        heapq.heappush(heap, (cost + 5, edits + "I", i, AFTER[state]))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
            if found[i] not in ("blank", "duplicate"):
                stay, initial = cost + 5 * (found[i] == "truncated"), (turns[i][1] or " ")[:1]
                heapq.heappush(heap, (stay + 1, edits + "R", i + 1, AFTER[state]))
                if initial == AFTER[state] or initial == "s" and not state:
                    heapq.heappush(heap, (stay, edits + "K", i + 1, initial))


def repaired(turns, edits):
    out, state, left = [], "", iter(turns)
    for letter in edits:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            state = (role or " ")[:1] if letter == "K" else AFTER[state]
            out.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    return hashlib.sha256("\n".join(out).encode()).hexdigest()


def summary(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " "))
    found, numbers = faults(turns), {t[0] for t in turns if t[0] is not None}
    initials = [(t[1] or " ")[:1] for t in turns]
    cost, edits = cheapest(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, repaired(turns, edits),
    )


def _turns(draw, n, numbered=True):
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "Yes.", "No!", "Why? \n", "and then", "", " \t", None]
    for k in range(n):
        text = draw.choice(texts) if draw.random() < 0.3 else f"Answer {draw.randrange(10**6)}{draw.choice(['.', '.', '.', ''])}"
        yield (k + draw.choice([0, 0, 0, k]) * (n < 50) if numbered else None, draw.choice(roles[:2]) if draw.random() < 0.5 else roles[k % 2] if draw.random() < 0.8 else draw.choice(roles), text)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_repairs_match_a_search_over_all_edits(spark, coalesce, monkeypatch):
    cuts, find_cuts = [], conversations._cuts
    monkeypatch.setattr(conversations, "_cuts", lambda rows: cuts.append(find_cuts(rows)) or cuts[-1])
    draw = random.Random(5)
    talks = {i: [t for t in _turns(draw, draw.randint(1, 9))] for i in range(150)}
    talks[500] = list(_turns(draw, 900))  # long enough to be cut between tasks
    # Two turns with one number are ordered by role; keep one text for each role and number.
    talks = {i: list({(t[0], t[1]): t for t in talk}.values()) for i, talk in talks.items()}
    rows = [(i, *t) for i, talk in talks.items() for t in talk]
    draw.shuffle(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        found = {r.conv_id: tuple(r)[1:] for r in conversations.summarise(conversations.repair(spark.createDataFrame(rows, COLUMNS))).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: summary(talk) for i, talk in talks.items()}
    assert coalesce == "true" or len(cuts[0][0]) > 3


def test_repaired_turns_keep_their_text(spark):
    # Made-up talk with three user turns in a row: deleting the first and renaming the last is cheapest.
    rows = [(None, 1, "user", "Hello."), (None, 2, "user", "Good day."), (None, 3, "user", "How are you?")]
    result = conversations.repair(spark.createDataFrame(rows * 2, COLUMNS)).orderBy("place").collect()
    assert len(result) == 6 and [r.fault for r in result] == [None, "duplicate"] * 3
    assert [tuple(t) for r in result for t in r.repaired] == [("user", "Good day."), ("assistant", "How are you?")]
    assert conversations.summarise(conversations.repair(spark.createDataFrame([], COLUMNS))).count() == 0
