"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Blank and repeated turns must go, and cut-off ones cost extra to keep. A turn
can be kept, given another role or deleted, and empty turns can be inserted; ``COSTS`` has the
price of each. Of equally cheap repairs the one whose edit letters sort first is taken.

The search is Viterbi's, from the end of a conversation to its start: a vector holds the cost
that is left for each state a repair can be in. Turns are spread over tasks by their order, so
a long conversation is cut into pieces. Each piece starts from a guessed vector. What matters
are the differences within a vector, and after a few turns these don't depend on the guess any
more. A piece runs again while the vector of the piece behind it differs from its guess by
more than a constant. With the costs known, a second pass picks the edits from the start on.

Turns with a null conv_id form a conversation. Null roles and texts count as blank. Turns are
ordered by turn, nulls first, then role and text. Repeated rows count as repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.session import checkpoint_root

#: Delete, insert, keep, and another role; their letters in this order.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Added for a cut-off turn that stays.
CUT_OFF = 5
SPACES = " \t\n\x0b\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a user or assistant turn, whichever is next.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: The states that a turn with this initial can be kept in, and what follows.
_KEEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}

Costs = tuple[int, int, int, int]
_END: Costs = (0, 2 * COSTS["I"], COSTS["I"], 0)
_GUESS: Costs = (0, 0, 0, 0)


@cache
def _step(initial: str, fault: str | None, after: Costs) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """The costs before a turn, less their minimum, and for each state the edits up to this turn and the next state."""
    stays = fault not in ("blank", "duplicate")
    extra = CUT_OFF if fault == "truncated" else 0
    ways: list[dict[str, tuple[int, int]]] = []
    for state in range(4):
        here = {"D": (COSTS["D"] + after[state], state)}
        if stays:
            kept = _KEEPS.get(initial, {}).get(state)
            if kept is not None:
                here["K"] = (COSTS["K"] + extra + after[kept], kept)
            here["R"] = (COSTS["R"] + extra + after[_NEXT[state]], _NEXT[state])
        ways.append(here)
    costs = [min(cost for cost, _ in here.values()) for here in ways]
    for _ in range(3):
        costs = [min(cost, COSTS["I"] + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            here = ways[state] | {"I": (COSTS["I"] + costs[_NEXT[state]], _NEXT[state])}
            letter = min(k for k, (cost, _) in here.items() if cost == costs[state])
            letters, state = letters + letter, here[letter][1]
        edits.append((letters, state))
    return tuple(c - min(costs) for c in costs), tuple(edits)


def _pieces(batches: Iterator[pa.RecordBatch], guesses: dict[int, Costs]) -> Iterator[pa.RecordBatch]:
    """For each conversation of a task, the costs before its first turn here, and the state that each state leads to."""
    pieces: list[dict] = []  # the last conversation of the task, and the one being read
    for part, conv_id, initial, fault in _rows(batches, "part", "conv_id", "initial", "fault"):
        if not pieces or pieces[-1]["conv_id"] != conv_id:
            after = _END if pieces else guesses.get(part, _END)
            pieces = [*pieces[:1], {"conv_id": conv_id, "part": part, "costs": after, "leads": [0, 1, 2, 3]}]
        now = pieces[-1]
        now["costs"], edits = _step(initial, fault, now["costs"])
        now["leads"] = [now["leads"][state] for _, state in edits]
    for piece in pieces:
        yield pa.RecordBatch.from_pylist([piece | {"first": piece is pieces[-1]}], _PIECE_TYPE)


_PIECE = "part int, first boolean, costs array<int>, leads array<int>"
_PIECE_TYPE = pa.schema([("part", pa.int32()), ("first", pa.bool_()), ("costs", pa.list_(pa.int32())), ("leads", pa.list_(pa.int32()))])


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def _cuts(ordered: DataFrame) -> tuple[dict[int, Costs], dict[int, int]]:
    """Where conversations go on in another task: the costs behind each task's last turn, and the state before its first.

    The driver sees a few numbers for each task, never turns.
    """
    name = F.struct("conv_id")
    bounds = ordered.groupBy("part").agg(F.min(name).alias("least"), F.max(name).alias("most")).orderBy("part").collect()
    follows = {a.part: b.part for a, b in zip(bounds, bounds[1:], strict=False) if a.most == b.least}
    guesses: dict[int, Costs] = dict.fromkeys(follows, _GUESS)
    pieces = {}
    again = {*follows, *follows.values()}
    while again:
        rows = ordered.filter(F.col("part").isin(sorted(again))).mapInArrow(lambda b, known=dict(guesses): _pieces(b, known), _PIECE)
        pieces |= {(r.part, r.first): r for r in rows.collect()}
        right = {part: tuple(pieces[behind, True].costs) for part, behind in follows.items()}
        again = {part for part in follows if right[part] != guesses[part]}
        guesses = right
    states = {}
    whole = {b.part for b in bounds if b.least == b.most}
    for part, behind in follows.items():
        states[behind] = pieces[part, part in whole].leads[states.get(part, _START) if part in whole else _START]
    return guesses, states


def _with_costs(batches: Iterator[pa.RecordBatch], ends: dict[int, Costs]) -> Iterator[pa.RecordBatch]:
    """Adds the costs that are left after each turn, and whether it is the last; turns come from last to first."""
    known, conv_id, costs, behind = False, None, _END, 0
    for batch in batches:
        left, last = [], []
        for part, own, initial, fault in _rows(iter([batch]), "part", "conv_id", "initial", "fault"):
            last.append(part not in ends if not known else own != conv_id)
            if not known or own != conv_id:
                costs = _END if known else ends.get(part, _END)
            known, conv_id = True, own
            left.append(costs)
            costs, _ = _step(initial, fault, costs)
        added = [pa.array(left, pa.list_(pa.int32())), pa.array(last, pa.bool_()), pa.array(range(behind, behind + len(left)), pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "left", "last", "behind"])
        behind += len(left)


_WITH_COSTS = "id bigint, part int, conv_id bigint, initial string, fault string, left array<int>, last boolean, behind bigint"


def _traced(batches: Iterator[pa.RecordBatch], starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn; turns come from first to last.

    roles has what stands in its place, null for its own role; own is where its text goes.
    """
    known, conv_id, state, place = False, None, _START, 0
    for batch in batches:
        rows = []
        for row, part, now, initial, fault, left, last in _rows(iter([batch]), "id", "part", "conv_id", "initial", "fault", "left", "last"):
            if not known or now != conv_id:
                state = _START if known else starts.get(part, _START)
            known, conv_id = True, now
            letters, after = _step(initial, fault, tuple(left))[1][state]
            if last:
                letters += {_SYSTEM: "II", _USER: "I"}.get(after, "")
            roles, own = [], None
            for letter in letters:
                if letter == "K":
                    own = len(roles)
                    roles.append(None)
                    state = _KEEPS[initial][state]
                elif letter != "D":
                    own = len(roles) if letter == "R" else own
                    state = _NEXT[state]
                    roles.append(_ROLES[state])
            rows.append({"id": row, "place": part << 40 | place, "fault": fault, "edits": letters, "roles": roles, "own": own})
            place += 1
        yield pa.RecordBatch.from_pylist(rows, _EDIT_TYPE)


_EDIT = "id bigint, place bigint, fault string, edits string, roles array<string>, own int"
_EDIT_TYPE = pa.schema(
    [("id", pa.int64()), ("place", pa.int64()), ("fault", pa.string()), ("edits", pa.string()), ("roles", pa.list_(pa.string())), ("own", pa.int32())]
)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's order, the initial of its role and its first fault; without the text."""
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    marks = turns.select(
        "id", "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.left("text", F.lit(32)).alias("head"),
        F.xxhash64(F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))).alias("hash"),
        (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    repeated = marks.groupBy(F.col("conv_id").alias("conv"), F.col("hash").alias("same")).agg(F.count("*").alias("n"), F.min(F.struct("turn", "id")).alias("first"))
    same = marks["conv_id"].eqNullSafe(F.col("conv")) & (marks["hash"] == F.col("same"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first.id") != F.col("id"), "duplicate").when(~F.col("ended"), "truncated")
    return marks.join(repeated.filter("n > 1"), same, "left").select("id", "conv_id", "turn", "role", "head", "hash", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) with its fault, its edits and what replaces it.

    place orders the turns of a conversation. edits has a letter for each edit: those before
    this turn, its own, and after the last turn those behind it. repaired lists the turns that
    stand in its place, so all of them in order of place are the repaired conversation.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    order = ["conv_id", "turn", "role", "head", "hash", "id"]
    ordered = (
        _marked(rows).repartitionByRange(*order).sortWithinPartitions(*(F.desc(c) for c in order))
        .select("id", F.spark_partition_id().alias("part"), "conv_id", "initial", "fault").checkpoint()
    )
    ends, starts = _cuts(ordered)
    edits = (
        ordered.mapInArrow(lambda b: _with_costs(b, ends), _WITH_COSTS).sortWithinPartitions(F.desc("behind"))
        .mapInArrow(lambda b: _traced(b, starts), _EDIT)
    )
    repaired = F.transform("roles", lambda role, i: F.struct(
        F.coalesce(role, "role").alias("role"), F.when(i == F.col("own"), F.col("text")).otherwise("").alias("text")
    ))
    return rows.join(edits, "id").select("conv_id", "place", "turn", "role", "text", "fault", "edits", repaired.alias("repaired"))


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired``, the result of repair().

    gaps counts missing turn numbers; blank, duplicate and truncated the faults; illegal the
    neighbours whose roles can't follow each other; cost is that of the edits, whose letters
    audit lists; repaired_sha256 is the digest of the repaired turns, one ``role:text`` a line.
    A task reads a conversation turn by turn, so its length doesn't matter for memory.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "turn", "role", "fault", "edits", "repaired").mapInArrow(_summaries, _SUMMARY)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SUMMARY = f"conv_id bigint, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, repaired_sha256 string"
_SUMMARY_TYPE = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class _Summary:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts = conv_id, dict.fromkeys(_COUNTS, 0)
        self.letters: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0
        self.turn = self.initial = None

    def add(self, turn: int | None, role: str | None, fault: str | None, edits: str, repaired: list[dict]) -> None:
        if turn is not None:
            self.counts["gaps"] += turn - self.turn - 1 if self.turn is not None and turn > self.turn else 0
            self.turn = turn
        initial = " " if role is None else role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        if fault:
            self.counts[fault] += 1
        self.counts["cost"] += sum(COSTS[letter] for letter in edits) + (CUT_OFF if fault == "truncated" and "D" not in edits else 0)
        self.letters.append(edits)
        for line in repaired:
            self.digest.update(f"{chr(10) if self.lines else ''}{line['role']}:{line['text']}".encode())
            self.lines += 1

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in _rows(iter([batch]), "conv_id", "turn", "role", "fault", "edits", "repaired"):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Summary(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, _SUMMARY_TYPE)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], _SUMMARY_TYPE)
