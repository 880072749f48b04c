"""Repair of damaged conversations at the least cost, decided by plain integer minima.

A sound conversation has an optional system turn and then user and assistant in turn, in
full pairs.  Turns may be kept, given another role, deleted or inserted.  All ways to do so form
an acyclic graph: its nodes are a number of turns read and what the repaired dialogue ends
with.  Each edge adds an integer to the path's weight.  The high digits of a weight are its
cost.  Below them, every edit has a digit of fixed width at its own place, the first edit
highest, zeros behind the last.  So the smallest weight is the cheapest repair and, of
those, the one whose edits come first in ASCII order.

Conversations stream through a task in order of turns and are never held whole.  Each node
carries the hash of its repaired text, not the text.  No edit list of a node begins with that of another (each
ends with the edit of the same turn), so every ``BLOCK`` turns the digits so far are replaced by
one digit for their rank, and weights keep their size in conversations of any length.

Faults, the first of a turn counts: blank (no text), duplicate (role and text seen earlier in the
conversation), truncated (no ``.``, ``!`` or ``?`` at the end).  Blank and duplicate turns have to go; a truncated
turn that stays costs extra.

Defined cases: null roles and texts are empty; turns whose role does not begin with ``s``, ``u`` or
``a`` are never kept as they are.  Turns without a number come first; turns that share one follow by
role and text.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import strip_spaces

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
SOUND, BLANK, DUPLICATE, CUT = range(4)
LETTERS = "\0DIKR"  # a digit's letter, in ASCII order
BLOCK = 64
SLOTS = 2 * BLOCK + 3  # a rank, an insertion and an edit for each turn, two insertions at the end
DIGIT_BITS = 3
COST = 1 << (DIGIT_BITS * SLOTS)

# What the repaired dialogue ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ANSWER = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}


def _edges(initial: str) -> list[tuple[int, int, str, int, tuple[str | None, ...]]]:
    """(from, to, letters, cost, roles written) for a turn; role None is the turn's own.

    One insertion before a turn is enough: two change nothing about what may follow.
    """
    found = []
    for start in range(4):
        found.append((start, start, "D", DELETE, ()))
        for end, letters, cost, before in (
            (start, "", 0, ()),
            (_ANSWER[start], "I", INSERT, (_ROLE[_ANSWER[start]],)),
        ):
            wanted = _ANSWER[end]
            if initial == "s" and end == NOTHING:
                found.append((start, SYSTEM, letters + "K", cost + KEEP, (*before, None)))
            if initial and initial == _ROLE[wanted][0]:
                found.append((start, wanted, letters + "K", cost + KEEP, (*before, None)))
            found.append((start, wanted, letters + "R", cost + REROLE, (*before, _ROLE[wanted])))
    return found


EDGES = {initial: _edges(initial) for initial in ("s", "u", "a", "")}
_ENDS = {NOTHING: (), SYSTEM: ("user", "assistant"), USER: ("assistant",), ASSISTANT: ()}


def _digits(letters: str, place: int) -> int:
    return sum(LETTERS.index(x) << (DIGIT_BITS * (SLOTS - 1 - place - i)) for i, x in enumerate(letters))


class Repair:
    """The cheapest repairs of a conversation's turns so far, one for each possible ending."""

    def __init__(self):
        self.weights = {NOTHING: 0}
        self.places = {NOTHING: 0}  # edits in the weight's digits
        self.hashes = {NOTHING: hashlib.sha256()}
        self.done = {NOTHING: None}  # (earlier blocks, letters of a block)
        self.turns = 0
        self.ranked = False

    def _write(self, start: int, messages: list[bytes]):
        if not messages:
            return self.hashes[start]
        whole = self.hashes[start].copy()
        whole.update((b"" if start == NOTHING else b"\n") + b"\n".join(messages))
        return whole

    def add(self, role: str, text: bytes, fault: int) -> None:
        """Read one more turn."""
        best: dict[int, tuple] = {}
        for edge in EDGES.get(role[:1], EDGES[""]):
            start, end, letters, cost, roles = edge
            if start not in self.weights or (roles and fault in (BLANK, DUPLICATE)):
                continue
            cost += TRUNCATED if roles and fault == CUT else 0
            weight = self.weights[start] + cost * COST + _digits(letters, self.places[start])
            if end not in best or weight < best[end][0]:
                best[end] = weight, edge
        hashes = {}
        for end, (_, (start, _, _, _, roles)) in best.items():
            # All but the last are inserted turns, which have no text.
            messages = [f"{r}:".encode() for r in roles[:-1]]
            if roles:
                messages.append((role if roles[-1] is None else roles[-1]).encode("utf-8", "surrogatepass") + b":" + text)
            hashes[end] = self._write(start, messages)
        self.places = {end: self.places[edge[0]] + len(edge[2]) for end, (_, edge) in best.items()}
        self.done = {end: self.done[edge[0]] for end, (_, edge) in best.items()}
        self.weights = {end: weight for end, (weight, _) in best.items()}
        self.hashes = hashes
        self.turns += 1
        if self.turns % BLOCK == 0:
            self._rank()

    def _letters(self, weight: int, places: int) -> str:
        digits = (weight >> (DIGIT_BITS * (SLOTS - 1 - i)) & 7 for i in range(self.ranked, places))
        return "".join(LETTERS[d] for d in digits)

    def _rank(self) -> None:
        order = sorted(self.weights, key=lambda end: self.weights[end] % COST)
        for rank, end in enumerate(order):
            weight = self.weights[end]
            self.done[end] = self.done[end], self._letters(weight, self.places[end])
            self.weights[end] = weight // COST * COST + (rank << (DIGIT_BITS * (SLOTS - 1)))
            self.places[end] = 1
        self.ranked = True

    def finish(self) -> tuple[int, str, str]:
        """(cost, edits, hash of the repaired text) of the best repair."""
        total, end, roles = min(
            (w + len(roles) * INSERT * COST + _digits("I" * len(roles), self.places[end]), end, roles)
            for end, w in self.weights.items()
            for roles in (_ENDS[end],)
        )
        whole = self._write(end, [f"{r}:".encode() for r in roles])
        parts = [self._letters(total, self.places[end] + len(roles))]
        block = self.done[end]
        while block:
            block, letters = block
            parts.append(letters)
        return total // COST, "".join(reversed(parts)), whole.hexdigest()


class _Conversation:
    """Fault counts and the repair of the conversation that is being read."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = [0, 0, 0, 0]
        self.illegal = self.numbers = 0
        self.first = self.last = None
        self.initial = None
        self.repair = Repair()

    def add(self, turn, role, text, fault):
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.faults[fault] += 1
        self.repair.add(role, text.encode("utf-8", "surrogatepass"), fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults[BLANK:], self.illegal, *self.repair.finish())


_SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_NAMES = [field.split()[0] for field in _SUMMARY.split(", ")]
_TYPES = [pa.int64()] * 7 + [pa.string()] * 2


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        rows = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    rows.append(current.row())
                current = _Conversation(conv_id)
            current.add(*turn)
        yield _table(rows)
    if current:
        yield _table([current.row()])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)


def _in_order(turns: DataFrame, *more: str) -> DataFrame:
    """Whole conversations in each partition; null roles and texts are empty."""
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        *more,
    ).repartition("conv_id")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and hash of the repaired text of each conversation in (conv_id, turn, role, text).

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles
    cannot follow each other.  ``audit`` has one letter an edit: Keep, Rerole, Delete, Insert.
    """
    # The conversations' partitioning also serves this window, so texts move once.
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    stripped = strip_spaces(F.col("text"))
    fault = (
        F.when(stripped == "", BLANK)
        .when(F.col("times") > 1, DUPLICATE)
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), CUT)
        .otherwise(SOUND)
    )
    rows = _in_order(turns).withColumn("times", F.row_number().over(said))
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "times")
    return ordered.select("conv_id", "turn", "role", "text", fault.alias("fault")).mapInArrow(_summaries, _SUMMARY)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's edits come before its turns."""
    edits: Iterator[str] = iter("")
    conv_id, ending, number = None, NOTHING, 0
    out: list[tuple] = []

    def write(role: str | None, text: str) -> None:
        nonlocal ending, number
        ending = SYSTEM if ending == NOTHING and role and role[0] == "s" else _ANSWER[ending]
        out.append((conv_id, number, role or _ROLE[ending], text))
        number += 1

    def next_edit() -> str:
        for letter in edits:
            if letter != "I":
                return letter
            write(None, "")
        return ""

    def written() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 4
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _REPAIRED.types, strict=True)], schema=_REPAIRED)

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                next_edit()  # insertions behind the last turn of the conversation before
                edits, conv_id, ending, number = iter(row["audit"]), row["conv_id"], NOTHING, 0
                continue
            letter = next_edit()
            if letter in ("K", "R"):
                write(row["role"] if letter == "K" else None, row["text"])
        yield written()
    next_edit()
    yield written()


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after the edits that ``repair_conversations`` chose, numbered from 0."""
    edits = repairs.select("conv_id", "audit")
    rows = _in_order(turns.select("conv_id", "turn", "role", "text").unionByName(edits, allowMissingColumns=True), "audit")
    return rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text").mapInArrow(
        _apply, "conv_id long, turn long, role string, text string"
    )
