"""Repair of damaged conversations by generalised LR parsing.

A good conversation is a system turn, if any, and pairs of a user's and an
assistant's turn.  Turns can be kept, given another role or deleted, and empty ones
inserted, each at a cost.  The parser follows all ways to do so at once and finds the
cheapest one that the grammar accepts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terminals are the initials of roles.
GRAMMAR = (("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")),
           ("pairs", ("u", "a")), ("pairs", ("pairs", "u", "a")))
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
# Edits that all parses share are settled once so many turns wait.
WAITING = 256

EDITS = "conv_id long, turn long, edit string, role string, text string, old_role string, fault string, cost long"
REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")

# A state of the LR automaton: rules with the place reached in each.
State = frozenset[tuple[str, tuple[str, ...], int]]
# A state and the stack below it.  Stacks share what lies below them.
Stack = tuple[State, "Stack | None"]


def _closed(rules: set[tuple]) -> State:
    """Adds the rules of every symbol that can come next."""
    while True:
        nexts = {rule[place] for _, rule, place in rules if place < len(rule)}
        more = {(symbol, rule, 0) for symbol, rule in GRAMMAR if symbol in nexts} - rules
        if not more:
            return frozenset(rules)
        rules = rules | more


@lru_cache(maxsize=None)
def _after(state: State, symbol: str) -> State:
    return _closed({(name, rule, place + 1) for name, rule, place in state if rule[place:place + 1] == (symbol,)})


START: Stack = (_closed({("", ("talk",), 0)}), None)


@lru_cache(maxsize=1 << 16)
def _reduced(stack: Stack) -> tuple[Stack, ...]:
    """The stack and all stacks that finished rules turn it into."""
    found = [stack]
    for top in found:
        for name, rule, place in top[0]:
            if name and place == len(rule):
                below = top
                for _ in rule:
                    below = below[1]
                if (state := _after(below[0], name)) and (state, below) not in found:
                    found.append((state, below))
    return tuple(found)


@lru_cache(maxsize=1 << 16)
def shifted(stack: Stack, role: str) -> tuple[Stack, ...]:
    """The stacks after a turn of the given initial; none if the grammar forbids it."""
    return tuple((state, top) for top in _reduced(stack) if (state := _after(top[0], role)))


def accepted(stack: Stack) -> bool:
    return any(("", ("talk",), 1) in state for state, _ in _reduced(stack))


class Repair:
    """All cheapest ways to repair the turns taken so far, one per stack.

    A way is its cost and its edits' initials (Keep, Rerole, Delete, Insert).  Equal
    stacks are merged by the smaller way.  Each edit but an insertion uses up a turn
    and two ways of equal cost never start alike and end apart in insertions only, so
    later edits can't reverse their order.
    """

    def __init__(self):
        self.tops: dict[Stack, tuple[int, str]] = {}
        self.waiting: deque[tuple] = deque()
        self.last_role = ""
        self._offer(START, (0, ""))
        self._insert()

    def _offer(self, stack: Stack, way: tuple[int, str]) -> bool:
        better = stack not in self.tops or way < self.tops[stack]
        if better:
            self.tops[stack] = way
        return better

    def _insert(self) -> None:
        queue = list(self.tops)
        for stack in queue:
            cost, edits = self.tops[stack]
            for role in ROLES:
                queue += [top for top in shifted(stack, role) if self._offer(top, (cost + INSERT, edits + "I"))]

    def take(self, turn: tuple) -> Iterator[tuple]:
        """Follow all edits of a turn (turn, role, text, fault); yields edits that are settled."""
        _, role, _, fault = turn
        before, self.tops = self.tops, {}
        extra = TRUNCATED if fault == "truncated" else 0
        for stack, (cost, edits) in before.items():
            self._offer(stack, (cost + DELETE, edits + "D"))
            if fault not in ("blank", "duplicate"):
                for top in shifted(stack, role[:1]):
                    self._offer(top, (cost + extra, edits + "K"))
                for other in ROLES:
                    for top in shifted(stack, other):
                        self._offer(top, (cost + extra + REROLE, edits + "R"))
        self._insert()
        self.waiting.append(turn)
        if len(self.waiting) >= WAITING:
            shared = commonprefix([edits for _, edits in self.tops.values()])
            self.tops = {stack: (cost, edits[len(shared):]) for stack, (cost, edits) in self.tops.items()}
            yield from self._apply(shared)

    def finish(self) -> Iterator[tuple]:
        yield from self._apply(min(way for stack, way in self.tops.items() if accepted(stack))[1])

    def _apply(self, edits: str) -> Iterator[tuple]:
        """(turn, edit, role, text, old_role, fault, cost) of each edit.

        Where a role is chosen, the role before it leaves one choice.
        """
        for edit in edits:
            number, old_role, text, fault = (None, None, "", None) if edit == "I" else self.waiting.popleft()
            if edit == "D":
                yield number, edit, None, text, old_role, fault, DELETE
                continue
            role = old_role if edit == "K" else ROLES["a" if self.last_role[:1] == "u" else "u"]
            self.last_role = role
            yield number, edit, role, text, old_role, fault, (
                {"K": 0, "R": REROLE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" else 0))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batches(rows: Iterator[tuple], schema: str, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to 4,096 rows and about ``most`` characters."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 4096 or size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), kinds)], schema=kinds)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), kinds)], schema=kinds)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            repair = Repair()
            for turn in turns:
                yield from ((conv_id, *edit) for edit in repair.take(turn[1:]))
            yield from ((conv_id, *edit) for edit in repair.finish())

    return _batches(edits(), EDITS)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, a row per edit, a conversation's edits in order.

    ``turns`` has conv_id, turn, role and text.  Null roles and texts are empty, null
    turns come first, and turns with equal numbers are ordered by role and text.
    Blank and repeated turns must go.  Returns turn (null if inserted), edit (Keep,
    Rerole, Delete or Insert by its initial), role (null if deleted), text, old_role,
    fault (the turn's first one) and cost.

    One task follows a conversation from its first turn to its last, in memory that
    doesn't grow with it unless two repairs stay equally good for long.
    """
    ordered = F.col("turn").asc_nulls_first()
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(ordered))
    fault = (F.when(text == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))
    return (turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", ordered, "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repaired, EDITS))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summary(conv_id: int, edits: Iterator[tuple]) -> tuple:
        audit, digest, joint, cost, illegal = [], sha256(), b"", 0, 0
        faults = dict.fromkeys(FAULTS, 0)
        first = last = before = None
        numbers = 0
        for _, turn, edit, role, text, old_role, fault, price in edits:
            audit.append(edit)
            cost += price
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode("utf-8", "replace"))
                joint = b"\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        return (conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())

    return _batches((summary(conv_id, edits) for conv_id, edits in groupby(_rows(batches), key=lambda row: row[0])), REPAIRS)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, a row per conversation.

    gaps (numbers missing between the first and last turn), blank, duplicate and
    truncated turns, illegal (neighbours whose roles can't follow each other), the
    repair's cost, its edits' initials and the SHA-256 of the repaired conversation,
    a line ``role:text`` per turn.
    """
    return repair_turns(turns).mapInArrow(_summaries, REPAIRS)
