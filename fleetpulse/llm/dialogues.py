"""Repair of conversations to turns that alternate between user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns can be kept, given another role or
deleted, and empty turns can be inserted; the cheapest set of edits wins.

The edits are found by divide and conquer. The costs of reaching each of four
states (nothing yet, or after a system, user or assistant turn) are carried
forward to the middle of a conversation and backward from its end. The two meet
in the best state to cross the middle, and each half is solved in the same way.
This needs memory for one mark a turn and no table of all decisions.

Texts never gather in one place: turns are numbered in order across the cluster,
and only their marks are put together, which take no more room than the list of
edits that each conversation returns. Only a digest has to read a conversation
in order; there its turns stream through one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
END = "$."
TURNS_PER_PART = 1 << 12
REPAIR_SCHEMA = "conv_id bigint, illegal bigint, cost bigint, audit string, outcomes array<struct<at: bigint, outcome: string>>"


class Repair(NamedTuple):
    """Repaired conversations: what was found and done in each, and their turns."""

    conversations: DataFrame
    turns: DataFrame


@cache
def moves(mark: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits at one turn, by the states before and after it.

    A mark is the initial of the turn's role and its fault: ``.`` for none,
    ``t`` for truncated, ``x`` for a turn that must go. Turns inserted before
    it count as edits of the turn; two are always enough.
    """
    best = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        best[before, after] = min(best.get((before, after), (inf, "")), (cost, edits))

    initial, fault = mark
    extra = TRUNCATED if fault == "t" else 0
    for before in range(4):
        state, cost, edits = before, 0, ""
        for _ in range(3):
            if mark == END:
                if state in (START, ASSISTANT):
                    offer(before, START, cost, edits)
            else:
                offer(before, state, cost + DELETE, edits + "D")
                if fault != "x":
                    offer(before, NEXT[state], cost + REROLE + extra, edits + "R")
                    if AFTER.get(initial) == NEXT[state] or (initial == "s" and state == START):
                        offer(before, AFTER[initial], cost + KEEP + extra, edits + "K")
            state, cost, edits = NEXT[state], cost + INSERT, edits + "I"
    return best


def costs_to_middle(marks: list[str], state: int) -> dict[int, tuple[int, int]]:
    """Cost of each state that can be reached from ``state``, and the place of its edits in ASCII order."""
    reached = {state: (0, 0)}
    for mark in marks:
        new = {}
        for (before, after), (cost, edits) in moves(mark).items():
            if before in reached:
                offer = reached[before][0] + cost, reached[before][1], edits
                new[after] = min(new.get(after, offer), offer)
        places = {edits: place for place, edits in enumerate(sorted(way[1:] for way in new.values()))}
        reached = {after: (way[0], places[way[1:]]) for after, way in new.items()}
    return reached


def costs_from_middle(marks: list[str], state: int) -> dict[int, int]:
    """Cost of reaching ``state`` from each state that can."""
    left = {state: 0}
    for mark in reversed(marks):
        new = {}
        for (before, after), (cost, _) in moves(mark).items():
            if after in left:
                new[before] = min(new.get(before, inf), left[after] + cost)
        left = new
    return left


def edits_between(marks: list[str], first: int, last: int) -> list[str]:
    """The cheapest edits at each turn between two states, least in ASCII order."""
    if len(marks) == 1:
        return [moves(marks[0])[first, last][1]]
    middle = len(marks) // 2
    before, after = costs_to_middle(marks[:middle], first), costs_from_middle(marks[middle:], last)
    *_, crossing = min((before[s][0] + after[s], before[s][1], s) for s in before if s in after)
    return edits_between(marks[:middle], first, crossing) + edits_between(marks[middle:], crossing, last)


def repair_marks(marks: str) -> tuple[int, int, str, list[str]]:
    """Illegal neighbours, cost, edits, and what becomes of each turn of a conversation.

    The outcome of a turn has a letter for each turn in its place: ``k`` for
    itself, ``U`` and ``A`` for itself as user and assistant, ``u`` and ``a``
    for an empty turn of a user and assistant.
    """
    turns = re.findall("..", marks, re.DOTALL)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    steps = edits_between([*turns, END], START, START)
    steps[-2:] = [steps[-2] + steps[-1]]
    cost, state, outcomes = 0, START, []
    for (initial, fault), step in zip(turns, steps):
        outcome = ""
        for edit in step:
            if edit != "D":
                state = SYSTEM if edit == "K" and initial == "s" else NEXT[state]
                outcome += "k" if edit == "K" else ("U" if state == USER else "A") if edit == "R" else "u" if state == USER else "a"
            cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit] + (TRUNCATED if edit in "KR" and fault == "t" else 0)
        outcomes.append(outcome)
    return illegal, cost, "".join(steps), outcomes


repair_short = lru_cache(maxsize=1 << 14)(repair_marks)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, parts in zip(*(column.to_pylist() for column in batch.columns)):
            marks = "".join(part["marks"] for part in parts)
            illegal, cost, audit, outcomes = repair_short(marks) if len(marks) <= 64 else repair_marks(marks)
            places = (part["at"] + i for part in parts for i in range(len(part["marks"]) // 2))
            row = {"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": audit}
            row["outcomes"] = [{"at": at, "outcome": outcome} for at, outcome in zip(places, outcomes)]
            yield pa.RecordBatch.from_pylist([row], REPAIR_ARROW)


REPAIR_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]
    + [("outcomes", pa.list_(pa.struct([("at", pa.int64()), ("outcome", pa.string())])))]
)


def marked_turns(turns: DataFrame) -> DataFrame:
    """All turns numbered in order (``at``), each with its first fault.

    Numbers ascend by conversation and turn and have no hole inside a part of
    a conversation (``part``).
    """
    keys = ["conv_id", "turn", "role", "text"]
    ordered = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = written(ordered.repartitionByRange("conv_id", "turn").sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    same_text = [F.col("conv_id"), F.md5(F.concat_ws("\0", "role", "text").cast("binary")).alias("digest")]
    firsts = ordered.groupBy(*same_text).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return written(ordered.join(firsts, "at", "left").select("at", F.floor(F.col("at") / TURNS_PER_PART).alias("part"), *keys, fault.alias("fault")), "marked-turns")


def repair(turns: DataFrame) -> Repair:
    """Repair the conversations of ``conv_id, turn, role, text``.

    ``conversations`` has ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``: missing turn numbers, turns by their first fault,
    neighbours whose roles do not follow each other, and the cost and initials
    of the edits (Keep, Rerole, Delete, Insert) in order. Of equally cheap
    repairs, the one whose initials come first in ASCII order is taken.
    ``turns`` has ``conv_id, at, nth, role, text``, ordered by ``at, nth``.

    A blank turn has nothing but white space; a duplicate repeats the role
    and text of an earlier turn; a truncated turn does not end in ``.``, ``!``
    or ``?``. A NULL role or text counts as one space, a NULL turn number comes
    first, and equal numbers are ordered by role and text. Turns without a
    conversation are ignored, an empty table gives no rows, and other columns
    are not read.
    """
    marked = marked_turns(turns)
    initial = F.left("role", F.lit(1))
    must_go, is_cut = F.col("fault").isin("blank", "duplicate"), F.col("fault") == "truncated"
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.when(must_go, "x").when(is_cut, "t").otherwise("."))

    def in_order(column: str):
        return F.array_sort(F.collect_list(F.struct("at", F.col(column).alias("marks"))))

    parts = marked.withColumn("mark", mark).groupBy("conv_id", "part").agg(F.min("at").alias("first_at"), in_order("mark").alias("marks"))
    parts = parts.select("conv_id", F.col("first_at").alias("at"), F.array_join("marks.marks", "").alias("marks"))
    repaired = written(parts.groupBy("conv_id").agg(in_order("marks").alias("parts")).mapInArrow(_repair, REPAIR_SCHEMA), "repairs")

    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    found = marked.groupBy("conv_id").agg(gaps.alias("gaps"), *counts)

    outcomes = repaired.select(F.inline("outcomes")).where("outcome != ''")
    each = marked.join(outcomes, "at").select("conv_id", "at", "role", "text", F.posexplode(F.regexp_extract_all("outcome", F.lit("."), F.lit(0))).alias("nth", "letter"))
    role = F.when(F.col("letter") == "k", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    text = F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text"))
    return Repair(found.join(repaired.drop("outcomes"), "conv_id"), each.select("conv_id", "at", "nth", role.alias("role"), text.alias("text")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conv_id, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "repaired_sha256": [digest.hexdigest()]})

    current, digest = None, None
    for batch in batches:
        for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if conv_id != current:
                if digest:
                    yield row(current, digest)
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
    if digest:
        yield row(current, digest)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the repaired turns, as lines of ``role:text``."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
