"""Conversation repair against a search of all edits. All chat turns here are made up for the tests."""

import hashlib
import random
from functools import cache

from fleetpulse.llm.dialogues import conversation_digests, repair, repair_marks


def cheapest(marks: list[str]) -> tuple[int, str]:
    """Cost and initials of the best edits, from a table of all states at all turns."""

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways, following = [], "a" if last == "u" else "u"
        if i == len(marks) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 3:
            cost, edits = rest(i, following, inserted + 1)
            ways.append((cost + 2, "I" + edits))
        if i < len(marks):
            initial, fault = marks[i]
            cost, edits = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits))
            if fault != "x":
                extra = fault == "t"
                cost, edits = rest(i + 1, following, 0)
                ways.append((cost + 2 + extra, "R" + edits))
                if initial == following or (initial == "s" and not last):
                    cost, edits = rest(i + 1, initial, 0)
                    ways.append((cost + extra, "K" + edits))
        return min(ways, default=(10**6, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(1500):
        marks = [rng.choice("sua-") + rng.choice("...tx") for _ in range(rng.randint(1, 9))]
        assert repair_marks("".join(marks))[1:3] == cheapest(marks), marks


def test_repaired_turns_and_counts(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi.", "x"), (1, 3, "user", "Hi.", "x"), (1, 4, "assistant", "Hello", "x"),
        (2, None, None, None, None), (2, None, "user", "", "x"),
        (3, 7, "assistant", "Yes.", "x"), (None, 0, "user", "Lost.", "x"),
    ]
    found = repair(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, at string"))
    rows = {row["conv_id"]: tuple(row)[1:] for row in found.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert rows == {1: (1, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 2, "IK")}
    text = {1: "system:Be brief.\nuser:Hi.\nassistant:Hello", 3: "user:\nassistant:Yes."}
    digests = {row["conv_id"]: row["repaired_sha256"] for row in conversation_digests(found.turns).collect()}
    assert digests == {conv_id: hashlib.sha256(t.encode()).hexdigest() for conv_id, t in text.items()}


def test_long_conversation_over_several_parts(spark):
    rng = random.Random(8)
    turns = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice('..,')}") for i in range(9000)]
    found = repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).conversations.first()
    marks = "".join(role[0] + ("." if text[-1] == "." else "t") for _, _, role, text in turns)
    assert (found["cost"], found["audit"]) == repair_marks(marks)[1:3]


def test_no_conversations(spark):
    found = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == 0
    assert conversation_digests(found.turns).count() == 0
