"""Repairs of conversations, held against a plain search over all edits."""

from __future__ import annotations

import random
from functools import lru_cache

from careflow.llm.turn_repair import audit_conversations, cheapest_repair, repair_conversations, repair_digests


def plain_repair(marks: str) -> tuple[int, str]:
    """The least (cost, letters) over all edits, state by state."""
    after = {"^": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, state: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(marks) and state in "^a" else []

        def add(cost: int, letter: str, *to) -> None:
            rest = best(*to)
            found.append((cost + rest[0], letter + rest[1]))

        if inserted < 4:
            for role in after[state].replace("s", ""):
                add(2, "I", i, role, inserted + 1)
        if i < len(marks):
            add(3, "D", i + 1, state, 0)
            role, cut = marks[i].lower(), marks[i].isupper()
            for want in after[state] if role != "x" else "":
                if role == want:
                    add(cut, "K", i + 1, want, 0)
                elif want != "s":
                    add(2 + cut, "R", i + 1, want, 0)
        return min(found, default=(1 << 30, ""))

    return best(0, "^", 0)


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(3000):
        marks = "".join(rng.choices("suaoxSUAO", [1, 6, 6, 1, 2, 1, 1, 1, 1], k=rng.randint(0, 9)))
        assert cheapest_repair(marks) == plain_repair(marks), marks


def test_long_conversations_in_stretches():
    rng = random.Random(4)
    for size in (1, 2, 3, 7, 512):
        for _ in range(60):
            marks = "".join(m for m in "s" + "ua" * rng.randint(1, 40) if rng.random() > 0.1)
            marks = "".join(rng.choice("xsuaoUA") if rng.random() < 0.15 else m for m in marks)
            assert cheapest_repair(marks, size) == plain_repair(marks), (size, marks)


# Chat turns made up for the test: a dropped answer, a repeated, an empty and a cut-off turn, missing values.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "user", "Are you there?"), (1, 4, "assistant", "Yes."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", " \n"), (2, 2, "assistant", "Two and"),
    (3, None, None, None), (3, None, "tool", "Four."),
    (None, 5, "user", "Five."), (None, 6, "assistant", "Six! ")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], SCHEMA + ", audit string").repartition(3)
    audits = audit_conversations(turns, spark.createDataFrame([(1,), (9,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (4, 1, 0, 0, 0, 1, 2, "KKIKK"), 2: (4, 0, 1, 1, 1, 2, 7, "KDDK"), 3: (2, 0, 1, 0, 0, 1, 6, "DD"),
                   None: (2, 0, 0, 0, 0, 0, 0, "KK"), 9: (0,) * 7 + ("",)}
    mended = sorted((tuple(r) for r in repair_conversations(turns, audits).collect()), key=str)
    assert mended == sorted([
        (1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hello?"), (1, 2, "I", "assistant", ""),
        (1, 3, "K", "user", "Are you there?"), (1, 4, "K", "assistant", "Yes."), (2, 0, "K", "user", "One."),
        (2, 1, "K", "assistant", "Two and"), (None, 0, "K", "user", "Five."), (None, 1, "K", "assistant", "Six! ")], key=str)


def test_digests(spark):
    import hashlib
    turns = spark.createDataFrame(TURNS, SCHEMA)
    got = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, audit_conversations(turns)).collect()}
    want = {1: "system:Be brief.\nuser:Hello?\nassistant:\nuser:Are you there?\nassistant:Yes.", 2: "user:One.\nassistant:Two and",
            3: "", None: "user:Five.\nassistant:Six! "}
    assert got == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_no_turns(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
