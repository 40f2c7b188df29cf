"""Find and mend faults in the turns of chat conversations.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's
turn. Each conversation's turns are aligned with that pattern by the Wagner-Fischer table, which
has one column for every length that the pattern can have. A plain repair gives a first cost;
cells that no repair of that cost can pass are never filled (Ukkonen's band). Of the cheapest
repairs, the one whose letters come first is traced back.

Conversations are read as streams of sorted rows. Of each turn only its marks are kept, some
hundred bytes, never its text, and long conversations are aligned in stretches, so that time and
memory grow in step with the number of turns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURNS_PER_STRETCH = 512
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

REPORT = ("turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_REPORT_NAMES = [field.split()[0] for field in REPORT.split(", ")]
_NEVER = 1 << 40

#: A state is the initial of the last role so far, ^ before any. What may follow each:
_NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
_STATES = "^sua"
#: Cost of ending in each state: only nothing at all and an assistant's turn may come last.
_SOUND_END = (0, _NEVER, _NEVER, 0)


def _plain_repair(marks: str, state: str, ends: tuple[int, ...], last: bool) -> int:
    """Cost of inserting the missing turn wherever two roles do not fit."""
    cost = 0
    for mark in marks:
        role = mark.lower()
        if role == "x":
            cost += DELETE_COST
            continue
        cost += TRUNCATED_COST * (mark != role)
        if state == "^" and role == "s":
            state = "s"
            continue
        if role in "ua" and role != _NEXT[state]:
            cost, state = cost + INSERT_COST, _NEXT[state]
        elif role not in "ua":
            cost, role = cost + REROLE_COST, _NEXT[state]
        state = role
    if last:
        cost += INSERT_COST * {"^": 0, "s": 2, "u": 1, "a": 0}[state]
        state = "^" if state == "^" else "a"
    return cost + ends[_STATES.index(state)]


def _aligned(marks: str, state: str, ends: tuple[int, ...], last: bool, first: str, most: int) -> tuple[int, str, str]:
    """The cheapest repair of at most ``most`` whose next role is ``first``: cost, letters, last state."""
    n, alive = len(marks), [0]
    for mark in marks:
        alive.append(alive[-1] + (mark != "x"))
    least = sum(DELETE_COST if m == "x" else TRUNCATED_COST * m.isupper() for m in marks) + min(ends)
    band = (most - least) // 2  # each step off the diagonal costs two more than keeping the turn
    pattern, states = "", [state]
    for _ in range(alive[n] + band):
        pattern += _NEXT[states[-1]] if pattern else first
        states.append(pattern[-1])

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """What can be done at turn ``i`` with ``j`` roles in place, by letter."""
        role = marks[i].lower() if i < n else ""
        if role:
            yield DELETE_COST, DELETE, i + 1, j
        if j < len(pattern):
            if pattern[j] != "s" and (role or last):
                yield INSERT_COST, INSERT, i, j + 1
            extra = TRUNCATED_COST * (i < n and marks[i].isupper())
            if role == pattern[j]:
                yield extra, KEEP, i + 1, j + 1
            elif role and role != "x" and pattern[j] != "s":
                yield REROLE_COST + extra, REROLE, i + 1, j + 1

    table: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        for j in range(min(alive[i] + band, len(pattern)), max(alive[i] - band, 0) - 1, -1):
            cost = ends[_STATES.index(states[j])] if i == n else _NEVER
            for c, _, to_i, to_j in edits(i, j):
                cost = min(cost, c + table[to_i].get(to_j, _NEVER))
            table[i][j] = cost
    total, i, j, audit = table[0].get(0, _NEVER), 0, 0, ""
    if total >= _NEVER:
        return _NEVER, "", state
    while i < n or table[i][j] != ends[_STATES.index(states[j])]:
        letter, i, j = next((letter, a, b) for c, letter, a, b in edits(i, j) if c + table[a].get(b, _NEVER) == table[i][j])
        audit += letter
    return total, audit, states[j]


@lru_cache(maxsize=50_000)
def _stretch_repair(marks: str, state: str, ends: tuple[int, ...], last: bool) -> tuple[int, str, str]:
    most = _plain_repair(marks, state, ends, last)
    return min(_aligned(marks, state, ends, last, first, most) for first in (("s", "u") if state == "^" else _NEXT[state]))


def cheapest_repair(marks: str, turns_per_stretch: int = TURNS_PER_STRETCH) -> tuple[int, str]:
    """Cost and letters of the best repair. ``marks`` has one character for each turn: the initial
    of its role (o for roles other than system, user and assistant), in upper case if its text is
    cut off, or x if it has to go."""
    stretches = [marks[i:i + turns_per_stretch] for i in range(0, len(marks), turns_per_stretch)] or [""]
    # From the back: what the rest costs from each state at a stretch's end.
    ends, rest = [_SOUND_END], 0
    for i in range(len(stretches) - 1, 0, -1):
        costs = [_stretch_repair(stretches[i], s, ends[0], i == len(stretches) - 1)[0] for s in _STATES]
        rest += min(costs)
        ends.insert(0, tuple(c - min(costs) for c in costs))
    cost, audit, state = _stretch_repair(stretches[0], "^", ends[0], len(stretches) == 1)
    letters = [audit]
    for i in range(1, len(stretches)):
        _, audit, state = _stretch_repair(stretches[i], state, ends[i], i == len(stretches) - 1)
        letters.append(audit)
    return cost + rest, "".join(letters)


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of every turn (role, text) that ``audit`` leaves or adds."""
    last = ""
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield letter, role, text


def _report(rows: Iterator[tuple]) -> tuple:
    """Counts, cost and audit of one conversation from its sorted turns' marks."""
    marks, seen, turns = [], set(), []
    blank = duplicate = truncated = illegal = distinct = 0
    before = None
    for is_turn, turn, role, digest, is_blank, is_cut in rows:
        if not is_turn:
            continue
        role = role[:1]
        if turn is not None:
            distinct += not turns or turns[-1] != turn
            turns = [turns[0] if turns else turn, turn]
        repeat = not is_blank and digest in seen
        seen.add(digest)
        is_cut = is_cut and not is_blank and not repeat
        blank, duplicate, truncated = blank + is_blank, duplicate + repeat, truncated + is_cut
        illegal += before is not None and before + role not in ("su", "ua", "au")
        before = role
        known = role if role and role in "sua" else "o"
        marks.append("x" if is_blank or repeat else known.upper() if is_cut else known)
    gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
    return len(marks), gaps, blank, duplicate, truncated, illegal, *cheapest_repair("".join(marks))


def _streamed(rows: DataFrame, order: list, each: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass every conversation's sorted rows (without their first column, ``conv_id``) to ``each``
    as a stream and gather what it yields."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out, size = [], 0
        for conv_id, group in groupby(lines, key=lambda row: row[0]):
            for row in each(conv_id, (g[1:] for g in group)):
                out.append(row)
                size += sum(len(v) for v in row if isinstance(v, str)) + 100
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), types)], schema=types)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), types)], schema=types)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


def _turns(turns: DataFrame) -> DataFrame:
    """The columns read, with missing roles and texts as one space, and a digest of both."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), digest.alias("digest"))


_ORDER = ["is_turn", "turn", "role", "digest"]


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One report per conversation of ``turns`` (conv_id, turn, role, text; others are ignored).

    Turns count in the order of their number, those without one first; turns that share a number
    follow their role. A turn has one fault at most: ``blank`` (nothing but white space),
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (its last character
    other than white space ends no sentence). ``gaps`` are missing turn numbers, ``illegal`` pairs of
    neighbours whose roles do not follow each other. ``audit`` holds the letters of the cheapest
    edits (K keep, R change the role, D delete, I insert an empty turn) that leave a sound
    conversation, and ``cost`` what they cost; blank and repeated turns always go.

    A missing role or text counts as one space, a missing ``conv_id`` as a conversation of its own.
    ``conversations`` (conv_id) may name conversations to report even if they have no turns left:
    all their counts are 0. No rows in, no rows out."""
    marks = _turns(turns).select(
        "conv_id", "is_turn", "turn", "role", "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(marks, _ORDER, lambda conv_id, rows: iter([(conv_id, *_report(rows))]), f"conv_id {kind}, {REPORT}")


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns, each conversation's behind its report."""
    reports = audits.select("conv_id", F.lit(False).alias("is_turn"), F.struct(*_REPORT_NAMES).alias("report"))
    return (_turns(turns).unionByName(reports, allowMissingColumns=True)
            .select("conv_id", "is_turn", "turn", "role", "digest", "text", "report"))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the reports of ``audit_conversations`` leave or add: conv_id, position (from
    0), edit (K, R or I), role and text. Conversations that lose all turns have no rows."""
    def mended(conv_id, rows):
        report = next(rows)[-1]
        turns = ((role, text) for _, _, role, _, text, _ in rows)
        return ((conv_id, i, *turn) for i, turn in enumerate(repaired(turns, report["audit"])))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(_with_audits(turns, audits), _ORDER, mended, f"conv_id {kind}, position long, edit string, role string, text string")


def repair_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The reports with ``repaired_sha256``, the SHA-256 of the repaired conversation written as
    one role:text line per turn, to tell whether two repairs agree without moving their texts."""
    def hashed(conv_id, rows):
        report = next(rows)[-1]
        digest, gap = hashlib.sha256(), ""
        for _, role, text in repaired(((role, text) for _, _, role, _, text, _ in rows), report["audit"]):
            digest.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        yield conv_id, *(report[name] for name in _REPORT_NAMES), digest.hexdigest()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(_with_audits(turns, audits), _ORDER, hashed, f"conv_id {kind}, {REPORT}, repaired_sha256 string")
