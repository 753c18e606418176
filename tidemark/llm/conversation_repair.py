"""Repair of conversations to alternating turns at the least cost, decided by the minimum of ordinary integers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits by the letters that name them in an audit, and their costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a kept or reroled text without an end costs on top.
TRUNCATED_COST = 3
#: Three bits a letter, in the order of the letters; zero is the padding after the last one.
CODES = {letter: code for code, letter in enumerate(sorted(COSTS), 1)}
LETTERS = {code: letter for letter, code in CODES.items()}

#: The turn that an inserted or reroled row becomes after each one; "" is the beginning.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_BLANKS = " \t\n\v\f\r"


def _may_follow(before: str, role: str) -> bool:
    return role == FOLLOWS[before] or (before == "" and role == "s")


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that leave an optional system turn and then pairs of user and assistant.

    A row is its role's initial, whether it has to go, and whether its text is
    truncated.  Of equally cheap audits the first in alphabetical order wins.

    Each way from a place to the end is one integer: its cost in the high
    digits, then its letters in places of fixed width, the first one highest,
    with zeros after the last.  So the smaller integer is the cheaper way, or
    the earlier audit at the same cost, and a further edit in front moves the
    letters down by one place.  Integers are as long as the conversation, so
    time grows with the square of its length.
    """
    width = 3 * (3 * len(rows) + 3)
    letters = (1 << width) - 1

    def after(edit: str, rest: int, more: int = 0) -> int:
        audit = rest & letters
        return rest - audit + ((COSTS[edit] + more) << width) + (CODES[edit] << width - 3) + (audit >> 3)

    never = (7 * len(rows) + 100) << width
    ways = dict.fromkeys(FOLLOWS, never) | {"": 0, "a": 0}

    def with_inserts(ways: dict[str, int]) -> dict[str, int]:
        once = {turn: min(way, after(INSERT, ways[FOLLOWS[turn]])) for turn, way in ways.items()}
        return {turn: min(way, after(INSERT, once[FOLLOWS[turn]])) for turn, way in ways.items()}

    ways = with_inserts(ways)
    for role, must_go, truncated in reversed(rows):
        here = {turn: after(DELETE, way) for turn, way in ways.items()}
        if not must_go:
            more = TRUNCATED_COST if truncated else 0
            for turn, follows in FOLLOWS.items():
                here[turn] = min(here[turn], after(REROLE, ways[follows], more))
                if _may_follow(turn, role):
                    here[turn] = min(here[turn], after(KEEP, ways[role], more))
        ways = with_inserts(here)
    best = ways[""]
    audit = re.findall("...", f"{best & letters:0{width}b}")
    return best >> width, "".join(LETTERS[int(code, 2)] for code in audit if code != "000")


def repaired_turns(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits of an audit."""
    rest, turn, done = iter(rows), "", []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            turn = role[:1] if edit == KEEP else FOLLOWS[turn]
            done.append((role if edit == KEEP else NAMES[turn], text))
    return done


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation's rows (turn, role, text)."""
    seen, judged = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = text.rstrip(_BLANKS)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_edits(judged)
    return counts | {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "illegal": sum((a, b) not in LEGAL_PAIRS for (a, _, _), (b, _, _) in pairwise(judged)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in repaired_turns([(role, text) for _, role, text in rows], audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and its cheapest repair to an optional system turn and pairs of user and assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are taken
    by turn (nulls first), then role and text.  A row is blank if its text is,
    else a duplicate if its conversation had the role and text before, else
    truncated if the text doesn't end with ``.``, ``!`` or ``?``.

    Edits are K (keep, free), R (change the role to user or assistant, 3), D
    (delete, 4; blank and duplicate rows have to go) and I (insert an empty
    turn, 3); truncated rows that stay cost 3 more.

    Returns a row per conversation: ``conv_id``, ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost``,
    ``audit`` (the edits' letters in order) and ``repaired`` (an array of role
    and text).  Null roles and texts count as empty.  Rows with a null
    ``conv_id`` are one conversation.  Other columns are not read; an empty
    table gives no rows.

    Rows arrive sorted, so a task holds one conversation at a time.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kinds = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()),
                       ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, done, size = [], None, [], 0
        for batch in batches:
            for conv_id, turn, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and conv_id != current:
                    done.append({"conv_id": current} | repair(held))
                    held = []
                    if size > 4_000_000 or len(done) >= 5_000:
                        yield pa.RecordBatch.from_pylist(done, kinds)
                        done, size = [], 0
                current = conv_id
                held.append((turn, role, text))
                size += len(text)
        if held:
            done.append({"conv_id": current} | repair(held))
            yield pa.RecordBatch.from_pylist(done, kinds)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    schema = f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role:string,text:string>>"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)
