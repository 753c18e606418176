"""Conversation repair against a search through all edits, on small made-up chat turns."""

from __future__ import annotations

import heapq
import random
import re

from tidemark.llm.conversation_repair import cheapest_edits, repair, repair_conversations


def every_way(rows):
    """Cost and audit by best-first search over (cost, audit), with no weights and no bound on inserts."""
    heap, settled = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, roles[-1:])
        if state in settled or not re.fullmatch("s?(ua)*u?", roles):
            continue
        settled.add(state)
        for new in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new))
        if at < len(rows):
            role, must_go, truncated = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(heap, (cost + 3 * truncated, audit + "K", at + 1, roles + (role or "?")))
                for new in "ua":
                    heapq.heappush(heap, (cost + 3 + 3 * truncated, audit + "R", at + 1, roles + new))


def test_cheapest_edits_match_a_search_through_all():
    rng = random.Random(6)
    for _ in range(3_000):
        rows = [(rng.choice(["s", "u", "u", "a", "a", "", "x"]), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(9))]
        assert cheapest_edits(rows) == every_way(rows), rows


def test_faults_and_repair_of_one_conversation():
    rows = [(None, "user", "Hello."), (1, "user", "Hello."), (3, "assistant", "Hi \n"), (3, "user", " \t"), (6, "user", "Why?")]
    got = repair(rows)
    assert (got["gaps"], got["blank"], got["duplicate"], got["truncated"], got["illegal"]) == (3, 1, 1, 1, 2)
    assert (got["cost"], got["audit"]) == (14, "KDKDKI")
    assert [(r["role"], r["text"]) for r in got["repaired"]] == [("user", "Hello."), ("assistant", "Hi \n"), ("user", "Why?"), ("assistant", "")]


def test_table_with_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, audit string"
    rows = [(2, 1, "assistant", "B!", "x"), (2, 0, "user", "A?", "x"), (3, 0, None, None, "x"), (None, 0, "system", "S.", "x"), (None, 1, "user", "x" * 200_000 + ".", "x")]
    rows += [(4, i, ["user", "assistant"][i % 2], f"turn {i}.", "x") for i in range(600)] + [(5, 0, "user", "A?", "x")] * 3
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema).repartition(4)).collect()}
    assert {i: (r.cost, r.audit) for i, r in got.items()} == {2: (0, "KK"), 3: (4, "D"), None: (3, "KKI"), 4: (0, "K" * 600), 5: (11, "KDDI")}
    assert got[5].duplicate == 2 and len(got[4].repaired) == 600
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
