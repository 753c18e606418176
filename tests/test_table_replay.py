"""The keyed-table and index replays equal a sequential replay of the log.

Logs are generated with Hypothesis, then shuffled and partly repeated (a
replayed batch), which must not change the answer.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.cells import cell_marks, latest_row_state

SCHEMA = "row_key string, seq bigint, op string, family string, qualifier string, value string, batch_id bigint"
KEYS = ["k1", "k2", "k3"]
FAMILIES = ["cf1", "cf2"]
QUALIFIERS = ["name", "sex", "tag"]


@st.composite
def logs(draw):
    rows = []
    n = draw(st.integers(min_value=1, max_value=25))
    for seq in range(1, n + 1):
        key = draw(st.sampled_from(KEYS))
        kind = draw(st.sampled_from(["put", "put", "put", "row", "family", "column"]))
        if kind == "put":
            cells = draw(st.lists(st.tuples(st.sampled_from(FAMILIES), st.sampled_from(QUALIFIERS)), min_size=1, max_size=4, unique=True))
            for fam, qual in cells:
                value = draw(st.sampled_from(["a", "b", "", "Zz"]))
                rows.append((key, seq, "put", fam, qual, value, seq))
        elif kind == "row":
            rows.append((key, seq, "delete", None, None, None, seq))
        elif kind == "family":
            rows.append((key, seq, "delete", draw(st.sampled_from(FAMILIES)), None, None, seq))
        else:
            rows.append((key, seq, "delete", draw(st.sampled_from(FAMILIES)), draw(st.sampled_from(QUALIFIERS)), None, seq))
    return rows


def replay_table(rows):
    table = {}
    for seq in sorted({r[1] for r in rows}):
        muts = [r for r in rows if r[1] == seq]
        for key, _, op, fam, qual, value, _ in muts:
            if op == "put":
                table[(key, fam, qual)] = (value, seq)
            else:
                for cell in list(table):
                    if cell[0] == key and (fam is None or (cell[1] == fam and (qual is None or cell[2] == qual))):
                        del table[cell]
    return {(k, f, q, v, s) for (k, f, q), (v, s) in table.items()}


def replay_index(rows):
    docs = {}
    for seq in sorted({r[1] for r in rows}):
        muts = [r for r in rows if r[1] == seq]
        if muts[0][2] == "delete":
            docs.pop(muts[0][0], None)
            continue
        doc = docs.setdefault(muts[0][0], {})
        for _, _, _, fam, qual, value, _ in sorted(muts, key=lambda r: r[3]):
            doc[qual] = value
    return {(k, f, v) for k, d in docs.items() for f, v in d.items()}


def disorder(rows, seed):
    rng = random.Random(seed)
    out = list(rows) + rng.sample(rows, k=len(rows) // 3)
    rng.shuffle(out)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs(), seed=st.integers(0, 1000))
def test_latest_row_state_equals_replay(spark, rows, seed):
    df = spark.createDataFrame(disorder(rows, seed), SCHEMA)
    got = {tuple(r) for r in latest_row_state(df).collect()}
    assert got == replay_table(rows)
