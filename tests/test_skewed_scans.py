"""Ranges of a skewed column, and rows as they stood at a moment of a busy key."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidemark.operators.asof import cells_when

NOON = dt.datetime(2026, 3, 1, 12)


def test_a_busy_key_is_cut_into_ranges_of_time(spark):
    """One key with many messages and mutations, against a walk through time."""
    rng, state, log, want = random.Random(2), {}, [], []
    asked = []
    for n in range(600):
        ts, kind = NOON + dt.timedelta(seconds=n // 2), rng.random()
        if n % 2 == 0:  # the mutation comes first within its second
            q = rng.choice("xyz")
            log.append(("k", n, "delete", "f" if kind < 0.2 else None, q if kind < 0.1 else None, None, ts) if kind < 0.3 else ("k", n, "put", "f", q, str(n), ts))
            if kind < 0.1:
                state.pop(q, None)
            elif kind < 0.3:
                state = {}
            else:
                state[q] = (str(n), n)
        else:
            asked.append(("k", ts, n))
            want += [(n, q, *v) for q, v in state.items()] or [(n, None, None, None)]
    asked += [(None, NOON, 1_000), ("other", NOON, 1_001)]
    want += [(1_000, None, None, None), (1_001, None, None, None)]
    schema = "row_key string, seq long, op string, family string, qualifier string, value string"
    got = cells_when(spark.createDataFrame(asked, "row_key string, ts timestamp, no long"), spark.createDataFrame([], schema.replace(", op string", "")),
                     spark.createDataFrame(log, schema + ", ts timestamp"), rows_per_bucket=100).collect()
    assert sorted(((r.no, r.qualifier, r.value, r.seq) for r in got), key=str) == sorted(want, key=str)
