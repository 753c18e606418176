"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())
