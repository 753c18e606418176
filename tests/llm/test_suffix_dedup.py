"""Removal of repeated strings against a dictionary of all of them, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import suffix_dedup
from tidemark.llm.suffix_dedup import nearest_smaller, remove_earlier_strings


def by_dictionary(rows, length=50):
    """Bytes that remain and the ranges removed, per row."""
    lowest, texts = {}, [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - length + 1):
            lowest[t[at : at + length]] = min(lowest.get(t[at : at + length], i), i)
    for i, t in texts:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if lowest[t[at : at + length]] < i:
                gone[at : at + length] = b"x" * length
        edges = [k for k in range(len(t) + 1) if (gone[k] if k < len(t) else 0) != (gone[k - 1] if k else 0)]
        yield bytes(c for c, g in zip(t, gone, strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True))


def compare(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, kept string")
    got = [(r.doc_id, bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in remove_earlier_strings(docs.repartition(3)).collect()]
    want = [(i, *rest) for (i, _), rest in zip(rows, by_dictionary(rows), strict=True)]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_matches_a_dictionary_of_all_strings(spark, monkeypatch):
    """Few letters, so that strings repeat in part, with overlaps and at every distance from their anchors."""
    monkeypatch.setattr(suffix_dedup, "PIECE_BUCKET", 2_000)
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BUCKET", 5_000)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 3_000)
    rng, rows = random.Random(1), []
    shared = ["".join(rng.choice("abcé ") for _ in range(rng.choice([45, 50, 51, 70, 300]))) for _ in range(12)]
    for i in range(120):
        parts = [rng.choice(shared)[rng.randrange(4) :] if rng.random() < 0.5 else "".join(rng.choice("abcé ") for _ in range(60)) for _ in range(rng.randrange(6))]
        rows.append((i * 7 % 120, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "a" * 49), (203, "a" * 400), (204, "a" * 60), (205, rows[0][1]), (None, shared[4] * 2), (None, shared[4]), (3, shared[4]), (206, shared[4] * 40)]
    compare(spark, rows)


def test_repeats_within_a_document_and_between_equal_ids_stay(spark):
    passage = "Made up for this test, a passage of more than fifty bytes. "
    compare(spark, [(1, passage * 3), (1, passage)])
    assert remove_earlier_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_strings_must_be_long_enough_for_anchors(spark):
    with pytest.raises(ValueError, match="32"):
        remove_earlier_strings(spark.createDataFrame([], "doc_id long, text string"), length=20)


def test_nearest_smaller_values():
    rng = np.random.default_rng(0)
    values, run = rng.integers(0, 9, 500), np.sort(rng.integers(0, 20, 500))
    for i, found in enumerate(nearest_smaller(values, run)):
        before = [k for k in range(i) if run[k] == run[i] and values[k] < values[i]]
        assert found == (before[-1] if before else -1)
