"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import corpus_pipeline


def test_documents_that_share_four_fifths_of_their_shingles_are_near_copies(spark):
    """Two of 100 words differ, so 86 of 106 shingles are shared."""
    words = [f"w{i}" for i in range(100)]
    copy = [f"own{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "something else")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_a_near_copy_leaves_no_scrap(spark):
    """Two texts of 24 lines with two different words, and one that shares a single passage with them."""
    lines = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(24)]
    copy = [line.replace("x3", "own") if i in (5, 17) else line for i, line in enumerate(lines)]
    own = [" ".join(f"o{i}x{k}" for k in range(10)) for i in range(4)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(copy)), (3, "\n".join([*own, *lines[:6]])), (4, None), (5, ""), (None, "no id"), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns and left.count() == len(rows)
    left = corpus_pipeline.one_of_near_copies(spark, left, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(0, "no id"), (1, rows[0][1]), (3, "\n".join(own)), (4, ""), (5, "")])


def test_stages_keep_their_columns_and_odd_rows(spark, sf_small):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "web", 0), (None, "A quiet day by the sea.", "en", "web", 23)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.mixed_languages):
        got = stage(spark, docs, sf_small)
        assert got.columns == docs.columns and got.distinct().count() == 3
        assert stage(spark, docs.limit(0), sf_small).count() == 0
