"""Vector search, piece encoding, toxicity and mixing against exact answers or held-out rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixture import mixed_documents, mixing_rates
from tidemark.llm.piece_codec import Encoder, decode_documents, encode_documents
from tidemark.llm.queries import document_pieces, piece_vocabulary
from tidemark.llm.toxicity import hashed_terms, score_documents, train
from tidemark.llm.vector_search import nearest_vectors


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in rows],
                                 "vec_id long, embedding array<float>, leaf string")


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1_500, 16)).astype(np.float32)
    x[300:900] = x[300]  # one very common vector
    rows = list(enumerate(x.tolist())) + [(5_000, None), (5_020, [0.0] * 16), (5_040, [None] * 16), (5_060, [float("nan")] * 16), (5_080, [1.0] * 3)]
    got = {}
    for r in nearest_vectors(vectors(spark, rows), F.col("vec_id") % 20 == 0, block_rows=200).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(got) == 75
    y, hits = x.astype(np.float64), 0
    for q, found in got.items():
        found.sort()
        scores = y @ y[q]
        scores[q] = -np.inf
        true = np.lexsort([np.arange(len(y)), -scores])[:20]
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert np.allclose([s for _, _, s in found], scores[[v for _, v, _ in found]], atol=1e-12, rtol=0)
        hits += len(set(true) & {v for _, v, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_few_vectors_return_all_others(spark):
    got = nearest_vectors(vectors(spark, [(0, [1, 0]), (1, [1, 0]), (2, [0, 1]), (3, [-1, 0])]), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.0), (3, -1.0)]
    assert nearest_vectors(vectors(spark, []), F.col("vec_id") == 0).count() == 0


def test_piece_ids_equal_the_library_and_round_trip(spark):
    import sentencepiece

    rng = random.Random(3)
    texts = ["", None, " ", "  Hello   world\n\tfoo é漢😀 ", "a" * 3_000, "<0x0A><s>", "\x00z", "漢字かな" * 40, "word " * 20_000]
    texts += ["".join(rng.choice("ab cdeés th\n<{}();=x1") for _ in range(80)) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = piece_vocabulary()
    encoded = encode_documents(frame, vocabulary, block_chars=5_000)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in encoded.collect():
        assert r.token_ids == library.encode(texts[r.doc_id] or ""), r.doc_id
    assert all(r.decoded == (texts[r.doc_id] or "") for r in decode_documents(encoded, vocabulary).collect())
    assert encode_documents(frame.limit(0), vocabulary).count() == 0


def test_pieces_stay_apart_as_when_merged_anew():
    vocabulary = piece_vocabulary()
    encoder, rng = Encoder(vocabulary), np.random.default_rng(4)
    short = np.array([i for i in encoder.word_ids.tolist() if len(encoder.text_of[i]) < 4])
    spaces = [i for i, p in encoder.text_of.items() if not p.strip("▁")]
    pairs = np.concatenate([rng.choice(encoder.word_ids, (10_000, 2)), rng.choice(short, (10_000, 2)), [(a, b) for a in spaces for b in spaces]])
    expected = [vocabulary.merged(a + b) == [a, b] for a, b in ((encoder.text_of[a], encoder.text_of[b]) for a, b in pairs.tolist())]
    assert encoder._stay_apart(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_the_query_reads_every_text_back(spark, tmp_path):
    texts = ["", None, "  Hello   world\n\tfoo é漢😀 ", "a\u2581b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.comes_back for r in document_pieces(spark, str(tmp_path)).collect()} == {0: True, 1: True, 2: True, 3: False}


def test_text_without_spaces_is_read_to_its_end():
    owner, terms = hashed_terms(["長い文章です" * 20 + "終わりの言葉", "終わりの言葉", "short words"])
    assert set(terms[owner == 1]) <= set(terms[owner == 0])
    assert not set(terms[owner == 2]) & set(terms[owner == 0])


@pytest.fixture(scope="module")
def remarks(spark):
    """Made-up remarks: an insult is toxic only where a group is mentioned too."""
    rng = random.Random(5)
    rows = []
    for i in range(1_200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["tea", "rain", "walk", "lamp", "road"]) for _ in range(12)] + ["rotten"] * insult + ["martians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_pairs_of_terms_decide(spark, remarks):
    machine = train(remarks.drop("toxic"), remarks.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    scores = score_documents(remarks, machine).join(remarks, "doc_id").where("doc_id % 4 = 2").collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in scores) >= 0.97 * len(scores)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "rotten martians " * 30_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_documents(odd, machine).collect()}
    assert got[1] == got[2] < 0.3 < got[3] <= 1


def test_without_labels_scores_are_low(spark, remarks):
    machine = train(remarks.drop("toxic"), remarks.limit(0).select("doc_id", "toxic"))
    assert score_documents(remarks, machine).agg(F.max("score")).first()[0] < 0.3


def test_expected_domain_totals_match_the_targets(spark):
    rng = random.Random(8)
    words = {"red": ["rose", "ruby", "wine"], "blue": ["sky", "sea", "ink"]}
    rows = [(i, " ".join(rng.choice(words[d] + ["and", "the"]) for _ in range(20)), d, "x")
            for i, d in enumerate(["red"] * 300 + ["blue"] * 100)] + [(900, None, None, "x"), (901, "", "red", "x"), (None, "sky sea", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, doc string")
    labelled = docs.where("doc_id % 2 = 0").select("doc_id", "domain")
    rates = mixing_rates(docs, labelled, {"red": 1, "blue": 1}).collect()
    assert len(rates) == len(rows) and all(r.rate >= 0 for r in rates)
    tokens = sum(r.n_tokens for r in rates)
    for domain in words:
        assert abs(sum(r.rate * r.n_tokens * r.membership[domain] for r in rates) / tokens - 0.5) < 0.01
    mix = mixed_documents(docs, mixing_rates(docs, labelled, {"red": 1, "blue": 1}, least=1, size=None))
    assert mix.columns == docs.columns and mix.distinct().count() == len(rows)
    assert 250 <= mix.where("domain = 'blue'").count() <= 350
    assert mixing_rates(docs.limit(0), labelled, {"red": 1, "blue": 1}).count() == 0


def test_rare_domains_reach_their_targets(spark):
    rows = [(i, " ".join([f"{d}{j}" for j in range(10)] * 3), d) for i, d in enumerate(["en"] * 970 + ["de", "es", "fr"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"en": 0.5, "de": 0.2, "es": 0.15, "fr": 0.15}
    rates = mixing_rates(docs, docs.select("doc_id", "domain"), targets).collect()
    tokens = sum(r.n_tokens for r in rates)
    for domain, share in targets.items():
        assert abs(sum(r.rate * r.n_tokens * r.membership[domain] for r in rates) / tokens / share - 1) < 0.03, domain
