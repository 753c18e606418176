"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.counts import word_count
from tidemark.operators.messages import distinct_messages
from tidemark.plans import messages, sketches
from tidemark.sources.tables import read_table


def test_approx_distinct_users_per_hour(spark, sf_small):
    exact = {r["hour"]: r["users"] for r in messages.distinct_users_per_hour(spark, sf_small).collect()}
    approx = {r["hour"]: r["users"] for r in sketches.approx_distinct_users_per_hour(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for h, n in exact.items():
        if n < 100:
            assert approx[h] == n
        else:
            assert abs(approx[h] - n) <= 0.05 * n


def test_approx_top_words(spark, sf_small):
    counts = word_count(read_table(spark, sf_small, "word_feed"))
    total = counts.agg(F.sum("count")).first()[0]
    exact = {r["word"]: r["count"] for r in counts.collect()}
    got = {r["word"]: r["count_estimate"] for r in sketches.approx_top_words(spark, sf_small).collect()}
    assert len(got) <= 100
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total


def test_approx_heavy_hitter_keys(spark, sf_small):
    valid = distinct_messages(messages.valid_messages(spark, sf_small))
    n = valid.count()
    exact = {r["id"]: r["count"] / n for r in valid.groupBy("id").count().collect()}
    got = {r["id"]: r["share_estimate"] for r in sketches.approx_heavy_hitter_keys(spark, sf_small).collect()}
    for k, share in exact.items():
        if share >= 0.01:
            assert k in got
        if share < 0.005:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001


def test_approx_age_quantiles(spark, sf_small):
    ages = sorted(r["age"] for r in messages.current_profiles_with_age(spark, sf_small).collect() if r["age"] is not None)
    n = len(ages)
    for r in sketches.approx_age_quantiles(spark, sf_small).collect():
        ranks = [i + 1 for i, a in enumerate(ages) if a == r["age"]]
        assert ranks, r
        target = r["q"] * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_export_profiles_json_round_trip(spark, sf_small, scratch):
    out = f"{scratch}/json"
    docs = messages.export_profiles_json(spark, sf_small, out)
    profiles = {r["id"]: (r["name"], r["sex"]) for r in messages.current_profiles(spark, sf_small).collect()}
    import json

    seen = {}
    for r in docs.collect():
        obj = json.loads(r["json"])
        assert set(obj) == {"id", "name", "sex"} and obj["id"] == r["id"]
        seen[obj["id"]] = (obj["name"], obj["sex"])
    assert seen == profiles
    lines = spark.read.text(out).count()
    assert lines == len(profiles)
