"""Secrets, personal data and url verdicts against plain regular expressions.  All keys and addresses are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string

from pyspark.sql import functions as F

from tidemark.llm.personal_data import find_entities, find_personal_data, sanitised_documents
from tidemark.llm.secret_scan import _random_part, find_secrets
from tidemark.llm.url_reputation import judge_urls

SCHEMA = "doc_id long, text string, found int, secrets int, _id int"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def test_known_secret_shapes_match_plain_patterns(spark):
    rng = random.Random(1)
    parts = ["token", "Secret", "API_KEY", "apikey", ":", "=", " ", '"', "'", "abc", "AKIA", "B7" * 9, "0f" * 12, "e", "é", "漢", "\n", "password=x", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)] + [None, "", "secret=token:abcdefgh " * 3_000]
    got = {r.doc_id: r.secrets for r in find_secrets(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [(s.start, s.kind_no, s.end) for s in got[i] if s.kind != "entropy"] == sorted(want), text


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    random_key = "q7Zr1Xv9Lk2Tb8Wm4Yc6Ns3Pd5"
    texts = [f"é use {random_key} now", "id 123e4567-e89b-12d3-a456-426614174000", "incomprehensibilities antidisestablishment", "g1" * 15, "12345678901234567890123"]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in find_secrets(docs(spark, texts)).collect()}
    assert got[0] == [(6, 6 + len(random_key), "entropy")]
    assert not any(got[i] for i in range(1, 5))


def test_keys_without_digits_and_next_to_known_secrets_are_found(spark):
    letters, symbols, key = "qZrXvLkTbWmYcNsPdHgJfAuEoIxKwRtV", "qZ+rXv/LkTb_WmYc-NsPdHgJfAuEoIxK", "q7Zr1Xv9Lk2Tb8Wm4Yc6Ns3Pd5"
    texts = [letters, symbols, f"{'0f3a' * 8}/{key}", f"{key}/{'0f3a' * 8}/{key}", "Kraftfahrzeughaftpflichtversicherung"]
    got = {r.doc_id: [s.value.strip("/") for s in r.secrets if s.kind == "entropy"] for r in find_secrets(docs(spark, texts)).collect()}
    assert got == {0: [letters], 1: [symbols], 2: [key], 3: [key, key], 4: []}


def test_random_parts_match_entropies_counted_anew(spark):
    rng = random.Random(4)
    values = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 90))) for letters in ("ab1+", "abcdefgh01z", string.ascii_letters + "0123456789+/_=-") * 60]
    values += ["aA" * 5_000 + "q7Zr1Xv9Lk2Tb8Wm4Yc6Ns3Pd5" + "b" * 5_000]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(frame.select("i", _random_part(F.col("v"), F.lit(2.9), 20)).collect())
    for i, v in enumerate(values):
        windows = [v[j : j + 20] for j in range(len(v) - 19)]
        high = [j for j, w in enumerate(windows) if -sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) >= 2.9]
        assert tuple(got[i]) == ((high[0], high[-1] + 20) if high else (0, 0)), v


def test_entities_in_odd_places():
    assert find_entities("a@b@c.de x") == [(2, 0, 8)]
    assert find_entities("1.2.3.4.5.6.7.8 and 256.1.1.1") == [(0, 1, 7), (8, 1, 15)]
    assert [k for _, k, _ in find_entities("4111 1111-1111 1111, 4111 1111 1111 1112")] == [2]
    assert find_entities("+1 (555) 010-0123)") == [(0, 3, 17)]
    assert find_entities("9" * 300_000 + "a" * 300_000 + "." * 10) == []


def test_words_that_only_stand_by_an_entity_are_hidden(spark):
    """Three letters name a nickname beside one address; the other words are common."""
    common = "the of and to in is it that was for".split()
    rng = random.Random(6)
    texts = [" ".join(rng.choice(common) for _ in range(30)) for _ in range(60)] + [None, ""]
    texts += [f"the of zorro mail zed@example.org and {rng.choice(common)} to" for _ in range(4)]
    frame = docs(spark, texts)
    found = find_personal_data(frame)
    got = {r.doc_id: r.found for r in found.collect()}
    assert len(got) == len(texts) and not any(got[i] for i in range(62))
    hidden = {r.doc_id: r.text for r in sanitised_documents(frame, found).collect()}
    assert all(texts[i][s.start : s.end] in ("zorro", "mail", "zed@example.org") for i in range(62, 66) for s in got[i])
    assert all(hidden[i].startswith("the of   [email] and ") for i in range(62, 66)) and hidden[60] is None and hidden[0] == texts[0]


def test_rare_words_give_away_an_address_that_stands_once(spark):
    """One made-up address, a nickname far from it and otherwise common words."""
    common = "the of and to in is it that was for".split()
    rng = random.Random(7)
    texts = [" ".join(rng.choice(common) for _ in range(30)) for _ in range(100)]
    texts.append(f"zorro {texts[0]} <zed@example.org> {texts[1]} Zorro")
    got = {r.doc_id: [(texts[100][s.start : s.end], s.kind) for s in r.found] for r in find_personal_data(docs(spark, texts)).collect()}
    assert got.pop(100) == [("zorro", "generalise"), ("zed@example.org", "email"), ("Zorro", "generalise")]
    assert not any(got.values())


def test_url_rules_and_reputation(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("block", "bad.net/x/")]
    urls = ["http://A.example.COM/en/1?q", "https://example.com/de/", "http://notexample.com/en/", "http://example.com", None, "no scheme", "http://s.bad.net/y/#a"]
    urls += ["http://s.bad.net/x/1"] * 60 + ["http://fine.org/a"] * 40
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert [got[i].rule for i in (1, 2, 3, 4, 5)] == ["com/", "com/", None, None, None]
    assert (got[4].host, got[4].path, got[5].host) == ("", "", "")
    assert got[6].rule is None and got[6].verdict == "block", "59 of 60 pages of the host are blocked"
    assert got[100].verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0
