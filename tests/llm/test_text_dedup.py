"""Exact, near and passage de-duplication against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.passage_dedup import remove_repeated_passages
from tidemark.llm.shingles import batch_parts

WORDS = [f"w{i}" for i in range(400)]
#: Columns whose names the operators use themselves.
CLASHES = "doc_id long, text string, keep_id string, _id int, doc string, _repeated int, n int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2, 3) for i, t in rows], CLASHES)


def made_up(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "a"), (7, "long " * 50_000), (8, "long " * 50_000), (9, "é\n")]
    rows += [(100 + i, "hot") for i in range(500)]
    got = {r.doc_id: r for r in exact_duplicates(docs(spark, rows).repartition(7), salts=3).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    for text, ids in groups.items():
        top = max(i for i in ids if i is not None)
        for i in ids:
            want = (i, top, len(ids), i == top, hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i]) == want


def test_repeated_rows_and_rows_without_ids(spark):
    got = exact_duplicates(docs(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b")])).collect()
    assert len(got) == 4 and all(r.kept for r in got)


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(docs(spark, [])).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    low = {}
    for k, (i, _) in enumerate(rows):
        low[find(k)] = min(low.get(find(k), i), i)
    return {i: (len(sets[k]), low[find(k)]) for k, (i, _) in enumerate(rows)}


def test_near_copies_match_brute_force(spark):
    """Chains of edits, where many pairs lie on either side of the bound."""
    rng, rows = random.Random(4), []
    for _ in range(12):
        base = made_up(rng, rng.choice([60, 150, 300]))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            if rng.random() < 0.3:
                base = copy
            rows.append((len(rows) * 3 % 301, " ".join(copy).replace("w1 ", "W1\t")))
    rows += [(400, None), (401, " \n"), (402, "two words"), (403, "Two  words"), (404, "two words more"), (405, "É a b c d e"), (406, "é a b c d e")]
    got = {r.doc_id: r for r in near_duplicates(docs(spark, rows), block_rows=40).collect()}
    for i, (size, low) in brute_components(rows).items():
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (size, low, i == low), i


def test_repeated_passages_stay_once(spark):
    rng = random.Random(9)
    passage = " ".join(made_up(rng, 60))
    verse = "\n".join(" ".join(made_up(rng, 15)) for _ in range(5))
    own = [" ".join(made_up(rng, 30)) for _ in range(8)]
    rows = [
        (5, f"Heading\n{own[0]}\n{passage}\n{own[1]}"),
        (3, f"Heading\n{own[2]}\n{passage}"),
        (8, f"{verse}\n{own[3]}"),
        (9, f"{own[4]}\nshort\n{verse}\n{own[5]}"),
        (10, f"{verse}\n{own[3]}"),
        (11, None), (12, ""), (13, own[6]), (None, f"{passage}\n{own[7]}"),
    ]
    got = {r.doc_id: r for r in remove_repeated_passages(docs(spark, rows)).collect()}
    assert got[5].text == f"Heading\n{own[0]}\n{own[1]}" and got[3].text == rows[1][1]
    assert got[8].text == rows[2][1] and got[9].text == f"{own[4]}\nshort\n{own[5]}"
    assert 10 not in got, "nothing is left of a whole copy"
    assert got[11].text is None and got[12].text == "" and got[13].text == own[6] and got[None].text == own[7]
    assert tuple(got[13])[2:] == ("x", 1, "y", 2, 3)


def test_repeated_passages_are_cut_by_one_worker_per_task(spark):
    rest = remove_repeated_passages(docs(spark, [(1, "a text"), (2, None)]))
    assert rest._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_passages_of_short_lines_and_paragraphs_are_found_whole(spark):
    """Lines of 10 words between any neighbours, and two paragraphs of 40 words with a blank line between them."""
    rng, rows, want = random.Random(10), [], {}
    for k in range(0, 80, 2):
        lines = [" ".join(made_up(rng, 10)) for _ in range(6)] if k % 4 else [" ".join(made_up(rng, 40)), "", " ".join(made_up(rng, 40))]
        for i in (k, k + 1):
            before, after = [" ".join(made_up(rng, rng.choice([3, 10, 30]))) for _ in range(2)]
            rows.append((i, "\n".join([before, *lines, after])))
            want[i] = f"{before}\n{after}" if i > k else rows[-1][1]
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs(spark, rows)).collect()} == want


def test_the_first_copy_of_a_refrain_stays_whole(spark):
    refrain = "ten words make up this line that comes again often"
    got = remove_repeated_passages(docs(spark, [(1, "\n".join([refrain] * 12)), (2, "\n".join([refrain] * 4))])).collect()
    assert {r.doc_id: r.text for r in got} == {1: "\n".join([refrain] * 5), 2: "\n".join([refrain] * 4)}


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(12)
    passage, *own = ["\n".join(" ".join(made_up(rng, 20)) for _ in range(4)) for _ in range(5)]
    rows = [(1, passage), (None, f"{passage}\n{own[0]}"), (None, own[1]), (7, f"{passage}\n{own[2]}"), (7, own[3])]
    got = remove_repeated_passages(docs(spark, rows)).collect()
    assert sorted(r.text for r in got) == sorted([passage, *own])


def test_near_copies_of_one_template_in_many_blocks(spark):
    rng = random.Random(2)
    base = made_up(rng, 400)
    rows = []
    for i in range(300):
        copy = list(base)
        copy[rng.randrange(400)] = f"own{i}"
        rows.append((i, " ".join(copy)))
    result = near_duplicates(docs(spark, rows).repartition(5), block_rows=50)
    assert result.agg(F.countDistinct("component_id"), F.min("component_id"), F.count_if("kept")).first() == (1, 0, 1)


def test_components_of_a_star_and_a_long_chain(spark):
    star = [(1_000, i) for i in range(1_001, 3_000)]
    chain = [(i + 1, i) for i in range(5_000, 5_200)]
    links = spark.createDataFrame(star + chain + star[:5] + [(7, 7)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 1_000 for i in range(1_000, 3_000)} | {i: 5_000 for i in range(5_000, 5_201)}


def test_texts_under_one_id_share_their_links(spark):
    words = [f"w{i}" for i in range(200)]
    first, second = " ".join(words), " ".join(reversed(words))
    rows = [(1, first + " x"), (2, second + " x"), (5, first), (5, second), (5, second), (9, "other words")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(1, 1, True), (2, 1, False)] + [(5, 1, False)] * 3 + [(9, 9, True)]


def test_batches_are_read_in_parts_of_bounded_text():
    texts = ["é" * 40] * 25 + [""] * 3 + ["x" * 500, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    parts = list(batch_parts(batch, 100))
    assert [row for p in parts for row in p.to_pylist()] == batch.to_pylist()
    assert all(sum(map(len, p.column(1).to_pylist()[:-1])) < 100 for p in parts)
    assert list(batch_parts(batch.slice(0, 0))) == []
