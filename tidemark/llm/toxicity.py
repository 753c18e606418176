"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words.  The factorization machine also gives
every pair of terms a weight, the product of their factors, so an insult
next to a mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed
from tidemark.llm.shingles import text_blocks

#: Terms are whole words and their first so many bytes, which words of one stem share.
PREFIXES = (4, 5, 6, 7, 8)
BITS = 20
LONGEST_WORD = 24
BLOCK_CHARS = 500_000

_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def hashed_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term of every text, repeats included.

    Of a run longer than ``LONGEST_WORD`` bytes, as in text without spaces,
    every character begins a word of up to that length.
    """
    data = [t.lower().encode() for t in texts]
    text = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    inside = np.concatenate([[False], _WORD_BYTE[text]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2]
    long = length > LONGEST_WORD
    if long.any():
        ends = np.repeat((start + length)[long], length[long])
        at = ends - np.repeat(np.cumsum(length[long]), length[long]) + np.arange(len(ends))
        first = (text[at] & 0xC0) != 0x80
        start, length = np.concatenate([start[~long], at[first]]), np.concatenate([length[~long], (ends - at)[first]])
    owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), start, side="right")
    length = np.minimum(length, LONGEST_WORD)
    owners, terms = [], []

    def add(rows, values, size):
        owners.append(owner[rows])
        terms.append((((values + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))

    rows, value = np.arange(len(start)), np.full(len(start), 0xCBF29CE484222325, np.uint64)
    for size in range(1, LONGEST_WORD + 1):
        value = (value ^ text[start[rows] + size - 1]) * np.uint64(0x100000001B3)
        whole = length[rows] == size
        add(rows[whole], value[whole], 0)
        rows, value = rows[~whole], value[~whole]
        if size in PREFIXES:
            add(rows, value, size)
        if not len(rows):
            break
    return np.concatenate(owners), np.concatenate(terms)


@dataclass
class FactorizationMachine:
    """Weights of the terms in use; ``place`` maps a term's hash to its row, or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the label for each whole text."""
        n, used = len(texts), max(1, len(self.weights))
        owner, term = hashed_terms(texts)
        row = self.place[term]
        hits = np.unique(owner[row >= 0] * used + row[row >= 0])
        owner, row = hits // used, hits % used
        total = self.bias + np.bincount(owner, self.weights[row], n)
        for factor in self.factors.T:
            total += 0.5 * (np.bincount(owner, factor[row], n) ** 2 - np.bincount(owner, factor[row] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_machine(rows: list[tuple[int, list[int]]], terms: list[int], rank: int = 8, epochs: int = 40, rate: float = 0.02,
                decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fits label and term rows by Adam on the logistic loss.  Without both labels the score is constant."""
    place = np.full(1 << BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    labels = np.array([label for label, _ in rows], np.float32)
    share = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.001
    rng = np.random.default_rng(seed)
    bias = np.array([np.log(share / (1 - share))], np.float32)
    weights = np.zeros(len(terms), np.float32)
    factors = rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32)
    if not len(terms) or labels.min() == labels.max():
        return FactorizationMachine(place, float(bias[0]), weights * 0, factors * 0)
    hits = [place[np.array(t, np.int64)] for _, t in rows]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (bias, weights, factors)]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 512)):
            x = np.zeros((len(batch), len(terms)), np.float32)
            for i, r in enumerate(batch):
                x[i, hits[r]] = 1
            sums = x @ factors
            out = bias + x @ weights + 0.5 * ((sums**2).sum(1) - x @ (factors**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[batch]) / len(batch)
            back = x.T @ error
            slopes = (error.sum(keepdims=True), back + decay * weights, x.T @ (error[:, None] * sums) - factors * back[:, None] + decay * factors)
            step += 1
            for p, g, m in zip((bias, weights, factors), slopes, moments, strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                p -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(place, float(bias[0]), weights, factors)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = 20_000, n_terms: int = 2_048, least_rows: int = 3) -> FactorizationMachine:
    """Learns from at most ``sample_rows`` labelled documents, taken by the hash of their id.

    Of the terms found in ``least_rows`` documents or more, the ``n_terms``
    whose share of positive documents differs most from the average, in
    standard errors, are used.  Null ids and labels are left out; an id
    labelled more than once takes its highest label.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    )

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_blocks(texts, BLOCK_CHARS):
                owner, term = hashed_terms(texts[a:b])
                pairs = np.unique(owner.astype(np.int64) << BITS | term)
                ends = np.searchsorted(pairs, np.arange(b - a + 1, dtype=np.int64) << BITS)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], names=["label", "terms"])

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = checkpointed(
        texts.join(F.broadcast(chosen), "_id").select("_label", "_text").mapInArrow(terms_of, "label int, terms array<int>")
    )
    n, positive = rows.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    expected = F.col("n") * positive
    terms = (
        rows.select("label", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).where(F.col("n") >= least_rows)
        .orderBy(F.desc(F.abs(F.col("hits") - expected) / F.sqrt(expected * (1 - positive) + 1e-9)), "term").limit(n_terms)
    )
    used = [r.term for r in terms.select("term").collect()]
    known = F.array_intersect("terms", F.array(*map(F.lit, used)) if used else F.array().cast("array<int>"))
    return fit_machine([(r.label, r.terms) for r in rows.select("label", known.alias("terms")).collect()], used)


def score_column(machine: FactorizationMachine, text: Column) -> Column:
    """The machine's score of a text column; a null text counts as empty."""
    shared = SparkContext.getOrCreate().broadcast(machine)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        texts = texts.tolist()
        return pd.Series(np.concatenate([shared.value.score(texts[a:b]) for a, b in text_blocks(texts, BLOCK_CHARS)] or [np.zeros(0)]))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id and ``score``, the probability of the label.

    Whole texts are scored and nothing else is looked at.  A null text counts
    as empty and gets the score of a text without known terms.  Repeated rows
    are kept; other columns are not read; an empty input gives no rows.
    """
    return docs.select(id_col, score_column(machine, F.col(text_col)).alias("score"))
