"""Document rates that bring a corpus to target shares of its domains, by soft membership."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import stored


def _words(text_col: str) -> Column:
    """One row per word; a text without any gives an empty or null one."""
    return F.explode_outer(F.split(F.lower(F.trim(F.col(text_col))), r"\s+"))


def term_evidence(docs: DataFrame, labelled: DataFrame, domains: list[str], buckets: int, sample_rows: int) -> DataFrame:
    """For each word bucket, how much a word speaks for each domain: a log ratio to the mean over domains.

    Learned from at most ``sample_rows`` labelled documents, taken by the
    hash of their id, with one added to every count.
    """
    chosen = labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    words = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", _words("text").alias("word")).where("word <> ''")
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket")).agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)])
    totals = counts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))]).first()
    logs = [F.log((F.col(f"n{k}") + 1) / F.lit(float(totals[k] + buckets))) for k in range(len(domains))]
    mean = reduce(lambda a, b: a + b, logs) / len(domains)
    return counts.select("bucket", *[(x - mean).alias(f"e{k}") for k, x in enumerate(logs)])


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], buckets: int = 16_384,
                      sample_rows: int = 20_000, evidence_words: int = 10) -> DataFrame:
    """Each document's ``n_tokens`` and membership ``p0``, ``p1``, ... of the domains, which add up to 1.

    A naive Bayes classifier over hashed words.  Words of one text aren't
    independent, so all together count as ``evidence_words`` words at most;
    without that, memberships would all be 0 or 1.  A text without words
    belongs to all domains alike.
    """
    evidence = term_evidence(docs, labelled, domains, buckets, sample_rows)
    rows = docs.withColumn("row", F.monotonically_increasing_id())  # numbered before words make several rows of one
    words = rows.select("doc_id", "row", _words("text").alias("word")).select(
        "doc_id", "row", F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(buckets))).alias("bucket"))
    scored = words.join(F.broadcast(evidence), "bucket", "left").groupBy("row", "doc_id").agg(
        F.count("bucket").alias("n_tokens"), *[F.coalesce(F.sum(f"e{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains))])
    damping = F.least(F.lit(1.0), evidence_words / F.greatest(F.col("n_tokens"), F.lit(1)))
    highest = F.greatest(*[F.col(f"s{k}") for k in range(len(domains))], F.lit(-math.inf))
    raised = scored.select("doc_id", "n_tokens", *[F.exp((F.col(f"s{k}") - highest) * damping).alias(f"x{k}") for k in range(len(domains))])
    total = reduce(lambda a, b: a + b, [F.col(f"x{k}") for k in range(len(domains))])
    return raised.select("doc_id", "n_tokens", *[(F.col(f"x{k}") / total).alias(f"p{k}") for k in range(len(domains))])


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0, size: float | None = 1.0,
                 damping: float = 1e-3, tolerance: float = 2e-3) -> DataFrame:
    """How often to take each document so that the domains' expected tokens match the targets.

    ``targets`` gives each domain's wanted share of tokens and ``size`` the
    tokens of the mix relative to the input; None takes the smallest size at
    which no domain has to shrink.  ``labelled`` has ``doc_id`` and
    ``domain``.

    With memberships p, tokens n and rates r, the totals A_k = sum(r n p_k)
    are fitted to the targets by least squares.  Starting from 1, every rate
    follows its own gradient and is put back to ``least`` where it falls below.
    Errors are weighed by the inverse of the domains' common tokens
    sum(n p_j p_k), so a full step is always safe and rare domains take no more
    steps than others; ``damping`` holds back domains that hardly occur.  A step
    needs one sum per domain over all documents.  The last one moves no total
    by more than ``tolerance`` of its target.

    Returns ``doc_id``, ``n_tokens``, ``rate`` and ``membership`` (a map) for
    every row of ``docs``.  Null texts count as empty; empty texts have no
    tokens and belong to all domains alike.  Repeated rows get equal rates;
    null labels are left out; other columns are not read; an empty input gives
    no rows.
    """
    domains = sorted(targets)
    wanted = np.array([targets[d] / sum(targets.values()) for d in domains])
    members = stored(domain_posteriors(docs.select("doc_id", "text"), labelled, domains), "domain-memberships")
    p = [F.col(f"p{k}") for k in range(len(domains))]
    tokens = members.agg(F.sum("n_tokens")).first()[0] or 0
    share = F.col("n_tokens") / F.lit(float(tokens or 1))

    def totals(rate: Column, *more: Column) -> np.ndarray:
        return np.array(members.agg(*[F.sum(share * rate * x) for x in p], *[F.sum(share * x) for x in more]).first())

    rate = F.lit(1.0)
    if tokens:
        now, common = np.split(totals(rate, *[a * b for a in p for b in p]), [len(p)])
        wanted = wanted * (size or max(now / wanted))
        weights = np.linalg.inv(common.reshape(len(p), len(p)) + damping * np.diag(wanted))
        moved = np.inf
        while np.max(moved / wanted) > tolerance:
            slope = weights @ (now - wanted)
            step = reduce(lambda a, b: a + b, [x * float(v) for x, v in zip(p, slope, strict=True)])
            rate = F.greatest(F.lit(float(least)), rate - step)
            before, now = now, totals(rate)
            moved = np.abs(now - before)
    membership = F.create_map(*[x for d, q in zip(domains, p, strict=True) for x in (F.lit(d), q)])
    return members.select("doc_id", "n_tokens", rate.alias("rate"), membership.alias("membership"))


def mixed_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The documents, each as many times as its rate says.

    The whole part of a rate is the number of copies for certain; the rest is
    the chance of one more, drawn from the hash of the id, so that a rerun
    gives the same mix.
    """
    one = rates.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(F.max("rate").alias("_rate"))
    whole = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("doc")).join(one, "_id", "left")
    chance = F.pmod(F.xxhash64("_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.coalesce("_rate", F.lit(1.0)) + chance).cast("int")
    return whole.select("doc", times.alias("times")).where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")).select("doc.*")
