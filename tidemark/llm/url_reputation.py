"""URL filtering by explicit rules and, where none fits, by the host's reputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Second-level labels that registries hand out names under, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that covers the address, as a struct, or null.

    A rule covers its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three where the last but one is a registry's, as in ``co.uk``."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    under_registry = (n > 2) & (F.length(F.get(labels, n - 1)) == 2) & F.get(labels, n - 2).isin(*REGISTRY_LABELS)
    return F.when(under_registry, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _strength(found: Column, seen: Column, expected: Column) -> Column:
    """How many outcomes the parent's rate is worth, by moments of the beta-binomial over all children.

    The spread of the children's rates around the parent's beyond what
    binomial chance explains gives the intra-class correlation r; the prior
    weighs 1/r - 1 outcomes, kept between 1 and 1,000.
    """
    noise = F.sum(expected * (1 - expected))
    spread = F.sum(F.pow(found - seen * expected, 2) / seen)
    room = F.sum(expected * (1 - expected) * (seen - 1))
    r = F.when(room > 0, (spread - noise) / room).otherwise(F.lit(0.5))
    return F.greatest(F.lit(1.0), F.least(F.lit(1000.0), 1 / F.greatest(r, F.lit(1e-4)) - 1))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior rate of bad pages per host and its lower bound.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or null for unlabelled
    pages).  Rates shrink from the host to its registered domain, from there
    to the suffix, and from there to the overall rate.  How hard a level
    pulls is learned from the spread below it, so a host with few outcomes
    takes its neighbours' rate and one with many keeps its own.  The bound
    lies ``z`` posterior deviations below the mean.  Hosts without a labelled
    page get their parents' rate.
    """
    hosts = outcomes.groupBy("host").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("host_bad"), F.count("bad").cast("double").alias("host_seen")
    )
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    domains = hosts.groupBy("domain").agg(F.sum("host_bad").alias("domain_bad"), F.sum("host_seen").alias("domain_seen"))
    domains = domains.withColumn("suffix", F.regexp_extract("domain", r"\.(.*)$", 1))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_bad").alias("suffix_bad"), F.sum("domain_seen").alias("suffix_seen"))
    total = suffixes.agg(F.sum("suffix_bad"), F.sum("suffix_seen")).first()
    overall = (total[0] or 0.0) / total[1] if total[1] else 0.0

    rated, prior = suffixes, F.lit(overall)
    for level, finer in (("suffix", domains), ("domain", hosts), ("host", None)):
        bad, seen = F.col(f"{level}_bad"), F.col(f"{level}_seen")
        rated = rated.withColumn("prior", prior)
        weight = rated.where(seen > 0).agg(_strength(bad, seen, F.col("prior"))).first()[0] or 1.0
        rated = rated.withColumn("rate", (bad + weight * F.col("prior")) / (seen + weight))
        if finer is not None:
            rated, prior = finer.join(rated.select(level, F.col("rate").alias("parent_rate")), level), F.col("parent_rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("host_seen") + weight + 1))
    return rated.select("host", "rate", (F.col("rate") - z * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               cutoff: float = 0.5, z: float = 1.645) -> DataFrame:
    """Verdict for every url: the longest fitting rule's, else by the host's reputation.

    The rules' own decisions are the labelled outcomes: a page that a rule
    blocks counts against its host, any other page for it.  Where no rule
    fits, a url is blocked when the lower bound of its host's rate of blocked
    pages exceeds ``cutoff``.

    Null urls and urls without ``://`` have an empty host and path, and are
    judged as one nameless host.  Repeated rows each get a verdict; other
    columns are not read; an empty input gives no rows.
    """
    parts = pages.select(
        F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    bad = F.coalesce((F.col("found.verdict") == "block").cast("int"), F.lit(0))
    reputation = host_reputation(parts.select("host", bad.alias("bad")), z)
    by_host = F.when(F.col("bound") > cutoff, "block").otherwise("allow")
    return parts.join(reputation, "host", "left").select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_host).alias("verdict"),
        F.col("rate").alias("host_block_rate"),
    )
