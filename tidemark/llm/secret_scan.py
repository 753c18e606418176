"""Credentials in text: known shapes, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import computed_once

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

# Looking at the first letter, or back at the character before a run, skips most positions at once.
ASSIGN = r"""(?=[PpSsTtAa])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: More bits than any window has: numbers are never secrets by themselves.
NEVER = 99.0

#: Character classes of candidate strings, narrowest first, and the bits per character that a random window exceeds.
#: Long words reach 3.83 bits, so strings without digits have to exceed that.
CLASSES = ((r"^[0-9]+$", NEVER), (r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 3.85), (r"^[A-Za-z0-9]+$", 3.5), (r"[0-9]", 3.6), (r"", 3.9))

#: Harmless strings that look random: UUIDs, dates with times, and sample keys of manuals.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-][0-9-]+Z?$",
    r"(?i)example|sample|placeholder",
)


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their place: array of (start, end, value), in code points.

    The pieces between the matches give the distance from one to the next.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(acc, x):
        start = acc["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    steps = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("value"))
    folded = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(F.size(whole) > 0, folded).otherwise(none)


def _random_part(value: Column, bits: Column, window: int) -> Column:
    """First and last position of the windows of a string whose entropy reaches ``bits``; (0, 0) if none does.

    With f(c) = c log2 c, a window of w characters has the entropy
    log2 w - sum(f) / w.  The count of every character travels along with the
    window, as one letter of a string (A for none).  A move changes the counts of the
    character that leaves and of the one that enters, and their terms of the sum.
    """
    f = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])

    def slot(i):
        return F.ascii(F.substring(value, i, 1)) - (ord("+") - 1)  # + has the lowest code of a candidate's characters

    def count(counts, at):
        return F.ascii(F.substring(counts, at, 1)) - ord("A")

    def counted(acc, at, by):
        n = count(acc["counts"], at)
        return F.struct(
            (acc["total"] + F.get(f, n + by) - F.get(f, n)).alias("total"),
            F.overlay(acc["counts"], F.char(n + by + ord("A")), at, F.lit(1)).alias("counts"))

    def step(acc, i):
        """Judges the window that ends before character i, then moves it there."""
        high = (i > window) & (F.lit(math.log2(window)) - acc["at"]["total"] / window >= bits)
        left = F.when(i > window, counted(acc["at"], slot(i - window), -1)).otherwise(acc["at"])
        return F.struct(
            F.when(i <= F.length(value), counted(left, slot(i), 1)).otherwise(acc["at"]).alias("at"),
            F.when(high & (acc["last"] == 0), i - 1 - window).otherwise(acc["first"]).alias("first"),
            F.when(high, i - 1).otherwise(acc["last"]).alias("last"),
        )

    empty = F.struct(F.lit(0.0).alias("total"), F.lit("A" * (ord("z") - ord("+") + 1)).alias("counts"))
    start = F.struct(empty.alias("at"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) + 1), start, step, lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last")))


def _within(candidates: str, pattern: str) -> Column:
    """Matches of a pattern inside located strings, placed in the whole text."""
    return F.flatten(F.transform(candidates, lambda c: F.transform(_matches(c["value"], pattern), lambda s: F.struct(
        (c["start"] + s["start"]).alias("start"), (c["start"] + s["end"]).alias("end"), s["value"].alias("value")))))


def _uncovered(candidate: Column, known: Column) -> Column:
    """The parts of a located string between the known spans that reach into it."""
    over = F.array_sort(F.filter(known, lambda k: (k["start"] < candidate["end"]) & (candidate["start"] < k["end"])))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def with_gap(acc, end):
        gap = F.struct(acc["at"].alias("start"), end.alias("end"))
        return F.when(acc["at"] < end, F.array_append(acc["gaps"], gap)).otherwise(acc["gaps"])

    gaps = F.aggregate(
        over, F.struct(candidate["start"].alias("at"), none.alias("gaps")),
        lambda acc, k: F.struct(F.greatest(acc["at"], k["end"]).alias("at"), with_gap(acc, k["start"]).alias("gaps")),
        lambda acc: with_gap(acc, candidate["end"]))
    return F.transform(gaps, lambda g: F.struct(g["start"].alias("start"), g["end"].alias("end"), F.substring(
        candidate["value"], g["start"] - candidate["start"] + 1, g["end"] - g["start"]).alias("value")))


def _named(spans: Column, no: int) -> Column:
    """Spans with the number and name of their kind, in the order in which they are sorted."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(no).alias("kind_no"), s["end"].alias("end"), F.lit(KINDS[no]).alias("kind"), s["value"].alias("value")))


def _least_bits(value: Column) -> Column:
    """The bits per character that a string's class asks for."""
    level = F.lit(NEVER)
    for pattern, least in reversed(CLASSES):
        level = F.when(value.rlike(pattern), F.lit(least)).otherwise(level)
    return level


def _harmless(value: Column, allowed: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [value.rlike(pattern) for pattern in allowed], F.lit(False))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every document's likely credentials: id and ``secrets``, an array of (start, kind_no, end, kind, value).

    Three kinds have a known shape: ``assign`` (a value of six characters or
    more given to a password, secret, token or key), ``access`` (access key
    ids) and ``hex`` (24 or more lower-case hexadecimal digits).  The kind
    ``entropy`` adds the random-looking part of other long strings: a window
    slides over each candidate, and the part counts where the window's Shannon
    entropy reaches the bound for the string's character class.  Strings that
    fit a pattern of ``allowed`` are not added, and what a span of another kind
    covers is left out of its string.

    Positions count code points, ends are exclusive, and spans are ordered by
    start and kind.  A null text counts as empty.  Repeated rows are kept;
    other columns are not read; an empty input gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = computed_once(docs.select(F.col(id_col).alias("_id"), text.alias("_text")), ["_id"], {
        "assign": F.filter(_matches(F.col("_text"), ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6),
        "candidates": _matches(F.col("_text"), CANDIDATE),
    })
    # Access ids and hexadecimal runs lie within one candidate each, so only those are searched.
    known = computed_once(found, ["_id", "candidates"], {
        "known": F.concat(_named(F.col("assign"), 0), _named(_within("candidates", ACCESS), 1), _named(_within("candidates", HEX), 2)),
    })
    parts = F.flatten(F.transform("candidates", lambda c: _uncovered(c, F.col("known"))))
    fresh = F.filter(parts, lambda c: (F.length(c["value"]) >= window) & (_least_bits(c["value"]) < NEVER) & ~_harmless(c["value"], allowed))
    judged = computed_once(known, ["_id", "known"], {
        "judged": F.transform(fresh, lambda c: F.struct(
            c.alias("c"), _random_part(c["value"], _least_bits(c["value"]), window).alias("part"))),
    })
    random = F.transform(F.filter("judged", lambda j: j["part"]["last"] > 0), lambda j: F.struct(
        (j["c"]["start"] + j["part"]["first"]).alias("start"),
        (j["c"]["start"] + j["part"]["last"]).alias("end"),
        F.substring(j["c"]["value"], j["part"]["first"] + 1, j["part"]["last"] - j["part"]["first"]).alias("value"),
    ))
    return computed_once(judged.withColumnRenamed("_id", id_col), [id_col], {"secrets": F.array_sort(F.concat("known", _named(random, 3)))})
