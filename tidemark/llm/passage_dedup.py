"""Removal of passages that repeat across documents, by overlapping runs of lines."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import batch_parts


def line_runs(text: str, least_words: int) -> list[tuple[int, int, bytes]]:
    """The shortest runs of lines with ``least_words`` words or more: (first line, line after the last, digest) of each.

    One begins at every line and one ends there, as far as the text has words
    enough.  What a run holds depends on its own lines alone, so the runs of a
    passage are the same wherever it stands, and together they cover it from
    its first line to its last.  Blank lines don't count and don't matter.
    """
    lines = [(no, len(line.split()), blake2b(line.encode(), digest_size=16).digest())
             for no, line in enumerate(text.split("\n")) if line and not line.isspace()]
    runs, first, words = [], 0, 0

    def add(a: int, b: int) -> None:
        digest = blake2b(b"".join(line[2] for line in lines[a : b + 1]), digest_size=16).digest()
        runs.append((lines[a][0], lines[b][0] + 1, digest))

    for last, (_, n, _) in enumerate(lines):
        words += n
        if words < least_words and first:
            add(first - 1, last)
        while words >= least_words and first <= last:
            add(first, last)
            words -= lines[first][1]
            first += 1
    return runs


def without_lines(text: str, cuts: list[tuple[int, int]]) -> str:
    """The text without some ranges of lines, which may overlap."""
    lines, kept, at = text.split("\n"), [], 0
    for first, end in sorted(cuts):
        kept += lines[at:first]
        at = max(at, end)
    return "\n".join(kept + lines[at:])


def remove_repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             group_col: str | None = None) -> DataFrame:
    """The documents without passages that another document, or an earlier place, already holds.

    A passage is any run of whole lines with ``least_words`` words or more;
    blank lines within it don't count.  Runs are compared by a 128-bit
    cryptographic digest of their bytes.  Of equal ones the first stays: the
    one in the document of the smallest id, and there the first.  The others
    are cut out; shorter repeats, such as headings, stay.

    ``group_col`` names groups of near copies by the smallest id in each.  What
    only one group's members share stays in all of them, so that they are still
    alike when a later step keeps one; cut, the others would be left as scraps.

    All columns are returned with the text changed.  Documents left without
    any text were copies and are dropped.  Null and blank texts stay as they
    are.  A null id gives way to any other; rows that repeat an id with the
    same text are one document and stay alike, those with different texts are
    documents of their own.  An empty input gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(batch_parts, batches)):
            rows = [(*doc, *run) for *doc, text in zip(*[c.to_pylist() for c in batch.columns], strict=True)
                    for run in line_runs(text, least_words)]
            names = [*docs_read[:-1], "begin", "end", "run"]
            kinds = [*[pa.int64()] * len(docs_read[:-1]), pa.int32(), pa.int32(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    # Rows without an id, or with the same one, are told apart by a hash of their text.
    last = F.lit((1 << 63) - 1)
    key = F.coalesce(F.col(id_col).cast("long"), last)
    mark = F.xxhash64(text_col)
    team = [F.when(F.col(id_col).isNull(), mark).otherwise(F.coalesce(group_col, key)).alias("team")] if group_col else []
    texts = docs.select(*team, key.alias("id"), mark.alias("mark"), F.col(text_col).alias("text")).where(F.col("text").rlike(r"\S"))
    # The document that a group is named by comes first, as a later step keeps it.
    order = [(F.col("id") != F.col("team")).alias("copy"), "team"] if group_col else []
    place = F.struct(*order, "id", "mark", "begin", "end")
    docs_read = texts.columns
    runs = texts.mapInArrow(cut, "".join(f"{c} long, " for c in docs_read[:-1]) + "begin int, end int, run binary")
    groups = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = (F.col("id") == F.col("first.id")) & (F.col("mark") == F.col("first.mark"))
    taken = (place != F.col("first")) & (own | (F.col("team") != F.col("first.team"))) if group_col else place != F.col("first")
    # A run may overlap its first copy, which stays whole.
    begin = F.when(own, F.greatest("begin", "first.end")).otherwise(F.col("begin"))
    repeated = (
        runs.join(groups, "run").where(taken).groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark"))
        .agg(F.collect_set(F.struct(begin.alias("begin"), "end")).alias("_repeated"))
    )

    @F.pandas_udf("string")
    def rest(text, cuts):
        import pandas as pd

        return pd.Series([None if c is None else without_lines(t, [(x["begin"], x["end"]) for x in c])
                          for t, c in zip(text, cuts, strict=True)], dtype=object)

    # Otherwise Spark calls it once more for the filter below, in a second Python worker of each task.
    rest = rest.asNondeterministic()
    # The row travels as one column, so no name of its own can clash.
    whole = docs.select(key.alias("_id"), F.xxhash64(text_col).alias("_mark"), F.struct("*").alias("doc")).join(repeated, ["_id", "_mark"], "left")
    text, untouched = F.col("doc").getField(text_col), F.col("_repeated").isNull()
    changed = whole.select("doc", untouched.alias("untouched"), rest(F.when(~untouched, text), "_repeated").alias("rest"))
    left = F.when(F.col("untouched"), text).otherwise(F.col("rest"))
    return changed.where(F.col("untouched") | F.col("rest").rlike(r"\S")).select(F.col("doc").withField(f"`{text_col}`", left).alias("doc")).select("doc.*")
