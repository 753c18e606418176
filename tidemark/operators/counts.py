"""Word counts over lines and value counts over queued integer datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to_seconds
from tidemark.functions.words import tokens


def split_words(lines: DataFrame, line_col: str = "value", keep=("partition_id", "msg_offset")) -> DataFrame:
    """One row per token: the kept columns, pos (0-based) and word."""
    return lines.filter(F.col(line_col).isNotNull()).select(
        *keep, F.posexplode(tokens(line_col)).alias("pos", "word")
    )


def word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Occurrences of every token.  Partial aggregation pre-counts each map task."""
    words = lines.select(F.explode(tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_by_count(counts: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """The first `n` rows by count descending then key ascending, ranked from 1.

    The ordering window has no partition, but it runs after a `limit` that
    Catalyst turns into a per-task top-n, so only n rows per task meet.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_col)


def count_by_value(values: DataFrame, keys=("value",)) -> DataFrame:
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def with_trigger_start(datasets: DataFrame, seconds: int, ts_col: str = "queued_at", out: str = "batch_start") -> DataFrame:
    """Tag each row with the start of the trigger interval that picks it up."""
    return datasets.withColumn(out, floor_to_seconds(ts_col, seconds))
