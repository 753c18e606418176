"""Jobs over the `word_count` topic: tokens, counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import counts as K
from tidemark.plans.sql_common import WORD_TOKENS
from tidemark.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_feed")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.split_words(_feed(spark, data_dir))


SPLIT_WORDS_SQL = f"WITH {WORD_TOKENS} SELECT partition_id, msg_offset, pos, word FROM word_tokens"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.word_count(_feed(spark, data_dir))


WORD_COUNT_SQL = f"WITH {WORD_TOKENS} SELECT word, count(*) AS count FROM word_tokens GROUP BY ALL"


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return K.top_by_count(word_count(spark, data_dir), "word", "count", n)


TOP_WORDS_SQL = f"""WITH {WORD_TOKENS}, c AS (SELECT word, count(*) AS count FROM word_tokens GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY rank LIMIT 100"""


def sink_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A repeatable first `n` rows of the word counts: count descending, then word."""
    return K.top_by_count(word_count(spark, data_dir), "word", "count", n)


SINK_PREVIEW_SQL = TOP_WORDS_SQL.replace("LIMIT 100", "LIMIT 10")
