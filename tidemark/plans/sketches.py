"""Approximate answers in one pass with bounded memory per task.

Distinct counts use HyperLogLog sketches (exact while a sketch is still in
its small-set mode), heavy hitters use frequent-items sketches, and
quantiles use Greenwald-Khanna summaries.  All are mergeable aggregates, so
they partially aggregate before the shuffle and a hot key adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to_hour
from tidemark.functions.words import tokens
from tidemark.operators import messages as M
from tidemark.plans.messages import AS_OF, current_profiles_with_age, screened_fields, valid_messages
from tidemark.sources.tables import read_table

HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error
MERGE_GROUPS = 64
TRACKED_ITEMS = 20_000  # frequent-items map size: error about 3.5 / 16384 of the total


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    valid = valid_messages(spark, data_dir)
    sketches = valid.groupBy(floor_to_hour("ts").alias("hour")).agg(F.hll_sketch_agg("id", lg_k).alias("_s"))
    return sketches.select("hour", F.hll_sketch_estimate("_s").cast("bigint").alias("users"))


def heavy_hitters(items: DataFrame, item: str, min_share: float, max_rows: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Items whose estimated share reaches `min_share`, with estimated count and total.

    The frequent-items sketch over-estimates by at most a few thousandths of
    the total, so a threshold between the required share and the share that
    must be left out separates the two.
    """
    # Every map task has a sketch of its own; they merge in groups first, so no task gets them all.
    groups = items.select(item, (F.spark_partition_id() % MERGE_GROUPS).alias("_group")).groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k_accumulate(`{item}`, {tracked})").alias("_s")
    )
    agg = groups.agg(F.sum("_n").alias("_n"), F.expr(f"approx_top_k_estimate(approx_top_k_combine(_s, {tracked}), {max_rows})").alias("_top"))
    top = agg.select("_n", F.explode("_top").alias("_t"))
    return top.select(
        F.col("_t.item").alias(item), F.col("_t.count").cast("bigint").alias("count_estimate"), F.col("_n").alias("total")
    ).filter(F.col("count_estimate") >= F.col("total") * min_share)


def approx_top_words(spark: SparkSession, data_dir: str, min_share: float = 0.0075, n: int = 100) -> DataFrame:
    feed = read_table(spark, data_dir, "word_feed")
    words = feed.select(F.explode(tokens("value")).alias("word"))
    return heavy_hitters(words, "word", min_share, n).select("word", "count_estimate")


def approx_heavy_hitter_keys(spark: SparkSession, data_dir: str, min_share: float = 0.0075) -> DataFrame:
    valid = M.valid_records(screened_fields(spark, data_dir, "valid", "id")).select("id")
    hits = heavy_hitters(valid, "id", min_share, 200)
    return hits.select("id", (F.col("count_estimate") / F.col("total")).alias("share_estimate"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_age_quantiles(spark: SparkSession, data_dir: str, as_of: str = AS_OF, accuracy: int = 10_000) -> DataFrame:
    ages = current_profiles_with_age(spark, data_dir, as_of).filter(F.col("age").isNotNull())
    qs = ages.agg(F.percentile_approx("age", list(QUANTILES), accuracy).alias("_a"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_a").alias("age"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.age").cast("int").alias("age"))
