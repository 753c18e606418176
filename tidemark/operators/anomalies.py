"""Hourly ingest volume per topic partition, and the hours that break its norm.

Each partition's normal volume is learned robustly from its own history: the
median of its hourly message counts and the median absolute deviation (MAD).
An hour is flagged when its count lies more than `threshold` scaled MADs from
the median.  Hours without any message between a partition's first and last
hour count as zero, so an outage shows up too.  Quantiles are approximate
(Greenwald-Khanna with a fine accuracy) and computed per partition from
hourly counts, never from raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to_hour

MAD_SCALE = 1.4826  # makes the MAD comparable to a standard deviation for normal data


def hourly_volume(messages: DataFrame, keys=("partition_id",)) -> DataFrame:
    """keys, hour, messages: distinct messages per hour, zero-filled between first and last hour."""
    distinct = messages.select("topic", *keys, "msg_offset", "ts").distinct()  # copies are identical
    counts = distinct.groupBy(*keys, floor_to_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    nxt = F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    # A row stands for its own hour and the silent hours up to the next row.
    upto = F.coalesce(nxt - one_hour, F.col("hour"))
    spans = counts.select(*keys, "hour", "messages", upto.alias("_upto"))
    filled = spans.select(*keys, "hour", "messages", F.explode(F.sequence("hour", "_upto", one_hour)).alias("_h"))
    return filled.select(
        *keys,
        F.col("_h").alias("hour"),
        F.when(F.col("_h") == F.col("hour"), F.col("messages")).otherwise(F.lit(0)).cast("bigint").alias("messages"),
    )


def volume_anomalies(volume: DataFrame, keys=("partition_id",), threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Hours whose volume deviates from the partition's median by more than `threshold` scaled MADs.

    Both medians are window aggregates over one partition's hourly rows, so
    they share the partitioning of the zero-filling step and add no shuffle.
    """
    whole = Window.partitionBy(*keys)
    dev = volume.withColumn("expected", F.percentile_approx("messages", 0.5, accuracy).over(whole)).withColumn(
        "_abs", F.abs(F.col("messages") - F.col("expected"))
    )
    scored = dev.withColumn("_mad", F.percentile_approx("_abs", 0.5, accuracy).over(whole)).withColumn(
        "score",
        F.when(F.col("_mad") > 0, F.col("_abs") / (F.lit(MAD_SCALE) * F.col("_mad")))
        .when(F.col("_abs") > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0)),
    )
    return scored.filter(F.col("score") > threshold).select(
        *keys, "hour", "messages", F.col("expected").cast("bigint").alias("expected"), "score"
    )
