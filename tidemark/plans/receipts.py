"""Following each user message from the topic to the keyed table and the index, by the receipts of both writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.messages import screened_fields
from tidemark.sources.tables import read_table

POSITION = ["partition_id", "msg_offset"]


def puts_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per put: position, write_id, when its message was read, and when put and index were written."""
    puts = read_table(spark, data_dir, "put_receipts").groupBy(*POSITION, "write_id").agg(
        F.min("read_at").alias("read_at"), F.min("written_at").alias("put_at"))
    indexed = read_table(spark, data_dir, "index_receipts").groupBy("write_id").agg(F.min("written_at").alias("index_at"))
    return puts.join(indexed, "write_id", "left")


def ingest_to_index_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microseconds from each message's producer time to its first read, put and index write."""
    messages = read_table(spark, data_dir, "user_messages").select(*POSITION, "ts").distinct()
    first = puts_with_index(spark, data_dir).groupBy(*POSITION).agg(*[F.min(c).alias(c) for c in ("read_at", "put_at", "index_at")])
    since = [(F.unix_micros(at) - F.unix_micros("ts")).alias(out) for at, out in (("read_at", "read_us"), ("put_at", "put_us"), ("index_at", "index_us"))]
    return messages.join(first, POSITION).select(*POSITION, "ts", *since)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages lost, written although rejected, written more than once or never indexed, and puts without a message."""
    messages = screened_fields(spark, data_dir, "valid").select(*POSITION, "valid")
    puts = puts_with_index(spark, data_dir).groupBy(*POSITION).agg(F.count("*").alias("puts"), F.count("index_at").alias("indexed"))
    both = messages.join(puts, POSITION, "full").withColumn("puts", F.coalesce("puts", F.lit(0)))
    written = F.col("puts") > 0
    problems = F.array_compact(F.array(
        F.when(F.col("valid") & ~written, "lost"),
        F.when(~F.col("valid") & written, "rejected_written"),
        F.when(F.col("valid").isNull(), "unknown_source"),
        F.when(F.col("puts") > 1, "repeated"),
        F.when(written & (F.col("indexed") == 0), "not_indexed"),
    ))
    return both.select(*POSITION, F.explode(problems).alias("problem"), "puts")


INGEST_TO_INDEX_LATENCY_SQL = """WITH m AS (SELECT DISTINCT partition_id, msg_offset, ts FROM user_messages)
SELECT m.partition_id, m.msg_offset, m.ts, min(epoch_us(p.read_at)) - epoch_us(m.ts) AS read_us,
       min(epoch_us(p.written_at)) - epoch_us(m.ts) AS put_us, min(epoch_us(i.written_at)) - epoch_us(m.ts) AS index_us
FROM m JOIN put_receipts p USING (partition_id, msg_offset) LEFT JOIN index_receipts i USING (write_id)
GROUP BY m.partition_id, m.msg_offset, m.ts"""
