"""User messages consumed from a message broker, and their changed keys sent to one.

A broker delivers and takes records of bytes.  Anything with the three methods of
`Broker` can stand at either end; `KafkaBroker` is the real one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import messages as M
from tidemark.streaming import ledger as L
from tidemark.streaming import runner
from tidemark.streaming.feeds import resume_positions
from tidemark.streaming.topics import kafka_starting_offsets


class Broker(Protocol):
    def partitions(self, topic: str) -> list[int]:
        """All partitions that the topic has."""

    def read(self, spark: SparkSession, topic: str, starting_offsets: str) -> DataFrame:
        """A stream of key and value (bytes), topic, partition, offset and timestamp, from the offsets that a JSON text names."""

    def send(self, records: DataFrame, batch_id: int) -> None:
        """Deliver topic, key and value (bytes); other columns say where a record comes from."""


@dataclass
class KafkaBroker:
    """Kafka through Spark's connector, which has to be on the session's class path."""

    servers: str
    partition_counts: dict[str, int]

    def partitions(self, topic: str) -> list[int]:
        return list(range(self.partition_counts[topic]))

    def read(self, spark: SparkSession, topic: str, starting_offsets: str) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": topic, "startingOffsets": starting_offsets}
        return spark.readStream.format("kafka").options(**options).load()

    def send(self, records: DataFrame, batch_id: int) -> None:
        records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", self.servers).save()


def as_messages(records: DataFrame) -> DataFrame:
    """A broker's records with the columns of a landed topic; bytes that aren't UTF-8 are replaced."""
    def text(c: str):
        return F.make_valid_utf8(F.col(c).cast("string"))

    return records.select(
        "topic", F.col("partition").cast("int").alias("partition_id"), F.col("offset").cast("long").alias("msg_offset"),
        text("key").alias("msg_key"), text("value").alias("value"), F.col("timestamp").alias("ts"))


def changed_key_records(messages: DataFrame, topic: str) -> DataFrame:
    """One outgoing record per valid user message: the decoded id as bytes, without a key."""
    valid = M.valid_records(M.screen_payloads(M.distinct_messages(messages)))
    return valid.select(
        "partition_id", "msg_offset", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode("id", "UTF-8").alias("value"))


def start_relay(
    spark: SparkSession, source: Broker, target: Broker, base: str, prior_ledgers: list[DataFrame] | None = None, topic: str = "user",
    out_topic: str = "sync_user_age", group_id: str = "group1", trigger: dict | None = None,
) -> StreamingQuery:
    """Start sending the key of every valid user message on to another topic.

    A first start begins where the group's ledger says, named for every
    partition of the topic; ones without a position begin at the earliest record.
    Afterwards the checkpoint under `base` knows.  Positions are committed to
    the ledger under `base` once a batch's records are sent, so after a crash
    in between the broker may get that batch twice, but no record is lost.
    """
    checkpoint, ledger_dir = f"{base}/checkpoint", f"{base}/ledger"
    positions = resume_positions(spark, [*(prior_ledgers or []), L.read_ledger(spark, ledger_dir)], topic, group_id, checkpoint)
    starts = {r["partition_id"]: r["start_offset"] for r in positions.collect()} if positions else {}  # one row per partition
    stream = source.read(spark, topic, kafka_starting_offsets(topic, starts, source.partitions(topic)))

    def relay(records: DataFrame, batch_id: int) -> None:
        messages = as_messages(records).persist()
        try:
            target.send(changed_key_records(messages, out_topic), batch_id)
            L.commit(L.batch_ranges(messages), ledger_dir, group_id, batch_id)
        finally:
            messages.unpersist()

    return runner.start(stream, relay, checkpoint, trigger, outputs=[ledger_dir], wait=False)
