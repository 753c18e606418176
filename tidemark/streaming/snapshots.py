"""Snapshots of the offset ledger, so that starting a group doesn't read its whole history.

A snapshot holds each partition's last commit before a moment.  It is made from
the snapshot before it and the commits since, and published with one rename: a
crash while it is written leaves the one before in force, and no position is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.offsets import LEDGER_KEY
from tidemark.sinks.files import batch_path, latest_batch, publish_batch, read_published

SAVED = "topic string, group_id string, partition_id int, next_offset long, batch_id long, committed_at timestamp"
_COLUMNS = [c.split()[0] for c in SAVED.split(", ")]


def _last_commits(commits: DataFrame) -> DataFrame:
    last = F.max(F.struct("committed_at", "batch_id", "next_offset")).alias("last")
    return commits.groupBy(*LEDGER_KEY).agg(last).select(*LEDGER_KEY, "last.next_offset", "last.batch_id", "last.committed_at")


def _saved(spark: SparkSession, root: str, micros: int | None) -> DataFrame:
    # The folder is named by the snapshot's moment, which stands in for a batch id.
    found = spark.createDataFrame([], SAVED) if micros is None else spark.read.schema(SAVED.replace("batch_id", "commit_batch")).parquet(batch_path(root, micros))
    return found.withColumnRenamed("commit_batch", "batch_id").select(*_COLUMNS)


def _since(ledger: DataFrame, micros: int | None) -> DataFrame:
    """Commits from a snapshot's moment on; the bound is a literal, so files of older commits are skipped."""
    fresh = ledger if micros is None else ledger.where(F.col("committed_at") >= F.timestamp_micros(F.lit(micros)))
    return fresh.withColumnRenamed("until_offset", "next_offset").select(*_COLUMNS)


def save(spark: SparkSession, ledger: DataFrame, root: str, at: Column) -> bool:
    """Save all positions committed before a moment; False if that snapshot is there already."""
    micros = spark.range(1).select(F.unix_micros(at)).first()[0]
    last = latest_batch(spark, root, before=micros)
    day = _since(ledger, last).where(F.col("committed_at") < F.timestamp_micros(F.lit(micros)))
    positions = _last_commits(_saved(spark, root, last).union(day))
    return publish_batch(positions.withColumnRenamed("batch_id", "commit_batch").coalesce(1), root, micros)


def positions(spark: SparkSession, ledger: DataFrame, root: str) -> DataFrame:
    """Next offset per topic, group and partition, from the latest snapshot and the commits since."""
    last = latest_batch(spark, root)
    return _last_commits(_saved(spark, root, last).union(_since(ledger, last))).select(*LEDGER_KEY, "next_offset")


def all_saved(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_at and the positions of every snapshot."""
    schema = spark.createDataFrame([], SAVED.replace("batch_id", "commit_batch")).schema
    return read_published(spark, root, schema).select(
        F.timestamp_micros("batch_id").alias("snapshot_at"), *LEDGER_KEY, "next_offset", F.col("commit_batch").alias("batch_id"))
