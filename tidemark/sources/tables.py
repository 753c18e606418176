"""Landed tables kept as Parquet, one `<name>.parquet` per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_TABLES = {"user": "user_messages", "sync_user_age": "age_messages", "word_count": "word_feed"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
