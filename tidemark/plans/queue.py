"""Jobs over queued integer datasets: per-trigger batches and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import counts as K
from tidemark.sources.tables import read_table

TRIGGER_SECONDS = 3


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_batches")


def union_queued_batches(spark: SparkSession, data_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Every row tagged with the trigger that takes its dataset; duplicates kept."""
    tagged = K.with_trigger_start(_batches(spark, data_dir), trigger_seconds)
    return tagged.select("batch_start", "dataset_id", "value")


UNION_QUEUED_BATCHES_SQL = """SELECT make_timestamptz(CAST(floor(epoch_us(queued_at) / 3000000) * 3000000 AS BIGINT)) AS batch_start,
       dataset_id, value FROM int_batches"""


def count_by_value_per_batch(spark: SparkSession, data_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Counts per value within each trigger's batch; nothing carries over between batches."""
    return K.count_by_value(union_queued_batches(spark, data_dir, trigger_seconds), ("batch_start", "value"))


COUNT_BY_VALUE_PER_BATCH_SQL = f"""SELECT batch_start, value, count(*) AS count FROM ({UNION_QUEUED_BATCHES_SQL}) GROUP BY ALL"""


def count_by_value_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.count_by_value(_batches(spark, data_dir).select("value"))


COUNT_BY_VALUE_TOTAL_SQL = "SELECT value, count(*) AS count FROM int_batches GROUP BY ALL"
