"""Jobs over the changed-key topic `sync_user_age`: ages from identity numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.age import age_from_id, age_outcome
from tidemark.operators.asof import cells_when
from tidemark.plans.messages import AS_OF
from tidemark.plans.sql_common import age_sql
from tidemark.sources.tables import read_table


def ages(messages: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """partition_id, msg_offset, id (the value unchanged), age."""
    return messages.select("partition_id", "msg_offset", F.col("value").alias("id")).withColumn(
        "age", age_from_id("id", as_of)
    )


def age_from_id_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    # Only the position and the key are needed, so only they are de-duplicated.
    keys = read_table(spark, data_dir, "age_messages").select("topic", "partition_id", "msg_offset", "value").distinct()
    return ages(keys, as_of)


AGE_FROM_ID_SQL = f"""SELECT partition_id, msg_offset, value AS id, {age_sql('value', 2026)} AS age
FROM (SELECT DISTINCT ON (partition_id, msg_offset) * FROM age_messages)"""


def invalid_age_ids(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    aged = age_from_id_job(spark, data_dir, as_of)
    return aged.groupBy(age_outcome("id", "age").alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


INVALID_AGE_IDS_SQL = f"""SELECT CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) <= 10 THEN 'short'
            WHEN age IS NULL THEN 'unparsable' WHEN age < 0 THEN 'future' ELSE 'ok' END AS outcome,
       count(*) AS messages
FROM ({AGE_FROM_ID_SQL}) GROUP BY ALL"""


def profile_when_age_derived(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every derived age with the user's table row as it stood when the key was published."""
    keys = read_table(spark, data_dir, "age_messages").select("partition_id", "msg_offset", F.col("value").alias("row_key"), "ts").distinct()
    rows = cells_when(keys, read_table(spark, data_dir, "table_cells"), read_table(spark, data_dir, "cell_mutations"))
    return rows.select(
        "partition_id", "msg_offset", F.col("row_key").alias("id"), age_from_id("row_key", as_of).alias("age"), "family", "qualifier", "value", "seq")


# Replays the log up to each message.
PROFILE_WHEN_AGE_DERIVED_SQL = f"""WITH m AS (SELECT DISTINCT partition_id, msg_offset, value AS id, ts FROM age_messages),
l AS (SELECT DISTINCT row_key, seq, op, family, qualifier, value, ts FROM cell_mutations
      UNION ALL SELECT row_key, seq, 'put', family, qualifier, value, TIMESTAMPTZ '2000-01-01 00:00:00+00' FROM table_cells),
c AS (SELECT m.partition_id, m.msg_offset, id, m.ts, family, qualifier, arg_max_null(l.value, (seq, l.value IS NOT NULL, l.value)) AS value, max(seq) AS seq
      FROM m JOIN l ON row_key = id AND l.ts <= m.ts WHERE op = 'put' GROUP BY ALL),
d AS (SELECT c.partition_id, c.msg_offset, c.family, c.qualifier, max(l.seq) AS masked
      FROM c JOIN l ON l.op = 'delete' AND l.row_key = c.id AND l.ts <= c.ts
        AND (l.family IS NULL OR (l.family = c.family AND (l.qualifier IS NULL OR l.qualifier = c.qualifier))) GROUP BY ALL),
live AS (SELECT c.* FROM c LEFT JOIN d ON d.partition_id = c.partition_id AND d.msg_offset = c.msg_offset
           AND d.family IS NOT DISTINCT FROM c.family AND d.qualifier IS NOT DISTINCT FROM c.qualifier WHERE masked IS NULL OR seq > masked)
SELECT m.partition_id, m.msg_offset, m.id, {age_sql('m.id', 2026)} AS age, family, qualifier, value, seq
FROM m LEFT JOIN live USING (partition_id, msg_offset)"""
