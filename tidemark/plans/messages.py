"""Jobs over the `user` topic: decoding, screening, profiles and ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.functions.age import age_from_id
from tidemark.functions.time import floor_to_hour
from tidemark.operators import messages as M
from tidemark.plans.sql_common import CURRENT_PROFILES, SCREENED_USER_MESSAGES, age_sql
from tidemark.sources.tables import read_table

AS_OF = "2026-06-01"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_messages")


def screened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user messages with decoded fields, `valid` and `reason`."""
    return M.screen_payloads(M.distinct_messages(_messages(spark, data_dir)))


def screened_fields(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Screened user messages narrowed to topic, partition_id, msg_offset and `cols`, one row per message.

    Copies of a message are identical, so they decode alike: narrowing the
    decoded rows first and de-duplicating them gives the same rows as
    de-duplicating whole messages, while the shuffle carries a few short
    columns instead of every payload.  Jobs that keep every decoded field
    gain little from this and de-duplicate whole messages before parsing.
    """
    screened = M.screen_payloads(_messages(spark, data_dir))
    return screened.select("topic", "partition_id", "msg_offset", *cols).distinct()


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user messages.  Copies are kept: callers that count de-duplicate first."""
    return M.valid_records(M.screen_payloads(_messages(spark, data_dir)))


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = M.decode_json_records(M.distinct_messages(_messages(spark, data_dir)))
    return decoded.select("partition_id", "msg_offset", "id", "name", "sex", "corrupt")


DECODE_JSON_RECORDS_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT partition_id, msg_offset, id, name, sex, corrupt FROM screened"""


def screen_payloads(spark: SparkSession, data_dir: str, output_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Screened messages; valid records and rejects are also written apart, to `valid=true` and `valid=false` under `output_dir`.

    The folder must not exist yet.  Without `output_dir` a new folder under the session's checkpoint root is
    used.  In strict mode the first reject fails the job before any write.
    """
    from tidemark.session import work_dir

    out = output_dir or work_dir(spark, "screen_payloads")
    screened = screened_messages(spark, data_dir)
    return write_screened(screened, out, strict).select("partition_id", "msg_offset", "valid", "reason", "id", "name", "sex")


SCREEN_PAYLOADS_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT partition_id, msg_offset, valid, reason, id, name, sex FROM screened"""


def write_screened(screened: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write valid records and rejects to separate folders in one pass, and read both back.

    Rejects keep their key, raw value, reason and any fields that decoded.  In
    strict mode the first reject fails the batch before anything is written.
    """
    if strict:
        first = screened.filter(~F.col("valid")).select("partition_id", "msg_offset", "reason").first()
        if first is not None:
            raise ValueError(
                f"rejected payload at partition {first['partition_id']} offset {first['msg_offset']}: {first['reason']}"
            )
    raw = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("msg_key", "value")]
    rows = screened.select("topic", "partition_id", "msg_offset", "ts", *raw, "reason", "id", "name", "sex", "valid")
    rows.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return screened.sparkSession.read.schema(rows.schema).parquet(path)


def records_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = M.valid_records(screened_messages(spark, data_dir))
    return M.records_to_cells(valid).select("partition_id", "msg_offset", "row_key", "family", "qualifier", "value")


RECORDS_TO_CELLS_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT partition_id, msg_offset, id AS row_key, 'cf1' AS family, 'name' AS qualifier, name AS value FROM screened WHERE valid
UNION ALL
SELECT partition_id, msg_offset, id, 'cf2', 'sex', sex FROM screened WHERE valid"""


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = M.rejected_records(screened_fields(spark, data_dir, "valid", "reason"))
    return rejects.groupBy("partition_id", F.col("reason")).agg(F.count(F.lit(1)).alias("messages"))


REJECT_SUMMARY_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT partition_id, reason, count(*) AS messages FROM screened WHERE NOT valid GROUP BY ALL"""


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = M.valid_records(screened_fields(spark, data_dir, "valid", "msg_key", "id"))
    return valid.filter(F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("id"))).select(
        "partition_id", "msg_offset", "msg_key", "id"
    )


KEY_PAYLOAD_MISMATCH_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT partition_id, msg_offset, msg_key, id FROM screened
WHERE valid AND msg_key IS NOT NULL AND msg_key <> id"""


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level member names and JSON types of object payloads, with message counts."""
    msgs = M.distinct_messages(_messages(spark, data_dir)).select("value")
    parsed = msgs.select("value", F.inline(F.array(F.struct(P.parse("value").alias("_v"), P.stripped("value").alias("_t")))))
    parsed = parsed.filter(P.is_object(F.col("_t"), F.col("_v")))
    members = parsed.select(F.explode(F.variant_get("_v", "$", "map<string,variant>")).alias("field", "member"))
    typed = members.select("field", P.json_type(F.schema_of_variant("member")).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


PAYLOAD_SCHEMA_PROFILE_SQL = f"""WITH {SCREENED_USER_MESSAGES},
members AS (SELECT value, unnest(json_keys(value)) AS field FROM screened WHERE is_obj)
SELECT field, CASE json_type(json_extract(value, '$."' || field || '"'))
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages
FROM members GROUP BY ALL"""


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, name, sex from each id's latest valid message."""
    return M.latest_record_per_key(valid_messages(spark, data_dir))


def current_profiles_with_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each user's current profile with the age derived from the id."""
    return current_profiles(spark, data_dir).withColumn("age", age_from_id("id", as_of))


CURRENT_PROFILES_WITH_AGE_SQL = f"""WITH {SCREENED_USER_MESSAGES}, {CURRENT_PROFILES}
SELECT id, name, sex, {age_sql('id', 2026)} AS age FROM current_profiles"""


def age_histogram(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    profiles = current_profiles_with_age(spark, data_dir, as_of)
    return profiles.groupBy("age").agg(F.count(F.lit(1)).alias("users"))


AGE_HISTOGRAM_SQL = f"""WITH {SCREENED_USER_MESSAGES}, {CURRENT_PROFILES}
SELECT age, count(*) AS users FROM (SELECT {age_sql('id', 2026)} AS age FROM current_profiles) GROUP BY ALL"""


def profiles_json(profiles: DataFrame) -> DataFrame:
    """id and a JSON object with members id, name and sex."""
    return profiles.select("id", F.to_json(F.struct("id", "name", "sex")).alias("json"))


def export_profiles_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profiles written as JSON lines to `output_dir` (which must not exist yet; a new work folder by default), read back as id, json."""
    from tidemark.session import work_dir

    out = output_dir or work_dir(spark, "export_profiles_json")
    profiles_json(current_profiles(spark, data_dir)).select(F.col("json").alias("value")).write.mode("errorifexists").text(out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


def distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_messages(spark, data_dir)
    return valid.groupBy(floor_to_hour("ts").alias("hour")).agg(F.count_distinct("id").alias("users"))


DISTINCT_USERS_PER_HOUR_SQL = f"""WITH {SCREENED_USER_MESSAGES}
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT id) AS users FROM screened WHERE valid GROUP BY ALL"""


def ingest_volume_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Hours in which a user-topic partition's message volume leaves its normal range."""
    from tidemark.operators.anomalies import hourly_volume, volume_anomalies

    return volume_anomalies(hourly_volume(_messages(spark, data_dir)), threshold=threshold)


def reject_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected user messages per hour of producer time and reason, with their share of that hour's messages.

    One row per (hour, reason) with at least one reject: rejected, messages
    (all distinct messages of the hour) and share = rejected / messages.
    """
    screened = screened_fields(spark, data_dir, "ts", "valid", "reason")
    # One count per (hour, reason), valid messages under a null reason; the
    # hour's total is a window sum over those few rows, so the topic is read once.
    reason = F.when(~F.col("valid"), F.col("reason"))
    counts = screened.groupBy(floor_to_hour("ts").alias("hour"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rejected")
    )
    totals = counts.withColumn("messages", F.sum("rejected").over(Window.partitionBy("hour")))
    return totals.filter(F.col("reason").isNotNull()).select(
        "hour", "reason", "rejected", "messages", (F.col("rejected") / F.col("messages")).alias("share")
    )


REJECT_RATE_PER_HOUR_SQL = f"""WITH {SCREENED_USER_MESSAGES},
t AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS messages FROM screened GROUP BY ALL),
r AS (SELECT date_trunc('hour', ts) AS hour, reason, count(*) AS rejected FROM screened WHERE NOT valid GROUP BY ALL)
SELECT r.hour, r.reason, r.rejected, t.messages, r.rejected / t.messages AS share FROM r JOIN t USING (hour)"""
