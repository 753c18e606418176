"""Topic messages: de-duplication, payload decoding, screening and cells.

A landed topic has columns topic, partition_id, msg_offset, msg_key, value,
ts.  Redelivered copies share (topic, partition_id, msg_offset) and are
identical, so a message is identified by that triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload as P

MESSAGE_KEY = ["topic", "partition_id", "msg_offset"]

# Reasons a payload is rejected, in the order they are tested.
REJECT_REASONS = ["empty", "malformed", "missing_field", "empty_key"]

# The user record's fields, and the keyed-table cell each one is written to.
USER_FIELDS = ["id", "name", "sex"]
USER_CELLS = [("cf1", "name", "name"), ("cf2", "sex", "sex")]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message.

    Redelivered copies share the message key and are identical in every
    column, so a whole-row `distinct` removes them.  It runs as a hash
    aggregate on the row itself, where de-duplicating on the key alone would
    need a sort-based aggregate carrying `first()` of every other column.
    """
    return messages.distinct()


def decode_json_records(messages: DataFrame, fields=USER_FIELDS) -> DataFrame:
    """Add `corrupt` and one string column per field from the JSON payload."""
    # The parse runs in a one-row generator: filters on the decoded fields can
    # then stop above it instead of being pushed down with the parse copied
    # into every predicate that reads a field.
    parsed = F.inline(F.array(F.struct(P.parse("value").alias("_v"), P.stripped("value").alias("_t"))))
    out = messages.select("*", parsed).withColumn("_blank", P.is_blank(F.col("_t")))
    out = out.withColumn("_object", ~F.col("_blank") & P.is_object(F.col("_t"), F.col("_v")))
    out = out.withColumn("corrupt", ~F.col("_blank") & ~F.col("_object"))
    for name in fields:
        out = out.withColumn(name, F.when(F.col("_object"), P.field(F.col("_v"), name, "value")))
    return out.drop("_v", "_t", "_object")


def screen_payloads(messages: DataFrame, fields=USER_FIELDS, key_field: str = "id") -> DataFrame:
    """Decode and give each message `valid` and the first `reason` that rejects it."""
    decoded = decode_json_records(messages, fields)
    missing = F.lit(False)
    for name in fields:
        missing = missing | F.col(name).isNull()
    reason = (
        F.when(F.col("_blank"), "empty")
        .when(F.col("corrupt"), "malformed")
        .when(missing, "missing_field")
        .when(F.col(key_field) == "", "empty_key")
    )
    return (
        decoded.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_blank")
    )


def valid_records(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("valid"))


def rejected_records(screened: DataFrame) -> DataFrame:
    return screened.filter(~F.col("valid"))


def records_to_cells(records: DataFrame, cells=USER_CELLS, key_field: str = "id") -> DataFrame:
    """Each record becomes one cell per mapped field under row key `key_field`."""
    args = ", ".join(f"'{fam}', '{qual}', `{src}`" for fam, qual, src in cells)
    base = records.drop("value", "family", "qualifier", "row_key").withColumn("row_key", F.col(key_field))
    return base.selectExpr(
        "*", f"stack({len(cells)}, {args}) AS (family, qualifier, value)"
    )


def latest_record_per_key(records: DataFrame, key_field: str = "id", fields=("name", "sex")) -> DataFrame:
    """Per key, the fields of its latest record by (ts, partition_id, msg_offset).

    `max_by` is a declarative aggregate, so each map task pre-aggregates its
    rows before the shuffle and a hot key costs one row per task.  Copies of a
    message carry the same ordering and values, so no de-duplication is needed.
    """
    order = F.struct("ts", "partition_id", "msg_offset")
    latest = F.max_by(F.struct(*fields), order)
    return records.groupBy(key_field).agg(latest.alias("_r")).select(key_field, *[F.col(f"_r.{f}").alias(f) for f in fields])
