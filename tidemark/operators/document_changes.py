"""What each document field held before every change, from the keyed table's mutation log.

A put replaces the fields it names; a delete of any scope removes the whole
document.  A value therefore lasts until the next put of its field or the next
delete of its key, whichever comes first.  Both are found by bounded ordered
scans, so one very busy key is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ordered
from tidemark.operators.cells import is_delete
from tidemark.operators.index import cells_to_document


def document_changes(log: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """doc_id, seq, action, field, old_value, old_seq, value: one row per field that a mutation changes.

    An upsert gives a row per field it sends, even if the value stays the same;
    a delete one per field the document held.  `old_seq` is null only where the
    field was absent.  A delete follows a put of the same seq.  Repeated rows,
    batches and late arrival don't matter.
    """
    puts = cells_to_document(log).select("row_key", "seq", "field", F.struct("value", "seq").alias("_put"), F.lit(None).cast("long").alias("_delete"))
    deletes = log.where(is_delete()).select("row_key", "seq").distinct().select(
        "row_key", "seq", F.lit(None).cast("string").alias("field"), F.lit(None).cast(puts.schema["_put"].dataType).alias("_put"), F.col("seq").alias("_delete"))
    events = ordered.materialize(puts.union(deletes).withColumn("_at", F.col("seq") * 2 + F.col("_delete").isNotNull().cast("int")))
    bucketed = ordered.with_order_buckets(events, ["row_key"], "_at", rows_per_bucket)
    lasting = ordered.suffix_min_after(bucketed, ["row_key"], "_at", "_delete", "_gone").where("_put IS NOT NULL").drop(ordered.BUCKET)
    lasting = ordered.materialize(lasting.select("row_key", "seq", "field", "_put", "_gone"))

    # Values that the same delete ends, or none does, replaced each other.
    life = ["row_key", "field", "_gone"]
    puts = ordered.previous_value(ordered.with_order_buckets(lasting, life, "seq", rows_per_bucket), life, ["seq"], "_put", "_old")
    upserts = puts.select(
        F.col("row_key").alias("doc_id"), "seq", F.lit("upsert").alias("action"), "field",
        F.col("_old.value").alias("old_value"), F.col("_old.seq").alias("old_seq"), "_put.value")
    last = lasting.where("_gone IS NOT NULL").groupBy(*life).agg(F.max_by("_put", "seq").alias("_old"))
    return upserts.union(last.select(
        "row_key", "_gone", F.lit("delete"), "field", "_old.value", "_old.seq", F.lit(None).cast("string")))
