"""The keyed table's rows as they stood at given moments, one per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ordered
from tidemark.operators.cells import CELL, is_delete, is_put, snapshot_as_puts


def cells_when(moments: DataFrame, snapshot: DataFrame, log: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Live cells of each moment's row at its time: the columns of `moments`, then family, qualifier, value and seq.

    `moments` has row_key, ts and columns that tell its rows apart; no two rows
    may be equal.  A moment sees the snapshot and every mutation whose ts is not
    after its own.  One without a live cell, or with a null key, gives one row
    with nulls.

    Moments and mutations are laid in one order for each cell of their key, and
    each moment takes the last mutation before it.  So the rows grow with a
    key's cells, never with its moments times its mutations, and busy cells are
    cut into ranges of time.
    """
    columns = ["row_key", "seq", "op", "family", "qualifier", "value"]
    early = snapshot_as_puts(snapshot).select(*columns, F.lit(0).cast("long").alias("_at"))
    changes = early.union(log.select(*columns, (2 * F.unix_micros("ts")).alias("_at"))).distinct()
    mutation = F.struct("seq", is_delete().alias("deleted"), F.col("value").isNotNull().alias("filled"), "value").alias("_mutation")
    cells = changes.where(is_put()).select(*CELL).distinct()
    puts = changes.where(is_put()).select(*CELL, "_at", mutation)
    deletes = changes.where(is_delete()).select("row_key", F.col("family").alias("_family"), F.col("qualifier").alias("_qualifier"), "_at", mutation)
    covered = "_family IS NULL OR (_family = family AND (_qualifier IS NULL OR _qualifier = qualifier))"
    deletes = deletes.join(cells, "row_key").where(covered).select(*CELL, "_at", "_mutation")

    moment = F.struct(*moments.columns).alias("_moment")
    asked = moments.select("row_key", (2 * F.unix_micros("ts") + 1).alias("_at"), moment).join(cells, "row_key")
    events = puts.union(deletes).withColumn("_moment", F.lit(None).cast(asked.schema["_moment"].dataType)).unionByName(asked, allowMissingColumns=True)
    bucketed = ordered.with_order_buckets(ordered.materialize(events), CELL, "_at", rows_per_bucket)
    last = ordered.prefix_max_before(bucketed, CELL, "_at", "_mutation", "_last")
    live = last.where("_moment IS NOT NULL AND NOT _last.deleted").select("_moment", "family", "qualifier", "_last.value", "_last.seq")
    return moments.select(moment).join(live, "_moment", "left").select("_moment.*", "family", "qualifier", "value", "seq")
