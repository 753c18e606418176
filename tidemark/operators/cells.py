"""State of the keyed wide-column table, replayed from its mutation log.

The log (`row_key, seq, op, family, qualifier, value, ...`) holds one row per
cell of a put and one row per delete.  All rows of a mutation share
(row_key, seq) and `seq` orders mutations; the batch a mutation arrived in
never matters.  A delete masks the put cells of its key that it covers and
that are older: a row delete (family and qualifier null) covers every cell, a
family delete (qualifier null) that family, a column delete one cell.

Cells are identified by (row_key, family, qualifier) even where the log
leaves family or qualifier null; a put's value is taken as written, null
included.  A delete's scope comes from its nulls alone.  Should one mutation
write a cell twice with different values, `value_rank` picks one the same
way everywhere: a non-null value over null, then the greater value.

Every result is built from aggregates keyed by cell, family or row key, each
with map-side partial aggregation, so a hot row key costs one partial row per
task rather than one oversized task.  Identical copies of a mutation do not
change a max, so no de-duplication pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_timestamp

CELL = ["row_key", "family", "qualifier"]



def value_rank(*order: str):
    """Ordering that picks one value deterministically: `order` first (nulls lowest),
    then a non-null value over null, then the greater value."""
    parts = []
    for name in order:
        parts += [F.col(name).isNotNull(), F.col(name)]
    return F.struct(*parts, F.col("value").isNotNull(), F.col("value"))


def is_put():
    return F.col("op") == "put"


def is_delete():
    return F.col("op") == "delete"


def is_row_delete():
    return is_delete() & F.col("family").isNull()


def is_family_delete():
    return is_delete() & F.col("family").isNotNull() & F.col("qualifier").isNull()


def is_column_delete():
    return is_delete() & F.col("family").isNotNull() & F.col("qualifier").isNotNull()


def cell_marks(log: DataFrame, parts: Sequence[str] = (), *also: Column) -> DataFrame:
    """Per (row_key, family, qualifier): the latest put (value, seq) and the newest delete of each scope.

    A column delete lands on its cell (col_del), a family delete on
    (row_key, family, null) as _fam, and a row delete on (row_key, null, ...)
    as _row.  One aggregation reads the log once and pre-aggregates in every
    map task, so a hot key costs one partial row per cell and task.

    `parts` names columns that follow from the row key.  Rows already dealt out
    by them are not shuffled again.  `also` adds aggregates of one's own.
    """
    return log.groupBy(*parts, *CELL).agg(
        F.max_by("value", F.when(is_put(), value_rank("seq"))).alias("value"),
        F.max(F.when(is_put(), F.col("seq"))).alias("seq"),
        F.max(F.when(is_column_delete(), F.col("seq"))).alias("col_del"),
        F.max(F.when(is_family_delete(), F.col("seq"))).alias("_fam"),
        F.max(F.when(is_row_delete(), F.col("seq"))).alias("_row"),
        *also,
    )


def spread_deletes(marks: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """`cell_marks` with the newest delete of each cell's row (row_del) and family (fam_del).

    Two windows spread the family and row deletes over the key's cells;
    they run over one row per cell, so a hot key costs as many rows as it
    has columns, not mutations.  The window over row_key comes first, so its
    shuffle also serves the window over (row_key, family).  `parts` as in `cell_marks`.
    """
    with_rows = marks.withColumn("row_del", F.max("_row").over(Window.partitionBy(*parts, "row_key")))
    return with_rows.withColumn("fam_del", F.max("_fam").over(Window.partitionBy(*parts, "row_key", "family")))


def is_live() -> Column:
    """Whether no delete masks the latest put of a cell with its spread deletes."""
    masked = F.greatest("col_del", "fam_del", "row_del")  # greatest skips nulls
    return F.col("seq").isNotNull() & (masked.isNull() | (F.col("seq") > masked))


def live_cells(marks: DataFrame) -> DataFrame:
    """Cells of `cell_marks` whose latest put no delete masks: row_key, family, qualifier, value, seq."""
    return spread_deletes(marks).filter(is_live()).select(*CELL, "value", "seq")


def needed_mutations() -> Column:
    """Of a cell with its spread deletes: the live put, and each delete that no newer delete covers whole.

    An array with nulls for what isn't needed.  Dropping these after the array is
    taken apart is much faster than taking them out of it.
    """
    def row(kept, op: str, seq: str, value=None):
        value = F.lit(None).cast("string") if value is None else F.col(value)
        return F.when(kept, F.struct(F.lit(op).alias("op"), F.col(seq).alias("seq"), value.alias("value")))

    def newest(own: str, *wider: str):
        return F.col(own).isNotNull() & (F.col(own) >= F.greatest(F.col(own), *map(F.col, wider)))

    return F.array(
        row(is_live(), "put", "seq", "value"), row(newest("col_del", "fam_del", "row_del"), "delete", "col_del"),
        row(newest("_fam", "row_del"), "delete", "_fam"), row(F.col("_row") == F.col("row_del"), "delete", "_row"),
    )


def compacted_log(log: DataFrame) -> DataFrame:
    """The mutations that still matter: live puts, and deletes that no newer delete covers whole.

    Table and index come out the same from the result as from the full log,
    also after more mutations are added to both.
    """
    rows = spread_deletes(cell_marks(log)).select(*CELL, F.explode(needed_mutations()).alias("_m"))
    return rows.where("_m IS NOT NULL").select("row_key", "_m.seq", "_m.op", "family", "qualifier", "_m.value")


def latest_row_state(log: DataFrame) -> DataFrame:
    """Live cells: row_key, family, qualifier, value, seq of the latest unmasked put."""
    return live_cells(cell_marks(log))


def snapshot_as_puts(snapshot: DataFrame) -> DataFrame:
    """Cells of a saved table (row_key, family, qualifier, value, seq) as put rows."""
    return snapshot.select(
        "row_key", "seq", F.lit("put").alias("op"), "family", "qualifier", "value"
    )


def state_from_snapshot_and_log(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Current table from a saved snapshot plus the log written after it."""
    cols = ["row_key", "seq", "op", "family", "qualifier", "value"]
    return latest_row_state(snapshot_as_puts(snapshot).unionByName(log.select(*cols)))


def state_as_of(log: DataFrame, as_of_ts: str) -> DataFrame:
    """The table as it stood just before `as_of_ts`, a UTC timestamp text (mutations with ts < as_of_ts).

    The bound is a literal, so the filter reaches the Parquet scan and skips
    row groups written later.
    """
    bound = utc_timestamp(as_of_ts)
    return latest_row_state(log.filter(F.col("ts") < bound))


def profile_value_counts(state: DataFrame) -> DataFrame:
    """Number of row keys holding each value of each column."""
    return state.groupBy("family", "qualifier", "value").agg(F.count(F.lit(1)).alias("row_keys"))


def flatten_rows(state: DataFrame) -> DataFrame:
    """Per row key, qualifier to value; the family sorting last wins a shared qualifier."""
    named = state.filter(F.col("qualifier").isNotNull())
    return named.groupBy("row_key", F.col("qualifier").alias("field")).agg(
        F.max_by("value", value_rank("family")).alias("value")
    )


def upsert_cells(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Cells of `snapshot` with `updates` inserted or replacing (row_key, family, qualifier)."""
    ranked = snapshot.select(*CELL, "value", F.lit(0).alias("_rank")).unionByName(
        updates.select(*CELL, "value", F.lit(1).alias("_rank"))
    )
    return ranked.groupBy(*CELL).agg(F.max_by("value", "_rank").alias("value"))
