"""Table and index sizes at the end of every hour, from one pass over the log.

Replaying the log from scratch for every hour would cost hours × log size.
Instead every entity (a cell, or a document field) gets a status timeline:
per hour, the newest put and the newest delete covering it.  The entity is
live at the end of hour e when its newest put up to e is newer than its
newest covering delete up to e.  Status changes only in hours that hold one
of its events, so each entity's timeline has at most one row per hour, and
a hot key adds rows per hour, never an unbounded group.  Live intervals are
turned into +1/-1 deltas per hour and summed along the hour spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cells import is_column_delete, is_family_delete, is_put, is_row_delete
from tidemark.operators.ordered import materialize

HOUR_MICROS = 3_600_000_000


def with_hour_index(log: DataFrame, start_us: int, hours: int) -> DataFrame:
    """Hour index m of each mutation: included in every hour_end from index m on.

    Mutations before the start count from the first hour; those at or after
    the last hour_end are never included.
    """
    m = F.floor((F.unix_micros("ts") - F.lit(start_us)) / F.lit(HOUR_MICROS)).cast("int")
    return log.withColumn("_m", F.greatest(m, F.lit(0))).filter(F.col("_m") < hours)


def live_intervals(events: DataFrame, entity: list[str], hours: int) -> DataFrame:
    """entity, from_m, until_m for each run of hours in which the entity is live.

    `events` holds one row per (entity, _m) with `put_seq` and `del_seq`, the
    newest put and covering delete within that hour (either may be null).
    """
    w = Window.partitionBy(*entity).orderBy("_m")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status = (
        events.withColumn("_p", F.max("put_seq").over(upto))
        .withColumn("_d", F.max("del_seq").over(upto))
        .withColumn("_next", F.coalesce(F.lead("_m").over(w), F.lit(hours)))
        .withColumn("_on", F.col("_p").isNotNull() & (F.col("_d").isNull() | (F.col("_p") > F.col("_d"))))
    )
    return status.filter("_on").select(*entity, F.col("_m").alias("from_m"), F.col("_next").alias("until_m"))


def union_by(intervals: DataFrame, keys: list[str], hours: int) -> DataFrame:
    """Intervals during which a key has at least one live entity."""
    deltas = intervals.select(*keys, F.col("from_m").alias("_m"), F.lit(1).alias("_d")).unionByName(
        intervals.filter(F.col("until_m") < hours).select(*keys, F.col("until_m").alias("_m"), F.lit(-1).alias("_d"))
    )
    per_hour = deltas.groupBy(*keys, "_m").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_m")
    running = per_hour.withColumn("_n", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    running = running.withColumn("_next", F.coalesce(F.lead("_m").over(w), F.lit(hours)))
    return running.filter(F.col("_n") > 0).select(*keys, F.col("_m").alias("from_m"), F.col("_next").alias("until_m"))


def counts_per_hour(intervals: DataFrame, hours: int, name: str) -> DataFrame:
    """_m, name = number of intervals covering each hour index."""
    starts = intervals.groupBy(F.col("from_m").alias("_m")).agg(F.count(F.lit(1)).alias("_d"))
    ends = intervals.filter(F.col("until_m") < hours).groupBy(F.col("until_m").alias("_m")).agg(
        (-F.count(F.lit(1))).alias("_d")
    )
    spine = intervals.sparkSession.range(hours).select(F.col("id").cast("int").alias("_m"), F.lit(0).cast("bigint").alias("_d"))
    deltas = spine.unionByName(starts).unionByName(ends).groupBy("_m").agg(F.sum("_d").alias("_d"))
    # One row per hour: the spine is as long as the reporting period, not the data.
    running = F.sum("_d").over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return deltas.select("_m", running.cast("bigint").alias(name))


def hourly_marks(indexed: DataFrame) -> DataFrame:
    """row_key, family, qualifier, _kind, _m, seq: the newest seq of each cell and kind of mutation per hour.

    _kind is put, row, family or column (the scope of a delete).  This is the
    only pass over the log; every timeline is derived from its rows, at most
    one per cell, kind and hour, which the map side already combines.
    """
    kind = (
        F.when(is_put(), "put")
        .when(is_row_delete(), "row")
        .when(is_family_delete(), "family")
        .when(is_column_delete(), "column")
    )
    return (
        indexed.select("row_key", "family", "qualifier", kind.alias("_kind"), "_m", "seq")
        .filter(F.col("_kind").isNotNull())
        .groupBy("row_key", "family", "qualifier", "_kind", "_m")
        .agg(F.max("seq").alias("seq"))
    )


def cell_events(marks: DataFrame) -> DataFrame:
    cell = ["row_key", "family", "qualifier"]
    puts = marks.filter(F.col("_kind") == "put").select(*cell, "_m", F.col("seq").alias("put_seq"))
    cells = puts.select(*cell).distinct()
    rows = marks.filter(F.col("_kind") == "row").groupBy("row_key", "_m").agg(F.max("seq").alias("del_seq"))
    fams = marks.filter(F.col("_kind") == "family").groupBy("row_key", "family", "_m").agg(F.max("seq").alias("del_seq"))
    cols = marks.filter(F.col("_kind") == "column").select(*cell, "_m", F.col("seq").alias("del_seq"))
    null_put = F.lit(None).cast("bigint").alias("put_seq")
    dels = (
        cells.join(rows, "row_key").select(*cell, "_m", null_put, "del_seq")
        .unionByName(cells.join(fams, ["row_key", "family"]).select(*cell, "_m", null_put, "del_seq"))
        .unionByName(cells.join(cols, cell).select(*cell, "_m", null_put, "del_seq"))
    )
    both = puts.select(*cell, "_m", "put_seq", F.lit(None).cast("bigint").alias("del_seq")).unionByName(dels)
    return both.groupBy(*cell, "_m").agg(F.max("put_seq").alias("put_seq"), F.max("del_seq").alias("del_seq"))


def field_events(marks: DataFrame) -> DataFrame:
    field = ["row_key", "qualifier"]
    puts = (
        marks.filter((F.col("_kind") == "put") & F.col("qualifier").isNotNull())
        .groupBy(*field, "_m")
        .agg(F.max("seq").alias("put_seq"))
    )
    fields = puts.select(*field).distinct()
    dels = marks.filter(F.col("_kind") != "put").groupBy("row_key", "_m").agg(F.max("seq").alias("del_seq"))
    null_put = F.lit(None).cast("bigint").alias("put_seq")
    both = puts.select(*field, "_m", "put_seq", F.lit(None).cast("bigint").alias("del_seq")).unionByName(
        fields.join(dels, "row_key").select(*field, "_m", null_put, "del_seq")
    )
    return both.groupBy(*field, "_m").agg(F.max("put_seq").alias("put_seq"), F.max("del_seq").alias("del_seq"))


def state_after_each_hour(log: DataFrame, start_us: int, hours: int) -> DataFrame:
    """hour_end, live_keys, live_cells, documents, fields for each of `hours` hours after the start."""
    # Every count below re-reads the hourly marks; a reliable checkpoint in
    # the shared folder keeps that to one pass over the log.
    marks = materialize(hourly_marks(with_hour_index(log, start_us, hours)))
    cells = live_intervals(cell_events(marks), ["row_key", "family", "qualifier"], hours)
    fields = live_intervals(field_events(marks), ["row_key", "qualifier"], hours)
    parts = [
        counts_per_hour(union_by(cells, ["row_key"], hours), hours, "live_keys"),
        counts_per_hour(cells, hours, "live_cells"),
        counts_per_hour(union_by(fields, ["row_key"], hours), hours, "documents"),
        counts_per_hour(fields, hours, "fields"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_m")
    hour_end = F.timestamp_micros(F.lit(start_us) + (F.col("_m") + 1) * F.lit(HOUR_MICROS))
    return out.select(hour_end.alias("hour_end"), "live_keys", "live_cells", "documents", "fields")
