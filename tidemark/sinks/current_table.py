"""The keyed table's current state, kept up to date by merging changes into it.

Rows are filed by row key into buckets.  A merge writes new files for the buckets
that its changes touch and leaves all others alone; a small list of each bucket's
newest files, published with one rename, is what readers follow.  So they see the
table before or after a merge, never a mixture.

A bucket holds live cells as puts, together with the deletes that could still mask
a put arriving late (see `compacted_log`).  Old files are never removed here, since
a reader may still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cells import CELL, cell_marks, compacted_log, is_live, is_put, needed_mutations, spread_deletes
from tidemark.sinks.files import batch_path, latest_batch, publish_batch, read_published, rename

LOG = "row_key string, seq long, op string, family string, qualifier string, value string"
FILES = "bucket int, path string"
CHANGES = "row_key string, family string, qualifier string, old_value string, old_seq long, value string, seq long"
BUCKETS = 64
#: Stands for a bucket where a merge writes the cells it changed.
CHANGED = -1


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("row_key"), F.lit(buckets)).cast("int")


def _files(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Newest files of each bucket; one entry per bucket."""
    last = latest_batch(spark, f"{table_dir}/versions")
    rows = spark.read.schema(FILES).parquet(batch_path(f"{table_dir}/versions", last)).collect() if last is not None else []
    return {r["bucket"]: r["path"] for r in rows}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(LOG).parquet(*paths) if paths else spark.createDataFrame([], LOG)


def live_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """row_key, family, qualifier, value and seq of every live cell after the last merge."""
    return _read(spark, sorted(_files(spark, table_dir).values())).where(is_put()).select(*CELL, "value", "seq")


def merged_rows(before: DataFrame, log: DataFrame, buckets: int) -> DataFrame:
    """The table's rows after a merge, each with its bucket, and every changed cell with both states in bucket `CHANGED`.

    The log is compacted by itself first, so that a busy key brings few rows.
    Then table and log are dealt out by bucket once; all that follows stays there.
    The fixed number of parts keeps Spark from joining them to barely more than there are cores.
    """
    rows = before.withColumn("held", F.lit(True)).union(compacted_log(log).withColumn("held", F.lit(False)))
    dealt = rows.withColumn("bucket", _bucket(buckets)).repartition(buckets, "bucket")
    cell, part = F.struct("value", "seq"), ["bucket"]
    old = F.max(F.when(F.col("held") & is_put(), cell)).alias("old")
    marks = spread_deletes(cell_marks(dealt, part, old), part).withColumn("now", F.when(is_live(), cell))
    change = F.when(~F.col("old").eqNullSafe(F.col("now")), F.struct(F.lit("change").alias("op"), "now.seq", "now.value"))
    rows = marks.select("bucket", *CELL, "old", F.explode(F.concat(needed_mutations(), F.array(change))).alias("_m")).where("_m IS NOT NULL")
    changed = F.col("_m.op") == "change"
    return rows.select(
        F.when(changed, CHANGED).otherwise(F.col("bucket")).alias("bucket"), *CELL, "_m.*",
        F.when(changed, F.col("old.value")).alias("old_value"), F.when(changed, F.col("old.seq")).alias("old_seq"))


def merge(spark: SparkSession, table_dir: str, changes: DataFrame, merge_id: int, buckets: int = BUCKETS) -> bool:
    """Merge mutation-log rows into the table and report the cells they changed; False if this merge was made before.

    Merges run one at a time, in order of `merge_id`.  A mutation takes its
    place by seq however late it arrives, and repeated rows change nothing.
    `buckets` is fixed by a table's first merge; one bucket should be small
    enough to rewrite, and large enough to make good files.
    """
    last = latest_batch(spark, f"{table_dir}/versions")
    if last is not None and last >= merge_id:
        return False
    files = _files(spark, table_dir)
    log = changes.select("row_key", "seq", "op", "family", "qualifier", "value")
    touched = [r[0] for r in log.select(_bucket(buckets).alias("bucket")).distinct().collect()]  # at most one row per bucket
    before = _read(spark, [files[b] for b in sorted(touched) if b in files])
    target = f"{table_dir}/files/merge={merge_id}-{uuid.uuid4().hex}"
    merged_rows(before, log, buckets).write.partitionBy("bucket").parquet(target)
    filled = [r[0] for r in spark.read.parquet(target).select("bucket").distinct().collect()] if touched else []
    new = {b: f"{target}/bucket={b}" for b in filled}
    if changes := new.pop(CHANGED, None):
        rename(spark, changes, batch_path(f"{table_dir}/changes", merge_id))  # refused if an attempt before this one got so far
    now = spark.createDataFrame(sorted((files | new).items()), FILES)
    return publish_batch(now.coalesce(1), f"{table_dir}/versions", merge_id)


def reported_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """merge_id and the changed cells of every merge."""
    changes = read_published(spark, f"{table_dir}/changes", spark.createDataFrame([], CHANGES).schema)
    return changes.select(F.col("batch_id").alias("merge_id"), *[c.split()[0] for c in CHANGES.split(", ")])
