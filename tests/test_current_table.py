"""The merged table against a replay of the log, and what a merge leaves alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidemark.operators.cells import latest_row_state, snapshot_as_puts, state_from_snapshot_and_log
from tidemark.plans import table
from tidemark.sinks import current_table
from tidemark.sources.tables import read_table

LOG = "row_key string, seq long, op string, family string, qualifier string, value string"


def test_the_table_equals_a_replay_after_every_merge(spark, sf_small, scratch):
    log, cells = read_table(spark, sf_small, "cell_mutations"), read_table(spark, sf_small, "table_cells")
    current_table.merge(spark, scratch, snapshot_as_puts(cells), -1, buckets=8)
    bounds = log.approxQuantile("batch_id", [0.3, 0.7], 0.01)
    for merge_id, part in enumerate((F.col("batch_id") <= bounds[0], F.col("batch_id").between(bounds[0] + 1, bounds[1]), F.col("batch_id") > bounds[1])):
        assert current_table.merge(spark, scratch, log.where(part), merge_id, buckets=8)
        so_far = log.where(F.col("batch_id") <= [*bounds, 1 << 60][merge_id])
        assert rows_of(current_table.live_cells(spark, scratch)) == rows_of(state_from_snapshot_and_log(cells, so_far))


def test_untouched_files_stay_and_a_repeated_merge_changes_nothing(spark, scratch):
    def made(*rows):
        return spark.createDataFrame(list(rows), LOG)

    current_table.merge(spark, scratch, made(*[(f"k{i}", i, "put", "cf1", "name", f"n{i}") for i in range(50)]), 0, buckets=16)
    before = current_table._files(spark, scratch)
    late = made(("k7", 99, "delete", None, None, None))
    assert current_table.merge(spark, scratch, late, 1, buckets=16) and not current_table.merge(spark, scratch, late, 1, buckets=16)
    after = current_table._files(spark, scratch)
    assert sum(before[b] != after[b] for b in before) == 1
    current_table.merge(spark, scratch, made(("k7", 50, "put", "cf1", "name", "too late"), ("k8", 1, "put", "cf1", "name", "older")), 2, buckets=16)
    assert current_table.live_cells(spark, scratch).count() == 49
    changes = current_table.reported_changes(spark, scratch).where("merge_id > 0").collect()
    assert [(r.merge_id, r.row_key, r.old_value, r.old_seq, r.value, r.seq) for r in changes] == [(1, "k7", "n7", 7, None, None)]
    current_table.merge(spark, scratch, made(), 3, buckets=16)
    assert current_table.live_cells(spark, scratch).count() == 49


def test_a_merge_that_stopped_before_its_last_step_is_made_again(spark, scratch, monkeypatch):
    first = spark.createDataFrame([("a", 1, "put", "cf1", "name", "x")], LOG)
    publish = current_table.publish_batch
    monkeypatch.setattr(current_table, "publish_batch", lambda df, root, batch_id: root.endswith("changes") and publish(df, root, batch_id))
    current_table.merge(spark, scratch, first, 0)
    assert current_table.live_cells(spark, scratch).count() == 0, "readers see nothing of it yet"
    monkeypatch.undo()
    assert current_table.merge(spark, scratch, first, 0)
    assert current_table.live_cells(spark, scratch).count() == current_table.reported_changes(spark, scratch).count() == 1


def test_running_the_daily_job_again_adds_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    first = rows_of(table.merge_daily_changes(spark, folder, scratch))
    assert rows_of(table.merge_daily_changes(spark, folder, scratch)) == first
    log = snapshot_as_puts(read_table(spark, folder, "table_cells")).union(read_table(spark, folder, "cell_mutations").select(*[c.split()[0] for c in LOG.split(", ")]))
    assert rows_of(current_table.live_cells(spark, scratch)) == rows_of(latest_row_state(log))


def test_a_merge_shuffles_the_table_once(spark, scratch):
    """However large the table is, only the day's own changes are shuffled besides."""
    log = spark.createDataFrame([(f"k{i}", i, "put", "cf1", "name", "x") for i in range(20)], LOG)
    log.write.parquet(f"{scratch}/table")
    day = log.where("seq < 2").withColumn("seq", F.col("seq") + 100)
    rows = current_table.merged_rows(spark.read.schema(LOG).parquet(f"{scratch}/table"), day, 8)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    from_table = plan[:plan.index("FileScan")]
    assert from_table.count("Exchange") == 1 and "hashpartitioning(bucket" in from_table
    changed = rows.where(F.col("bucket") == current_table.CHANGED).collect()
    assert sorted((r.row_key, r.old_seq, r.seq) for r in changed) == [("k0", 0, 100), ("k1", 1, 101)]
