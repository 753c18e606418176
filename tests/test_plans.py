"""Plan checks: batch jobs stay on the JVM, and column selection reaches the scan."""

from __future__ import annotations

import pytest

from tidemark.plans import ages, messages, offsets, queue, sketches, table, words

JOBS = [
    messages.current_profiles_with_age, messages.screen_payloads, messages.payload_schema_profile,
    messages.ingest_volume_anomalies, table.latest_row_state, table.index_state, table.mutations_to_actions,
    table.index_table_divergence, table.top_changed_keys, table.state_after_each_hour, offsets.consumer_lag,
    offsets.late_messages, words.word_count, words.top_words, queue.count_by_value_per_batch,
    ages.invalid_age_ids, sketches.approx_top_words, sketches.approx_distinct_users_per_hour,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = words.word_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_time_travel_filter_reaches_scan(spark, sf_small):
    plan = table.state_as_of(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts," in plan


def test_seek_by_offsets_reaches_scan(spark, sf_small):
    from tidemark.operators.offsets import read_from_positions
    from tidemark.sources.tables import read_table

    msgs = read_table(spark, sf_small, "user_messages")
    pos = spark.createDataFrame([(0, 500), (1, 20)], "partition_id int, start_offset bigint")
    plan = read_from_positions(msgs, pos, 100)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(msg_offset" in plan
    got = read_from_positions(msgs, pos, 100).collect()
    starts = {0: 500, 1: 20}
    assert all(r["msg_offset"] >= starts.get(r["partition_id"], 100) for r in got)
    assert len(got) == msgs.filter(
        "(partition_id = 0 AND msg_offset >= 500) OR (partition_id = 1 AND msg_offset >= 20) OR (partition_id NOT IN (0, 1) AND msg_offset >= 100)"
    ).count()


def test_seek_by_many_offsets_joins_with_same_rows(spark, sf_small, monkeypatch):
    from tidemark.operators import offsets as O
    from tidemark.sources.tables import read_table

    msgs = read_table(spark, sf_small, "user_messages")
    pos = spark.createDataFrame([(0, 500), (1, 20), (2, 0)], "partition_id int, start_offset bigint")
    literal = sorted(map(tuple, O.read_from_positions(msgs, pos, 100).collect()), key=repr)
    monkeypatch.setattr(O, "MAX_LITERAL_POSITIONS", 2)
    joined_df = O.read_from_positions(msgs, pos, 100)
    assert "Join" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, joined_df.collect()), key=repr) == literal
