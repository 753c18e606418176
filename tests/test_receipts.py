"""Receipts against SQL and plain Python, and the laws that log compaction and index rebuilds keep."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_views
from tests.helpers import rows_of, rows_of_sql
from tidemark.plans import messages, receipts, table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_latency_matches_sql(spark, folder):
    assert rows_of(receipts.ingest_to_index_latency(spark, folder)) == rows_of_sql(duck_views(folder), receipts.INGEST_TO_INDEX_LATENCY_SQL)


def test_audit_matches_plain_sets(spark, folder):
    valid = {(r.partition_id, r.msg_offset): r.valid for r in messages.screened_fields(spark, folder, "valid").collect()}
    con = duck_views(folder)
    puts, indexed = {}, {w for (w,) in con.sql("SELECT write_id FROM index_receipts").fetchall()}
    for p, o, w in con.sql("SELECT partition_id, msg_offset, write_id FROM put_receipts").fetchall():
        puts.setdefault((p, o), set()).add(w)
    want = set()
    for at in valid.keys() | puts.keys():
        own = puts.get(at, set())
        found = {
            "lost": valid.get(at) is True and not own, "rejected_written": valid.get(at) is False and own, "unknown_source": at not in valid,
            "repeated": len(own) > 1, "not_indexed": own and not own & indexed,
        }
        want |= {(*at, name, len(own)) for name, hit in found.items() if hit}
    assert {tuple(r) for r in receipts.delivery_audit(spark, folder).collect()} == want


def test_rebuilt_index_holds_every_live_named_cell(spark, folder, scratch):
    live = {}
    for r in table.state_from_snapshot_and_log(spark, folder).collect():
        if r.qualifier is not None:
            live.setdefault((r.row_key, r.qualifier), []).append((r.family or "", r.value))
    want = {(*key, max(found, key=lambda x: x[0])[1]) for key, found in live.items()}
    assert {tuple(r) for r in table.rebuild_index(spark, folder, scratch).collect()} == want
