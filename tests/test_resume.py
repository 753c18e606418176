"""Restarts and redelivered messages change nothing that was written; strict decoding of odd payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from tidemark.operators.messages import decode_json_records
from tidemark.sinks.files import exists, rename
from tidemark.streaming.topics import MESSAGE_SCHEMA

NOON = dt.datetime(2026, 3, 1, 12)


def land(spark, folder, rows):
    """Made-up user messages as one more file of the topic."""
    made = [("user", p, o, None, f'{{"id":"{i}","name":"{n}","sex":"f"}}', NOON + dt.timedelta(seconds=s)) for p, o, i, n, s in rows]
    spark.createDataFrame(made, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_renaming_onto_an_existing_folder_is_refused(spark, scratch):
    for name in ("first", "second"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    assert rename(spark, f"{scratch}/first", f"{scratch}/target")
    assert not rename(spark, f"{scratch}/second", f"{scratch}/target")
    assert not exists(spark, f"{scratch}/target/second") and spark.read.parquet(f"{scratch}/target").count() == 1


@pytest.mark.parametrize(
    ("payload", "corrupt", "number"),
    [
        ('{"id":"a","name":"b"}{"x":1}', True, None),
        ('{"id":"a"} junk }', True, None),
        ('{"id":"a"},{"id":"b"}', True, None),
        ('{"id":"a"}],[{"id":"b"}', True, None),
        ("{'id':'a'}", True, None),
        (' {"id":1.50} ', False, "1.50"),
        ('{"x":{"id":7},"id":1e3}', False, "1e3"),
        ('{"id":-0}', False, "-0"),
        ('{"id":1.50,"x":{"id":1.5}}', False, "1.50"),
        ('{"n":"\\\\","note":"\\"id\\":1, 2","id" : 20e-1 }', False, "20e-1"),
        ('{"id":' + "123456789" * 5 + "}", False, "123456789" * 5),
        ('{"id":"1.50"}', False, "1.50"),
        ('{"id":true}', False, "true"),
        ('{"name":"\\"id\\": 5","id":null}', False, None),
    ],
)
def test_payloads_decode_strictly(spark, payload, corrupt, number):
    row = decode_json_records(spark.createDataFrame([(payload,)], "value string")).first()
    assert (row.corrupt, row.id) == (corrupt, number)
