"""Edge cases of the column functions: tokens, ages and payload decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidemark.operators.messages import screen_payloads


# Payloads below are made up for the test.
PAYLOADS = [
    ('{"id":"1","name":"zs","sex":"male"}', None, "1", "zs", "male"),
    ('{"id":12,"name":"a","sex":"b","x":1}', None, "12", "a", "b"),
    (' { "sex" : "f" , "name" : "n", "id" : "7" } ', None, "7", "n", "f"),
    ('{"id":"\\u00e9t\\u00e9","name":"q\\"b\\\\s","sex":"m"}', None, "été", 'q"b\\s', "m"),
    (None, "empty", None, None, None),
    ("", "empty", None, None, None),
    ("  \t\r\n", "empty", None, None, None),
    ("{bad", "malformed", None, None, None),
    ("null", "malformed", None, None, None),
    ('[{"id":"1"}]', "malformed", None, None, None),
    ("{'id': '1', 'name': 'a', 'sex': 'b'}", "malformed", None, None, None),
    ('{"id":"1","name":"a"', "malformed", None, None, None),
    ("{}", "missing_field", None, None, None),
    ('{"id":"1"}', "missing_field", "1", None, None),
    ('{"ID":"1","name":"a","sex":"b"}', "missing_field", None, "a", "b"),
    ('{"id":null,"name":"a","sex":"b"}', "missing_field", None, "a", "b"),
    ('{"id":"","name":"a","sex":"b"}', "empty_key", "", "a", "b"),
    ('{"id":"  ","name":"a","sex":"b"}', None, "  ", "a", "b"),
    ('{"id":"1","name":"","sex":true}', None, "1", "", "true"),
]


def test_screen_payloads_reasons(spark):
    rows = [("user", 0, i, None, p[0], None) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, msg_key string, value string, ts timestamp")
    got = {r["msg_offset"]: r for r in screen_payloads(df).collect()}
    for i, (_, reason, id_, name, sex) in enumerate(PAYLOADS):
        r = got[i]
        assert r["reason"] == reason, PAYLOADS[i]
        assert r["valid"] == (reason is None)
        assert (r["id"], r["name"], r["sex"]) == (id_, name, sex), PAYLOADS[i]
        assert r["corrupt"] == (reason == "malformed")


def test_screen_keeps_columns_and_needs_no_udf(spark):
    df = spark.createDataFrame([("user", 0, 0, None, '{"id":"1","name":"a","sex":"b"}', None)],
                               "topic string, partition_id int, msg_offset bigint, msg_key string, value string, ts timestamp")
    plan = screen_payloads(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def jvm_split_on_space(line: str) -> list[str]:
    """A JVM `String.split(" ")`: trailing empty tokens removed, all-empty result becomes []."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        return [""]
    return parts


def test_kafka_starting_offsets_json():
    import json

    from tidemark.streaming.topics import kafka_starting_offsets

    assert json.loads(kafka_starting_offsets("user", {1: 7, 0: 100})) == {"user": {"0": 100, "1": 7}}
    assert json.loads(kafka_starting_offsets("user", {1: 7}, partitions=[0, 1, 2])) == {"user": {"0": -2, "1": 7, "2": -2}}
