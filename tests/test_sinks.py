"""Laws of the sinks: bulk bounds and order, dense topic offsets, publish-once, seq order."""

from __future__ import annotations

import os
from tidemark.sinks.files import publish_batch, read_current, replace_table
from tidemark.sources.tables import read_table


def test_publish_batch_once(spark, scratch):
    df = spark.range(5)
    assert publish_batch(df, f"{scratch}/out", 3)
    assert not publish_batch(spark.range(100), f"{scratch}/out", 3)
    assert spark.read.parquet(f"{scratch}/out").count() == 5


def test_replace_table_switches_versions(spark, scratch):
    replace_table(spark.range(3), f"{scratch}/t")
    replace_table(spark.range(7), f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").count() == 7


def test_rows_to_json_round_trip(spark, sf_small):
    import json

    from tidemark.plans.table import rows_to_json

    got = rows_to_json(spark, sf_small).collect()
    cells = {(r["row_key"], r["family"], r["qualifier"]): r for r in read_table(spark, sf_small, "table_cells").collect()}
    assert len(got) == len(cells)
    for r in got:
        obj = json.loads(r["json"])
        src = cells[(r["row_key"], r["family"], r["qualifier"])]
        assert obj == {k: src[k] for k in ["row_key", "family", "qualifier", "value", "seq"] if src[k] is not None}
        assert isinstance(obj["seq"], int)


def test_rows_to_json_escapes(spark):
    import json

    from tidemark.functions.render import row_json

    # Made-up values with quotes, backslashes, non-ASCII text and a null.
    rows = [("k\"1", "cf1", "na\\me", "Zoë «q» 李", 5), ("k2", "cf2", "sex", None, 6)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, seq bigint")
    out = [json.loads(r[0]) for r in df.select(row_json(df.columns)).collect()]
    assert out[0] == dict(zip(df.columns, rows[0]))
    assert out[1] == {"row_key": "k2", "family": "cf2", "qualifier": "sex", "seq": 6}


def test_screen_payloads_writes_valid_and_rejects_apart(spark, sf_small, scratch):
    import pytest

    from tidemark.plans import messages

    out = messages.screen_payloads(spark, sf_small, output_dir=f"{scratch}/screen")
    rejects = spark.read.parquet(f"{scratch}/screen/valid=false")
    assert rejects.count() == out.filter("NOT valid").count()
    assert {"value", "reason"} <= set(rejects.columns)
    assert rejects.filter("reason IS NULL").count() == 0 and rejects.filter("reason <> 'empty' AND value IS NULL").count() == 0
    assert spark.read.parquet(f"{scratch}/screen/valid=true").count() == out.filter("valid").count()
    with pytest.raises(ValueError):
        messages.screen_payloads(spark, sf_small, output_dir=f"{scratch}/strict", strict=True)
