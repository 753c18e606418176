"""Volume anomalies agree with a direct pandas computation on built rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tidemark.operators.anomalies import MAD_SCALE, hourly_volume, volume_anomalies

SCHEMA = "topic string, partition_id int, msg_offset bigint, msg_key string, value string, ts timestamp"


def test_spike_and_outage_flagged(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, off = [], 0
    for h in range(24):
        n = 10 + (h % 3)
        if h == 7:
            n = 60  # spike
        if h == 15:
            n = 0  # outage
        for i in range(n):
            rows.append(("user", 0, off, None, "x", base + dt.timedelta(hours=h, minutes=i % 60)))
            off += 1
    rows += rows[:5]  # redelivered copies do not add volume
    df = spark.createDataFrame(rows, SCHEMA)
    vol = hourly_volume(df)
    got = {r["hour"].hour for r in volume_anomalies(vol).collect()}
    pdf = vol.toPandas()
    assert len(pdf) == 24 and pdf["messages"].sum() == off
    med = pdf["messages"].median()
    mad = (pdf["messages"] - med).abs().median()
    want = {ts.hour for ts, m in zip(pd.to_datetime(pdf["hour"]), pdf["messages"]) if abs(m - med) / (MAD_SCALE * mad) > 3.5}
    assert got == want and {7, 15} <= got
