"""Hourly consumer lag against a brute-force replay of small hand-built rows."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.offsets import lag_over_time

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)

LEDGER = "topic string, group_id string, partition_id int, batch_id bigint, from_offset bigint, until_offset bigint, committed_at timestamp"
MESSAGES = "topic string, partition_id int, msg_offset bigint, ts timestamp"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Group g reads partition 0 and is rewound in hour 4; it also holds a position
# on partition 1, which never receives a message.  Offset 9 of partition 0 is
# produced before its first commit, and offset 5 arrives late, after offset 9.
COMMITS = [
    ("t", "g", 0, 1, 0, 4, at(2.5)),
    ("t", "g", 0, 2, 4, 8, at(3.1)),
    ("t", "g", 0, 2, 4, 8, at(3.1)),  # the same commit stored twice
    ("t", "g", 0, 3, 8, 10, at(3.9)),
    ("t", "g", 0, 4, 0, 2, at(4.2)),  # rewind
    ("t", "g", 1, 1, 0, 3, at(2.0)),
    ("t", "h", 0, 7, 0, 1, at(6.0)),
]
PRODUCED = [
    ("t", 0, 0, at(1.0)),
    ("t", 0, 9, at(1.5)),
    ("t", 0, 1, at(2.2)),
    ("t", 0, 5, at(5.5)),
    ("t", 0, 5, at(5.5)),  # a copy
    ("t", 0, 12, at(6.7)),
    ("u", 1, 40, at(3.0)),  # another topic's partition 1
]


def brute_force() -> set:
    out = set()
    keys = {(c[0], c[1], c[2]) for c in COMMITS}
    for topic, group, part in keys:
        mine = [c for c in COMMITS if c[:3] == (topic, group, part)]
        msgs = [m for m in PRODUCED if m[:2] == (topic, part)]
        first = min(c[6] for c in mine).replace(minute=0, second=0, microsecond=0)
        last = max([c[6] for c in mine] + [m[3] for m in msgs]).replace(minute=0, second=0, microsecond=0)
        hour = first
        while hour <= last:
            end = hour + dt.timedelta(hours=1)
            done = [c for c in mine if c[6] < end]
            committed = max(done, key=lambda c: (c[6], c[3], c[5]))[5]
            log_end = max([m[2] + 1 for m in msgs if m[3] < end], default=0)
            out.add((topic, group, part, end.replace(tzinfo=None), committed, log_end, log_end - committed))
            hour = end
    return out


def test_lag_at_the_end_of_every_hour(spark):
    ledger = spark.createDataFrame(COMMITS, LEDGER)
    messages = spark.createDataFrame(PRODUCED, MESSAGES)
    got = lag_over_time(ledger, messages).collect()
    rows = [tuple(r) for r in got]
    assert len(rows) == len(set(rows))
    assert {(*r[:3], r[3].replace(tzinfo=None), *r[4:]) for r in rows} == brute_force()


def test_rewind_raises_the_lag(spark):
    ledger = spark.createDataFrame(COMMITS, LEDGER)
    messages = spark.createDataFrame(PRODUCED, MESSAGES)
    lag = {r["hour_end"].replace(tzinfo=None): r["lag"] for r in lag_over_time(ledger, messages).collect()
           if r["group_id"] == "g" and r["partition_id"] == 0}
    assert lag[at(4).replace(tzinfo=None)] == 0
    assert lag[at(5).replace(tzinfo=None)] == 8
