"""Jobs over topic positions: ranges, the offset ledger, lag and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import utc_timestamp
from tidemark.operators import offsets as O
from tidemark.session import work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import snapshots

TOPIC_TABLES = ("user_messages", "age_messages")


def _ends(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [O.log_ends(read_table(spark, data_dir, t)) for t in TOPIC_TABLES]
    return parts[0].unionByName(parts[1])


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.batch_offset_ranges(read_table(spark, data_dir, "user_messages"))


BATCH_OFFSET_RANGES_SQL = """SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(DISTINCT msg_offset) AS messages FROM user_messages GROUP BY ALL"""

LAST_COMMIT_SQL = """arg_max(until_offset, (committed_at, batch_id, until_offset))"""


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.committed_offsets(read_table(spark, data_dir, "offset_commits"))


COMMITTED_OFFSETS_SQL = f"""SELECT topic, group_id, partition_id, {LAST_COMMIT_SQL} AS next_offset
FROM offset_commits GROUP BY ALL"""

_LOG_ENDS_SQL = """log_ends AS (
  SELECT topic, partition_id, max(msg_offset) + 1 AS log_end FROM user_messages GROUP BY ALL
  UNION ALL SELECT topic, partition_id, max(msg_offset) + 1 FROM age_messages GROUP BY ALL)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.consumer_lag(read_table(spark, data_dir, "offset_commits"), _ends(spark, data_dir))


CONSUMER_LAG_SQL = f"""WITH {_LOG_ENDS_SQL},
c AS (SELECT topic, group_id, partition_id, {LAST_COMMIT_SQL} AS committed FROM offset_commits GROUP BY ALL)
SELECT c.topic, c.group_id, c.partition_id, c.committed, coalesce(e.log_end, 0) AS log_end,
       coalesce(e.log_end, 0) - c.committed AS lag
FROM c LEFT JOIN log_ends e USING (topic, partition_id)"""


def consumer_lag_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition, the lag at the end of every hour, to see when a consumer fell behind.

    Producer time (`ts`) stands for the time a message reached the log.
    """
    messages = [read_table(spark, data_dir, t).select("topic", "partition_id", "msg_offset", "ts") for t in TOPIC_TABLES]
    return O.lag_over_time(read_table(spark, data_dir, "offset_commits"), messages[0].unionByName(messages[1]))


CONSUMER_LAG_OVER_TIME_SQL = """WITH m AS (
  SELECT topic, partition_id, msg_offset, ts FROM user_messages
  UNION ALL SELECT topic, partition_id, msg_offset, ts FROM age_messages),
keys AS (SELECT topic, group_id, partition_id, min(date_trunc('hour', committed_at)) AS lo,
                max(date_trunc('hour', committed_at)) AS hi FROM offset_commits GROUP BY ALL),
mh AS (SELECT topic, partition_id, max(date_trunc('hour', ts)) AS hi FROM m GROUP BY ALL),
spine AS (
  SELECT k.topic, k.group_id, k.partition_id,
         unnest(generate_series(k.lo, greatest(k.hi, coalesce(mh.hi, k.hi)), INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS hour_end
  FROM keys k LEFT JOIN mh USING (topic, partition_id)),
v AS (
  SELECT s.*,
    (SELECT arg_max(c.until_offset, (c.committed_at, c.batch_id, c.until_offset)) FROM offset_commits c
     WHERE c.topic = s.topic AND c.group_id = s.group_id AND c.partition_id = s.partition_id
       AND c.committed_at < s.hour_end) AS committed,
    coalesce((SELECT max(m.msg_offset) + 1 FROM m
              WHERE m.topic = s.topic AND m.partition_id = s.partition_id AND m.ts < s.hour_end), 0) AS log_end
  FROM spine s)
SELECT topic, group_id, partition_id, hour_end, committed, log_end, log_end - committed AS lag FROM v"""


def overcommitted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.overcommitted_partitions(read_table(spark, data_dir, "offset_commits"), _ends(spark, data_dir))


OVERCOMMITTED_PARTITIONS_SQL = f"""WITH {_LOG_ENDS_SQL},
c AS (SELECT topic, group_id, partition_id, max(until_offset) AS max_committed FROM offset_commits GROUP BY ALL)
SELECT c.topic, c.group_id, c.partition_id, c.max_committed, coalesce(e.log_end, 0) AS log_end
FROM c LEFT JOIN log_ends e USING (topic, partition_id) WHERE c.max_committed > coalesce(e.log_end, 0)"""


def ledger_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.ledger_regressions(read_table(spark, data_dir, "offset_commits"))


LEDGER_REGRESSIONS_SQL = """SELECT topic, group_id, partition_id, batch_id, prev_until_offset, until_offset FROM (
  SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, partition_id ORDER BY committed_at, batch_id) AS prev_until_offset
  FROM (SELECT DISTINCT * FROM offset_commits))
WHERE until_offset < prev_until_offset"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["topic", "partition_id", "msg_offset"]
    both = read_table(spark, data_dir, "user_messages").select(*cols).unionByName(
        read_table(spark, data_dir, "age_messages").select(*cols)
    )
    return O.duplicate_deliveries(both)


DUPLICATE_DELIVERIES_SQL = """SELECT topic, partition_id, msg_offset, count(*) AS copies FROM (
  SELECT topic, partition_id, msg_offset FROM user_messages UNION ALL SELECT topic, partition_id, msg_offset FROM age_messages)
GROUP BY ALL HAVING count(*) > 1"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["topic", "partition_id", "msg_offset"]
    tables = ["user_messages", "age_messages", "word_feed"]
    frames = [read_table(spark, data_dir, t).select(*cols) for t in tables]
    allm = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return O.offset_gaps(allm)


OFFSET_GAPS_SQL = """WITH m AS (
  SELECT DISTINCT topic, partition_id, msg_offset FROM (
    SELECT topic, partition_id, msg_offset FROM user_messages UNION ALL
    SELECT topic, partition_id, msg_offset FROM age_messages UNION ALL
    SELECT topic, partition_id, msg_offset FROM word_feed)),
n AS (SELECT *, lead(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS nxt FROM m)
SELECT topic, partition_id, msg_offset + 1 AS gap_from, nxt AS gap_until FROM n WHERE nxt > msg_offset + 1
UNION ALL
SELECT topic, partition_id, 0, min(msg_offset) FROM m GROUP BY ALL HAVING min(msg_offset) > 0"""


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: int = 60) -> DataFrame:
    return O.late_messages(read_table(spark, data_dir, "user_messages"), threshold_seconds)


LATE_MESSAGES_SQL = """SELECT partition_id, msg_offset, ts, epoch_us(prior_max) - epoch_us(ts) AS lateness_us FROM (
  SELECT *, max(ts) OVER (PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT ON (partition_id, msg_offset) partition_id, msg_offset, ts FROM user_messages))
WHERE epoch_us(prior_max) - epoch_us(ts) > 60000000"""


def offset_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets that each consumer group never read, read once or read again, with the messages they hold."""
    first, second = (read_table(spark, data_dir, t).select("topic", "partition_id", "msg_offset") for t in TOPIC_TABLES)
    return O.read_audit(read_table(spark, data_dir, "offset_commits"), first.union(second))


# Counts the reads of every single offset.
OFFSET_READ_AUDIT_SQL = f"""WITH {_LOG_ENDS_SQL}, c AS (SELECT DISTINCT * FROM offset_commits),
k AS (SELECT topic, group_id, partition_id, greatest(max(until_offset), coalesce(max(log_end), 0)) AS top
      FROM c LEFT JOIN log_ends USING (topic, partition_id) GROUP BY ALL),
o AS (SELECT topic, group_id, partition_id, unnest(range(top)) AS o FROM k),
r AS (SELECT o.*, (SELECT count(*) FROM c WHERE c.topic = o.topic AND c.group_id = o.group_id AND c.partition_id = o.partition_id
                   AND o.o >= c.from_offset AND o.o < c.until_offset) AS reads FROM o),
m AS (SELECT DISTINCT topic, partition_id, msg_offset AS o, 1 AS landed FROM user_messages
      UNION ALL SELECT DISTINCT topic, partition_id, msg_offset, 1 FROM age_messages),
g AS (SELECT *, row_number() OVER (PARTITION BY topic, group_id, partition_id ORDER BY o)
              - row_number() OVER (PARTITION BY topic, group_id, partition_id, reads ORDER BY o) AS run FROM r)
SELECT topic, group_id, partition_id, min(o) AS range_from, max(o) + 1 AS range_until, reads, count(landed) AS messages
FROM g LEFT JOIN m USING (topic, partition_id, o) GROUP BY topic, group_id, partition_id, reads, run"""

SNAPSHOT_DAYS = tuple(f"2026-03-{day:02} 00:00:00" for day in range(2, 9))


def ledger_snapshots(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None, days: tuple[str, ...] = SNAPSHOT_DAYS) -> DataFrame:
    """Every group's positions at the end of each day; each snapshot is made from the one before and that day's commits."""
    out, ledger = snapshot_dir or work_dir(spark, "ledger_snapshots"), read_table(spark, data_dir, "offset_commits")
    for day in days:
        snapshots.save(spark, ledger, out, utc_timestamp(day))
    return snapshots.all_saved(spark, out)


LEDGER_SNAPSHOTS_SQL = f"""WITH d AS (SELECT unnest(range(TIMESTAMPTZ '{SNAPSHOT_DAYS[0]}+00', TIMESTAMPTZ '{SNAPSHOT_DAYS[-1]}+00' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS snapshot_at)
SELECT snapshot_at, topic, group_id, partition_id, {LAST_COMMIT_SQL} AS next_offset, arg_max(batch_id, (committed_at, batch_id, until_offset)) AS batch_id
FROM d JOIN offset_commits ON committed_at < snapshot_at GROUP BY ALL"""
