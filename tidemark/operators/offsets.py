"""Topic positions: offset ranges, the offset ledger, lag and delivery checks.

The ledger has one row per (topic, group_id, partition_id, batch_id) with the
half-open range [from_offset, until_offset) the batch consumed and the commit
time.  A partition's position is the `until_offset` of its last commit (by
committed_at, then batch_id), not the highest one: a rewound group resumes
from where it was rewound to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to_hour
from tidemark.operators import ordered

LEDGER_KEY = ["topic", "group_id", "partition_id"]


def batch_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (topic, partition_id): first offset, one past the last, distinct offsets read."""
    return messages.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count_distinct("msg_offset").alias("messages"),
    )


def committed_offsets(ledger: DataFrame) -> DataFrame:
    """Next offset to read per (topic, group_id, partition_id): the last commit wins."""
    order = F.struct("committed_at", "batch_id", "until_offset")
    return ledger.groupBy(*LEDGER_KEY).agg(F.max_by("until_offset", order).alias("next_offset"))


def start_positions(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """partition_id, start_offset for one topic and group (partitions never committed are absent)."""
    mine = ledger.filter((F.col("topic") == topic) & (F.col("group_id") == group_id))
    return committed_offsets(mine).select("partition_id", F.col("next_offset").alias("start_offset"))


# Up to this many partitions, start positions become one literal OR predicate;
# beyond it the predicate grows too large to optimize and compile cheaply.
MAX_LITERAL_POSITIONS = 1_000


def read_from_positions(messages: DataFrame, positions: DataFrame, default_start: int = 0) -> DataFrame:
    """Messages at or after their partition's start; partitions without a start use `default_start`.

    `positions` holds one row per topic partition.  Up to
    `MAX_LITERAL_POSITIONS` of them are turned into a literal predicate,
    which reaches the Parquet scan so row groups below every start are
    skipped.  A larger set is joined without a hint, so the planner
    broadcasts it only when its measured size is under the session's
    broadcast threshold and shuffles both sides otherwise.
    """
    rows = positions.select("partition_id", "start_offset").limit(MAX_LITERAL_POSITIONS + 1).collect()
    if len(rows) <= MAX_LITERAL_POSITIONS:
        starts = {r["partition_id"]: r["start_offset"] for r in rows if r["partition_id"] is not None}
        cond = F.col("msg_offset") >= F.lit(default_start)
        if starts:
            cond = ~F.col("partition_id").isin(list(starts)) & cond
            for p, s in starts.items():
                cond = cond | ((F.col("partition_id") == F.lit(p)) & (F.col("msg_offset") >= F.lit(s)))
        return messages.filter(cond)
    joined = messages.join(positions, "partition_id", "left")
    start = F.coalesce(F.col("start_offset"), F.lit(default_start))
    return joined.filter(F.col("msg_offset") >= start).select(*messages.columns)


def log_ends(messages: DataFrame) -> DataFrame:
    """topic, partition_id, log_end = largest offset plus one."""
    return messages.groupBy("topic", "partition_id").agg((F.max("msg_offset") + 1).alias("log_end"))


def consumer_lag(ledger: DataFrame, ends: DataFrame) -> DataFrame:
    committed = committed_offsets(ledger).withColumnRenamed("next_offset", "committed")
    joined = committed.join(ends, ["topic", "partition_id"], "left")
    log_end = F.coalesce(F.col("log_end"), F.lit(0)).cast("bigint")
    return joined.select(*LEDGER_KEY, "committed", log_end.alias("log_end"), (log_end - F.col("committed")).alias("lag"))


def lag_over_time(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """topic, group_id, partition_id, hour_end, committed, log_end, lag at the end of every hour.

    Each ledger key is reported for every hour from the hour of its first
    commit to the last hour in which it committed or its partition received
    a message.  `committed` is the position of the last commit made before
    hour_end (the same order as `committed_offsets`), `log_end` is one past
    the largest offset produced before hour_end (0 if none), and
    lag = log_end - committed.

    The messages are read once and reduced to one row per partition and hour
    with partial aggregation, so a hot partition costs one row per task and
    hour.  Those rows go to every ledger key of their partition and meet the
    hourly commits; one window per key then carries both values forward and
    fills the hours without events.  Its groups grow with the reporting
    period, not with the data.
    """
    order = F.struct("committed_at", "batch_id", "until_offset")
    commits = (
        ledger.withColumn("hour", floor_to_hour("committed_at"))
        .groupBy(*LEDGER_KEY, "hour")
        .agg(F.max_by("until_offset", order).alias("_committed"))
        .withColumn("_end", F.lit(None).cast("bigint"))
    )
    produced = messages.groupBy("topic", "partition_id", floor_to_hour("ts").alias("hour")).agg(
        (F.max("msg_offset") + 1).alias("_end")
    )
    keys = commits.select(*LEDGER_KEY).distinct()
    per_key = produced.join(keys, ["topic", "partition_id"]).select(
        *LEDGER_KEY, "hour", F.lit(None).cast("bigint").alias("_committed"), "_end"
    )
    events = commits.unionByName(per_key).groupBy(*LEDGER_KEY, "hour").agg(
        F.max("_committed").alias("_committed"), F.max("_end").alias("_end")
    )
    by_hour = Window.partitionBy(*LEDGER_KEY).orderBy("hour")
    upto = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*LEDGER_KEY)
    carried = events.select(
        *LEDGER_KEY,
        "hour",
        F.last("_committed", ignorenulls=True).over(upto).alias("committed"),
        F.coalesce(F.max("_end").over(upto), F.lit(0)).cast("bigint").alias("log_end"),
        F.lead("hour").over(by_hour).alias("_next"),
        F.min(F.when(F.col("_committed").isNotNull(), F.col("hour"))).over(whole).alias("_first"),
    )
    # A row stands for its own hour and every empty hour up to the next row.
    last_hour = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    hours = F.explode(F.sequence("hour", last_hour, F.expr("INTERVAL 1 HOUR")))
    filled = carried.filter(F.col("hour") >= F.col("_first")).select(
        *LEDGER_KEY, hours.alias("hour"), "committed", "log_end"
    )
    hour_end = F.timestamp_micros(F.unix_micros("hour") + F.lit(3_600_000_000))
    return filled.select(
        *LEDGER_KEY, hour_end.alias("hour_end"), "committed", "log_end",
        (F.col("log_end") - F.col("committed")).alias("lag"),
    )


def overcommitted_partitions(ledger: DataFrame, ends: DataFrame) -> DataFrame:
    highest = ledger.groupBy(*LEDGER_KEY).agg(F.max("until_offset").alias("max_committed"))
    joined = highest.join(ends, ["topic", "partition_id"], "left")
    log_end = F.coalesce(F.col("log_end"), F.lit(0)).cast("bigint")
    return joined.select(*LEDGER_KEY, "max_committed", log_end.alias("log_end")).filter(
        F.col("max_committed") > F.col("log_end")
    )


DAY_MICROS = 86_400_000_000


def ledger_regressions(ledger: DataFrame) -> DataFrame:
    """Commits whose until_offset is below that of the commit just before them.

    A partition's commit history grows with every batch, so the "previous
    commit" is found within each day's commits, and across days from one row
    per partition and day.
    """
    commits = ledger.distinct().withColumn("_at", F.unix_micros("committed_at"))
    bucketed = commits.withColumn(ordered.BUCKET, F.floor(F.col("_at") / DAY_MICROS))
    prev = ordered.previous_value(bucketed, LEDGER_KEY, ["_at", "batch_id", "until_offset"], "until_offset", "prev_until_offset")
    return prev.filter(F.col("until_offset") < F.col("prev_until_offset")).select(
        *LEDGER_KEY, "batch_id", "prev_until_offset", "until_offset"
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages landed more than once, with their number of copies."""
    return (
        messages.groupBy("topic", "partition_id", "msg_offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def offset_gaps(messages: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Maximal runs of absent offsets between 0 and each partition's largest offset.

    Offsets are unique within a partition, so a fixed range of them bounds the
    rows of a bucket whatever the partition's size.
    """
    keys = ["topic", "partition_id"]
    present = messages.select(*keys, "msg_offset").distinct()
    bucketed = present.withColumn(ordered.BUCKET, F.floor(F.col("msg_offset") / rows_per_bucket))
    nxt = ordered.suffix_min_after(bucketed, keys, "msg_offset", "msg_offset", "next_offset")
    inner = nxt.filter(F.col("next_offset") > F.col("msg_offset") + 1).select(
        *keys, (F.col("msg_offset") + 1).alias("gap_from"), F.col("next_offset").alias("gap_until")
    )
    leading = (
        present.groupBy(*keys)
        .agg(F.min("msg_offset").alias("gap_until"))
        .filter(F.col("gap_until") > 0)
        .select(*keys, F.lit(0).cast("bigint").alias("gap_from"), "gap_until")
    )
    return inner.unionByName(leading)


def late_messages(messages: DataFrame, threshold_seconds: int = 60, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Messages whose ts lags the greatest ts at smaller offsets of their partition by more than the threshold."""
    keys = ["topic", "partition_id"]
    distinct = messages.select(*keys, "msg_offset", "ts").distinct()  # copies are identical
    staged = distinct.withColumn("_us", F.unix_micros("ts"))
    bucketed = staged.withColumn(ordered.BUCKET, F.floor(F.col("msg_offset") / rows_per_bucket))
    prior = ordered.prefix_max_before(bucketed, keys, "msg_offset", "_us", "_prior_us")
    lateness = F.col("_prior_us") - F.col("_us")
    return prior.filter(lateness > threshold_seconds * 1_000_000).select(
        "partition_id", "msg_offset", "ts", lateness.alias("lateness_us")
    )


def read_audit(ledger: DataFrame, messages: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Longest runs of offsets that a group read equally often, with the messages in them.

    For every (topic, group_id, partition_id) of the ledger the runs cover all
    offsets from 0 to the log's end, or to the furthest commit past it:
    range_from, range_until (exclusive), reads (0 if never read) and messages.

    Each read adds one where it begins and takes it away where it ends, so a
    running sum over these marks gives the number of reads between them.
    Another one over the topic's offsets gives the messages before each mark.
    """
    def mark(rows: DataFrame, at: Column, change: int, is_edge: bool = False) -> DataFrame:
        return rows.select(*LEDGER_KEY, at.cast("long").alias("at"), F.lit(change).alias("change"), F.lit(is_edge).alias("is_edge"))

    reads = ledger.distinct()
    real = reads.where("until_offset > from_offset")
    ends = reads.groupBy(*LEDGER_KEY).agg(F.max("until_offset").alias("furthest")).join(log_ends(messages), ["topic", "partition_id"], "left")
    end = F.greatest("furthest", F.coalesce("log_end", F.lit(0)))
    marks = (
        mark(real, F.col("from_offset"), 1).union(mark(real, F.col("until_offset"), -1))
        .union(mark(ends, F.lit(0), 0, True)).union(mark(ends, end, 0, True))
    )
    # Where one batch ends and the next begins nothing changes, so few marks are left.
    marks = ordered.materialize(marks.groupBy(*LEDGER_KEY, "at").agg(F.sum("change").alias("change"), F.max("is_edge").alias("is_edge")).where("change <> 0 OR is_edge"))
    edges = ordered.prefix_sum_before(ordered.with_order_buckets(marks, LEDGER_KEY, "at", rows_per_bucket), LEDGER_KEY, "at", "change", "before")

    partition = ["topic", "partition_id"]
    landed = messages.select(*partition, F.col("msg_offset").alias("at")).distinct().withColumn("landed", F.lit(1))
    both = edges.select(*partition, "at").distinct().withColumn("landed", F.lit(0)).union(landed)
    both = ordered.materialize(both.groupBy(*partition, "at").agg(F.sum("landed").alias("landed"), F.min("landed").alias("_least")))
    placed = ordered.prefix_sum_before(ordered.with_order_buckets(both, partition, "at", rows_per_bucket), partition, "at", "landed", "earlier")
    edges = edges.join(placed.where("_least = 0").select(*partition, "at", "earlier"), [*partition, "at"])

    following = Window.partitionBy(*LEDGER_KEY).orderBy("at")
    runs = edges.select(
        *LEDGER_KEY, F.col("at").alias("range_from"), F.lead("at").over(following).alias("range_until"), (F.col("before") + F.col("change")).alias("reads"),
        (F.lead("earlier").over(following) - F.col("earlier")).alias("messages"))
    return runs.where("range_until IS NOT NULL")
