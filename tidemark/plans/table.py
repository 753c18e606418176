"""Jobs over the keyed table's mutation log and its saved snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.age import age_from_id
from tidemark.functions.time import floor_to_hour
from tidemark.operators import cells as C
from tidemark.operators import counts as K
from tidemark.operators import index as I
from tidemark.operators import messages as M
from tidemark.operators import ordered
from tidemark.operators.document_changes import document_changes
from tidemark.plans.messages import AS_OF, current_profiles
from tidemark.plans.sql_common import (
    CURRENT_PROFILES,
    INDEX_STATE,
    LATEST_ROW_STATE,
    SCREENED_USER_MESSAGES,
    age_sql,
)
from tidemark.session import work_dir
from tidemark.sinks import current_table
from tidemark.sources.tables import read_table

STATE_AS_OF = "2026-03-04 00:00:00"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations")


def latest_row_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_row_state(_log(spark, data_dir))


LATEST_ROW_STATE_SQL = f"""WITH lrs_log AS (SELECT * FROM cell_mutations), {LATEST_ROW_STATE}
SELECT * FROM latest_row_state"""


def state_as_of(spark: SparkSession, data_dir: str, as_of_ts: str = STATE_AS_OF) -> DataFrame:
    return C.state_as_of(_log(spark, data_dir), as_of_ts)


STATE_AS_OF_SQL = f"""WITH lrs_log AS (SELECT * FROM cell_mutations WHERE ts < TIMESTAMPTZ '{STATE_AS_OF}+00'), {LATEST_ROW_STATE}
SELECT * FROM latest_row_state"""


def state_from_snapshot_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.state_from_snapshot_and_log(read_table(spark, data_dir, "table_cells"), _log(spark, data_dir))


STATE_FROM_SNAPSHOT_AND_LOG_SQL = f"""WITH lrs_log AS (
  SELECT row_key, seq, 'put' AS op, family, qualifier, value FROM table_cells
  UNION ALL SELECT row_key, seq, op, family, qualifier, value FROM cell_mutations), {LATEST_ROW_STATE}
SELECT * FROM latest_row_state"""


def compact_mutation_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The mutation log without rows that no longer matter, written as a new version of a table.

    Readers of the table see the old version or the new one, never a mixture.
    """
    from tidemark.session import work_dir
    from tidemark.sinks.files import replace_table

    target = output_dir or work_dir(spark, "compact_mutation_log")
    return spark.read.parquet(replace_table(C.compacted_log(_log(spark, data_dir)), target))


def rebuild_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The document index built anew from the keyed table's live cells, written as bulk requests.

    Unlike the index fed by changes, it holds rows from before the log, and a
    deleted column takes only its own field along.
    """
    from tidemark.session import work_dir
    from tidemark.sinks import index_bulk

    path = f"{output_dir or work_dir(spark, 'rebuild_index')}/bulks"
    fields = C.flatten_rows(state_from_snapshot_and_log(spark, data_dir))
    entry = F.struct("field", "value")
    documents = fields.groupBy(F.col("row_key").alias("doc_id")).agg(F.collect_list(entry).alias("fields"), F.lit(0).alias("seq"))
    bulks = index_bulk.assign_bulks(documents, index_bulk.MAX_ACTIONS)
    index_bulk.write_bulks(bulks, path, index_bulk.MAX_ACTIONS)
    written = spark.read.schema(bulks.schema).json(path)
    return written.select("doc_id", F.inline("fields"))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.profile_value_counts(latest_row_state(spark, data_dir))


PROFILE_VALUE_COUNTS_SQL = f"""WITH lrs_log AS (SELECT * FROM cell_mutations), {LATEST_ROW_STATE}
SELECT family, qualifier, value, count(*) AS row_keys FROM latest_row_state GROUP BY ALL"""


def upsert_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Snapshot cells with each id's latest valid profile upserted as cf1:name and cf2:sex.

    The merged table is written to `output_dir` (a new work folder by
    default) as a new version that replaces the previous one in a single
    rename, and read back from there.
    """
    from tidemark.session import work_dir
    from tidemark.sinks.files import read_current, replace_table

    profiles = current_profiles(spark, data_dir)
    updates = M.records_to_cells(profiles).select("row_key", "family", "qualifier", "value")
    merged = C.upsert_cells(read_table(spark, data_dir, "table_cells"), updates)
    out = output_dir or work_dir(spark, "upsert_profiles")
    replace_table(merged, out)
    return read_current(spark, out)


UPSERT_PROFILES_SQL = f"""WITH {SCREENED_USER_MESSAGES}, {CURRENT_PROFILES},
updates AS (
  SELECT id AS row_key, 'cf1' AS family, 'name' AS qualifier, name AS value FROM current_profiles
  UNION ALL SELECT id, 'cf2', 'sex', sex FROM current_profiles)
SELECT * FROM updates
UNION ALL
SELECT DISTINCT t.row_key, t.family, t.qualifier, t.value FROM table_cells t
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.row_key = t.row_key AND u.family = t.family AND u.qualifier = t.qualifier)"""


def cells_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cells_to_document(_log(spark, data_dir))


CELLS_TO_DOCUMENT_SQL = """SELECT row_key, seq, qualifier AS field, arg_max_null(value, (family IS NOT NULL, family, value IS NOT NULL, value)) AS value
FROM cell_mutations WHERE op = 'put' AND qualifier IS NOT NULL GROUP BY ALL"""


def mutations_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.mutations_to_actions(_log(spark, data_dir))


MUTATIONS_TO_ACTIONS_SQL = f"""WITH m AS (SELECT row_key, seq, bool_or(op = 'delete') AS del FROM cell_mutations GROUP BY ALL),
d AS (SELECT row_key, seq, map_from_entries(list(struct_pack(k := field, v := value))) AS doc
      FROM ({CELLS_TO_DOCUMENT_SQL}) GROUP BY ALL)
SELECT m.row_key AS doc_id, m.seq, CASE WHEN del THEN 'delete' ELSE 'upsert' END AS action,
       CASE WHEN del THEN NULL ELSE coalesce(d.doc, map_from_entries([]::STRUCT(k VARCHAR, v VARCHAR)[])) END AS doc
FROM m LEFT JOIN d USING (row_key, seq)"""


def changed_key_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.changed_key_feed(_log(spark, data_dir))


CHANGED_KEY_FEED_SQL = "SELECT DISTINCT row_key, seq FROM cell_mutations WHERE op = 'put'"


def age_of_changed_keys(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return changed_key_feed(spark, data_dir).withColumn("age", age_from_id("row_key", as_of))


AGE_OF_CHANGED_KEYS_SQL = f"""SELECT row_key, seq, {age_sql('row_key', 2026)} AS age
FROM (SELECT DISTINCT row_key, seq FROM cell_mutations WHERE op = 'put')"""


def index_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.index_state(_log(spark, data_dir))


INDEX_STATE_SQL = f"""WITH idx_log AS (SELECT * FROM cell_mutations), {INDEX_STATE}
SELECT * FROM index_state"""


def document_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.document_field_coverage(index_state(spark, data_dir))


DOCUMENT_FIELD_COVERAGE_SQL = f"""WITH idx_log AS (SELECT * FROM cell_mutations), {INDEX_STATE}
SELECT field, count(*) AS documents, count(*) FILTER (WHERE value = '') AS empty FROM index_state GROUP BY ALL"""


def tombstoned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.tombstoned_documents(_log(spark, data_dir))


TOMBSTONED_DOCUMENTS_SQL = """SELECT * FROM (
  SELECT row_key, max(seq) FILTER (WHERE op = 'put') AS last_put_seq,
         max(seq) FILTER (WHERE op = 'delete') AS last_delete_seq
  FROM cell_mutations GROUP BY ALL)
WHERE last_put_seq IS NOT NULL AND last_delete_seq > last_put_seq"""


def index_table_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = C.cell_marks(_log(spark, data_dir))
    return I.index_table_divergence(C.flatten_rows(C.live_cells(marks)), I.documents_from_cell_marks(marks))


INDEX_TABLE_DIVERGENCE_SQL = f"""WITH lrs_log AS (SELECT * FROM cell_mutations), idx_log AS (SELECT * FROM cell_mutations),
{LATEST_ROW_STATE}, {INDEX_STATE},
tv AS (SELECT row_key, qualifier AS field, arg_max_null(value, (family IS NOT NULL, family, value IS NOT NULL, value)) AS table_value
       FROM latest_row_state WHERE qualifier IS NOT NULL GROUP BY ALL),
iv AS (SELECT doc_id AS row_key, field, value AS index_value FROM index_state)
SELECT row_key, field, table_value, index_value FROM tv FULL OUTER JOIN iv USING (row_key, field)
WHERE table_value IS DISTINCT FROM index_value"""


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per mutation from fixed-width aggregates, so both steps stay hash aggregates.
    muts = _log(spark, data_dir).groupBy("row_key", "seq").agg(
        F.min("ts").alias("ts"), F.max(F.when(C.is_delete(), 1).otherwise(0)).alias("_delete")
    )
    return muts.groupBy(floor_to_hour("ts").alias("hour")).agg(
        F.count_if(F.col("_delete") == 0).alias("puts"),
        F.count_if(F.col("_delete") == 1).alias("deletes"),
        F.count_distinct("row_key").alias("keys"),
    )


CHANGES_PER_HOUR_SQL = """SELECT date_trunc('hour', ts) AS hour, count(*) FILTER (WHERE op = 'put') AS puts,
       count(*) FILTER (WHERE op = 'delete') AS deletes, count(DISTINCT row_key) AS keys
FROM (SELECT DISTINCT ON (row_key, seq) row_key, seq, op, ts FROM cell_mutations) GROUP BY ALL"""


def top_changed_keys(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    puts = I.changed_key_feed(_log(spark, data_dir))
    counts = puts.groupBy("row_key").agg(F.count(F.lit(1)).alias("puts"))
    return K.top_by_count(counts, "row_key", "puts", n)


TOP_CHANGED_KEYS_SQL = """SELECT CAST(row_number() OVER (ORDER BY puts DESC, row_key) AS INTEGER) AS rank, row_key, puts
FROM (SELECT row_key, count(*) AS puts FROM (SELECT DISTINCT row_key, seq FROM cell_mutations WHERE op = 'put') GROUP BY ALL)
ORDER BY rank LIMIT 100"""


def out_of_order_mutations(spark: SparkSession, data_dir: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Mutations that arrived in a later batch than some newer mutation of their key."""
    muts = ordered.materialize(_log(spark, data_dir).groupBy("row_key", "seq").agg(F.min("batch_id").alias("batch_id")))
    bucketed = ordered.with_order_buckets(muts, ["row_key"], "seq", rows_per_bucket)
    newer = ordered.suffix_min_after(bucketed, ["row_key"], "seq", "batch_id", "first_newer_batch")
    return newer.filter(F.col("first_newer_batch") < F.col("batch_id")).select(
        "row_key", "seq", "batch_id", "first_newer_batch"
    )


OUT_OF_ORDER_MUTATIONS_SQL = """WITH m AS (SELECT row_key, seq, min(batch_id) AS batch_id FROM cell_mutations GROUP BY ALL),
n AS (SELECT row_key, seq, batch_id,
             min(batch_id) OVER (PARTITION BY row_key ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_newer_batch
      FROM m)
SELECT * FROM n WHERE first_newer_batch < batch_id"""


def cell_version_history(spark: SparkSession, data_dir: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Every put cell with the seq range during which its value was current.

    valid_to_seq is the first later event that ends the value: the next put
    or column delete of the same cell, a delete of its family, or a delete
    of its row.  Puts and deletes form one stream; a hot key's is cut into
    seq buckets and spreads over many tasks.  All three scopes refine the row key:
    after one shuffle by (row_key, bucket) the row, family and cell windows
    run in turn on the same partitions, coarsest first.  An end that lies in
    a later bucket is carried with one summary row per scope key and bucket.
    """
    # The de-duplicated log is read by the count per key and by the scan; a
    # reliable checkpoint in the shared folder keeps that to one shuffle.
    log = ordered.materialize(_log(spark, data_dir).select("row_key", "seq", "op", "family", "qualifier", "value").distinct())
    # One value per put cell, chosen as everywhere else when a mutation writes a cell twice.
    puts = log.filter(C.is_put()).groupBy(*C.CELL, "seq").agg(
        F.max_by("value", F.struct(F.col("value").isNotNull(), F.col("value"))).alias("value")
    )
    scope = F.when(C.is_column_delete(), "column").when(C.is_family_delete(), "family").otherwise("row")
    deletes = log.filter(C.is_delete()).select(*C.CELL, "seq", scope.alias("_kind"), F.lit(None).cast("string").alias("value"))
    events = puts.select(*C.CELL, "seq", F.lit("put").alias("_kind"), "value").unionByName(deletes)
    bucketed = ordered.with_order_buckets(events, ["row_key"], "seq", rows_per_bucket)
    scopes = [
        (["row_key"], F.col("_kind") == "row", "_row_end"),
        (["row_key", "family"], F.col("_kind") == "family", "_family_end"),
        (C.CELL, F.col("_kind").isin("put", "column"), "_cell_end"),
    ]
    scanned = bucketed
    for keys, ends, out in scopes:
        later = Window.partitionBy(*keys, ordered.BUCKET).orderBy(F.col("seq").desc()).rangeBetween(Window.unboundedPreceding, -1)
        scanned = scanned.withColumn(out, F.min(F.when(ends, F.col("seq"))).over(later))
    for keys, ends, out in scopes:
        carried = ordered.later_bucket_min(bucketed, keys, F.when(ends, F.col("seq")), "_carried")
        scanned = ordered.null_safe_join(scanned, carried, [*keys, ordered.BUCKET]).withColumn(
            out, F.least(out, "_carried")
        ).drop("_carried")
    return scanned.filter(F.col("_kind") == "put").select(
        *C.CELL,
        F.col("seq").alias("valid_from_seq"),
        F.least("_cell_end", "_family_end", "_row_end").alias("valid_to_seq"),
        "value",
    )


CELL_VERSION_HISTORY_SQL = """WITH l AS (SELECT DISTINCT row_key, seq, op, family, qualifier, value FROM cell_mutations),
p AS (SELECT row_key, family, qualifier, seq, arg_max_null(value, (value IS NOT NULL, value)) AS value
      FROM l WHERE op = 'put' GROUP BY ALL),
e AS (SELECT p.row_key, p.family, p.qualifier, p.seq,
        (SELECT min(x.seq) FROM l x WHERE x.row_key = p.row_key AND x.seq > p.seq AND (
            (x.op = 'put' AND x.family IS NOT DISTINCT FROM p.family AND x.qualifier IS NOT DISTINCT FROM p.qualifier)
         OR (x.op = 'delete' AND (x.family IS NULL OR (x.family = p.family AND (x.qualifier IS NULL OR x.qualifier = p.qualifier))))))
        AS valid_to_seq
      FROM (SELECT DISTINCT row_key, family, qualifier, seq FROM p) p)
SELECT p.row_key, p.family, p.qualifier, p.seq AS valid_from_seq, e.valid_to_seq, p.value
FROM p JOIN e ON p.row_key = e.row_key AND p.family IS NOT DISTINCT FROM e.family
  AND p.qualifier IS NOT DISTINCT FROM e.qualifier AND p.seq = e.seq"""


PERIOD_START = "2026-03-01 00:00:00"
PERIOD_HOURS = 168


def state_after_each_hour(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, hours: int = PERIOD_HOURS
) -> DataFrame:
    """Keyed-table and index sizes at the end of each hour of the period."""
    import datetime as dt

    from tidemark.operators.history import state_after_each_hour as sizes

    begin = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    start_us = int(begin.timestamp()) * 1_000_000
    return sizes(_log(spark, data_dir), start_us, hours)


STATE_AFTER_EACH_HOUR_SQL = """WITH hours AS (
  SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00' + (i + 1) * INTERVAL 1 HOUR AS hour_end FROM range(168) t(i)),
p AS (SELECT h.hour_end, m.* FROM hours h JOIN cell_mutations m ON m.ts < h.hour_end),
cell AS (SELECT hour_end, row_key, family, qualifier, max(seq) AS ps FROM p WHERE op = 'put' GROUP BY ALL),
rd AS (SELECT hour_end, row_key, max(seq) AS d FROM p WHERE op = 'delete' AND family IS NULL GROUP BY ALL),
fd AS (SELECT hour_end, row_key, family, max(seq) AS d FROM p
       WHERE op = 'delete' AND family IS NOT NULL AND qualifier IS NULL GROUP BY ALL),
cd AS (SELECT hour_end, row_key, family, qualifier, max(seq) AS d FROM p
       WHERE op = 'delete' AND family IS NOT NULL AND qualifier IS NOT NULL GROUP BY ALL),
live AS (
  SELECT c.hour_end, c.row_key FROM cell c
  LEFT JOIN rd ON rd.hour_end = c.hour_end AND rd.row_key = c.row_key
  LEFT JOIN fd ON fd.hour_end = c.hour_end AND fd.row_key = c.row_key AND fd.family = c.family
  LEFT JOIN cd ON cd.hour_end = c.hour_end AND cd.row_key = c.row_key AND cd.family = c.family AND cd.qualifier = c.qualifier
  WHERE c.ps > greatest(coalesce(rd.d, -1), coalesce(fd.d, -1), coalesce(cd.d, -1))),
fld AS (SELECT hour_end, row_key, qualifier, max(seq) AS ps FROM p WHERE op = 'put' AND qualifier IS NOT NULL GROUP BY ALL),
ad AS (SELECT hour_end, row_key, max(seq) AS d FROM p WHERE op = 'delete' GROUP BY ALL),
lf AS (SELECT f.hour_end, f.row_key FROM fld f LEFT JOIN ad ON ad.hour_end = f.hour_end AND ad.row_key = f.row_key
       WHERE f.ps > coalesce(ad.d, -1)),
a AS (SELECT hour_end, count(DISTINCT row_key) AS live_keys, count(*) AS live_cells FROM live GROUP BY ALL),
b AS (SELECT hour_end, count(DISTINCT row_key) AS documents, count(*) AS fields FROM lf GROUP BY ALL)
SELECT h.hour_end, coalesce(a.live_keys, 0) AS live_keys, coalesce(a.live_cells, 0) AS live_cells,
       coalesce(b.documents, 0) AS documents, coalesce(b.fields, 0) AS fields
FROM hours h LEFT JOIN a USING (hour_end) LEFT JOIN b USING (hour_end)"""


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot cell with its whole row rendered as one JSON object (null members omitted)."""
    from tidemark.functions.render import row_json

    cells = read_table(spark, data_dir, "table_cells")
    return cells.select("row_key", "family", "qualifier", row_json(["row_key", "family", "qualifier", "value", "seq"]).alias("json"))


#: Two-second batches in a day.
DAY_OF_BATCHES = 43_200


def merge_daily_changes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each day's arrived mutations into the saved table; returns every cell that a merge changed.

    The table begins as the snapshot.  Merges made before are not repeated, so
    running the job again on the same `table_dir` changes nothing.
    """
    out = table_dir or work_dir(spark, "current_table")
    current_table.merge(spark, out, C.snapshot_as_puts(read_table(spark, data_dir, "table_cells")), -1)
    log = _log(spark, data_dir)
    day = F.floor(F.col("batch_id") / DAY_OF_BATCHES)
    for merge_id in sorted(r[0] for r in log.select(day).distinct().collect()):
        of_day = F.col("batch_id").between(merge_id * DAY_OF_BATCHES, (merge_id + 1) * DAY_OF_BATCHES - 1)
        current_table.merge(spark, out, log.where(of_day), merge_id)
    return current_table.reported_changes(spark, out).where("merge_id >= 0")


# One replay per merge, compared with the one before.
MERGE_DAILY_CHANGES_SQL = """WITH merges AS (SELECT DISTINCT batch_id // 43200 AS merge_id FROM cell_mutations),
stages AS (SELECT merge_id FROM merges UNION ALL SELECT -1),
log AS (
  SELECT DISTINCT row_key, seq, op, family, qualifier, value, batch_id // 43200 AS merged FROM cell_mutations
  UNION ALL SELECT row_key, seq, 'put', family, qualifier, value, -1 FROM table_cells),
cells AS (
  SELECT s.merge_id, row_key, family, qualifier, max(seq) AS seq, arg_max_null(value, (seq, value IS NOT NULL, value)) AS value
  FROM stages s JOIN log ON merged <= s.merge_id WHERE op = 'put' GROUP BY ALL),
masks AS (
  SELECT c.merge_id, c.row_key, c.family, c.qualifier, max(d.seq) AS masked
  FROM cells c JOIN log d ON d.op = 'delete' AND d.row_key = c.row_key AND d.merged <= c.merge_id
    AND (d.family IS NULL OR (d.family = c.family AND (d.qualifier IS NULL OR d.qualifier = c.qualifier)))
  GROUP BY ALL),
live AS (
  SELECT c.* FROM cells c LEFT JOIN masks m ON m.merge_id = c.merge_id AND m.row_key = c.row_key
    AND m.family IS NOT DISTINCT FROM c.family AND m.qualifier IS NOT DISTINCT FROM c.qualifier
  WHERE masked IS NULL OR seq > masked),
before AS (SELECT m.merge_id, (SELECT max(s.merge_id) FROM stages s WHERE s.merge_id < m.merge_id) AS previous FROM merges m),
sides AS (
  SELECT b.merge_id, row_key, family, qualifier, value, seq, false AS now FROM before b JOIN live l ON l.merge_id = b.previous
  UNION ALL SELECT merge_id, row_key, family, qualifier, value, seq, true FROM live WHERE merge_id >= 0)
SELECT merge_id, row_key, family, qualifier, max(value) FILTER (NOT now) AS old_value, max(seq) FILTER (NOT now) AS old_seq,
       max(value) FILTER (now) AS value, max(seq) FILTER (now) AS seq
FROM sides GROUP BY ALL
HAVING old_seq IS DISTINCT FROM max(seq) FILTER (now) OR old_value IS DISTINCT FROM max(value) FILTER (now)"""


def document_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a document field with the value it replaced."""
    return document_changes(_log(spark, data_dir))


# For each field the put before and the deletes around it, by correlated lookups.
DOCUMENT_CHANGE_FEED_SQL = f"""WITH f AS (SELECT row_key, seq, field, value FROM ({CELLS_TO_DOCUMENT_SQL})),
d AS (SELECT DISTINCT row_key, seq FROM cell_mutations WHERE op = 'delete'),
p AS (SELECT f.*, (SELECT min(d.seq) FROM d WHERE d.row_key = f.row_key AND d.seq >= f.seq) AS gone,
             lead(seq) OVER (PARTITION BY row_key, field ORDER BY seq) AS next_seq,
             lag(seq) OVER (PARTITION BY row_key, field ORDER BY seq) AS prev_seq,
             lag(value) OVER (PARTITION BY row_key, field ORDER BY seq) AS prev_value FROM f),
q AS (SELECT p.*, prev_seq IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.row_key = p.row_key AND d.seq >= p.prev_seq AND d.seq < p.seq) AS held FROM p)
SELECT row_key AS doc_id, seq, 'upsert' AS action, field, CASE WHEN held THEN prev_value END AS old_value, CASE WHEN held THEN prev_seq END AS old_seq, value FROM q
UNION ALL SELECT row_key, gone, 'delete', field, value, seq, NULL FROM p WHERE gone IS NOT NULL AND (next_seq IS NULL OR gone < next_seq)"""
