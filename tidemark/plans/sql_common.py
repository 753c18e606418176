"""SQL fragments shared by the statements that state jobs' results (DuckDB dialect)."""

# Distinct user messages decoded and screened; reason is the first that applies.
SCREENED_USER_MESSAGES = r"""
screened_base AS (
  SELECT partition_id, msg_offset, msg_key, value, ts,
         value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') AS blank
  FROM (SELECT DISTINCT ON (partition_id, msg_offset) * FROM user_messages)
), screened_obj AS (
  SELECT *, NOT blank AND json_valid(value)
            AND regexp_full_match(value, '(?s)[ \t\r\n]*\{.*\}[ \t\r\n]*') AS is_obj
  FROM screened_base
), screened_fields AS (
  SELECT partition_id, msg_offset, msg_key, value, ts, blank, is_obj,
         NOT blank AND NOT is_obj AS corrupt,
         CASE WHEN is_obj THEN json_extract_string(value, '$.id') END AS id,
         CASE WHEN is_obj THEN json_extract_string(value, '$.name') END AS name,
         CASE WHEN is_obj THEN json_extract_string(value, '$.sex') END AS sex
  FROM screened_obj
), screened AS (
  SELECT *, reason IS NULL AS valid FROM (
    SELECT *, CASE WHEN blank THEN 'empty' WHEN corrupt THEN 'malformed'
                   WHEN id IS NULL OR name IS NULL OR sex IS NULL THEN 'missing_field'
                   WHEN id = '' THEN 'empty_key' END AS reason
    FROM screened_fields)
)
"""


def age_sql(id_expr: str, as_of_year: int) -> str:
    """Age rule as a DuckDB expression over `id_expr`."""
    part = f"substr({id_expr}, 7, 4)"
    return (
        f"CAST(CASE WHEN {id_expr} IS NULL THEN NULL WHEN length({id_expr}) <= 10 THEN 0 "
        f"WHEN regexp_full_match({part}, '[+-]?[0-9]+') THEN {as_of_year} - CAST({part} AS INTEGER) END AS INTEGER)"
    )


# Current profile per id: the latest valid message by (ts, partition_id, msg_offset).
CURRENT_PROFILES = r"""
current_profiles AS (
  SELECT id, arg_max(name, (ts, partition_id, msg_offset)) AS name,
             arg_max(sex, (ts, partition_id, msg_offset)) AS sex
  FROM screened WHERE valid GROUP BY id
)
"""

# Keyed-table replay: live cells after masking by covering deletes.
LATEST_ROW_STATE = r"""
lrs_cells AS (
  SELECT row_key, family, qualifier,
         arg_max_null(value, (seq, value IS NOT NULL, value)) FILTER (WHERE op = 'put') AS value,
         max(seq) FILTER (WHERE op = 'put') AS seq
  FROM lrs_log WHERE op = 'put' GROUP BY ALL
), lrs_dels AS (
  SELECT c.row_key, c.family, c.qualifier, c.value, c.seq,
         (SELECT max(d.seq) FROM lrs_log d WHERE d.op = 'delete' AND d.row_key = c.row_key
            AND (d.family IS NULL OR (d.family = c.family AND (d.qualifier IS NULL OR d.qualifier = c.qualifier)))) AS masked
  FROM lrs_cells c
), latest_row_state AS (
  SELECT row_key, family, qualifier, value, seq FROM lrs_dels WHERE masked IS NULL OR seq > masked
)
"""

INDEX_STATE = r"""
idx_fields AS (
  SELECT row_key, qualifier, arg_max_null(value, (seq, family IS NOT NULL, family, value IS NOT NULL, value)) AS value, max(seq) AS put_seq
  FROM idx_log WHERE op = 'put' AND qualifier IS NOT NULL GROUP BY ALL
), idx_dels AS (
  SELECT row_key, max(seq) AS last_delete FROM idx_log WHERE op = 'delete' GROUP BY ALL
), index_state AS (
  SELECT f.row_key AS doc_id, f.qualifier AS field, f.value
  FROM idx_fields f LEFT JOIN idx_dels d USING (row_key)
  WHERE d.last_delete IS NULL OR f.put_seq > d.last_delete
)
"""

# The mutation log continued by one put per valid user message from group1's position on (needs `screened` and `starts`).
CHAINED_LOG = r"""
fresh AS (
  SELECT id, name, sex, (SELECT max(seq) FROM cell_mutations) + row_number() OVER (ORDER BY s.ts, partition_id, s.msg_offset) AS seq
  FROM screened s LEFT JOIN starts USING (partition_id) WHERE s.valid AND s.msg_offset >= coalesce(starts.start_offset, 0)
), idx_log AS (
  SELECT row_key, seq, op, family, qualifier, value FROM cell_mutations
  UNION ALL SELECT id, seq, 'put', 'cf1', 'name', name FROM fresh
  UNION ALL SELECT id, seq, 'put', 'cf2', 'sex', sex FROM fresh
)
"""

# Tokens of each non-null line, split on single spaces with trailing empties dropped.
WORD_TOKENS = r"""
word_lines AS (
  SELECT partition_id, msg_offset, ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_feed WHERE value IS NOT NULL
), word_tokens AS (
  SELECT partition_id, msg_offset, ts, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS word
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS pos FROM word_lines)
)
"""
