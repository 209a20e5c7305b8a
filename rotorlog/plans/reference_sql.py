"""Reference SQL for checking event and search queries with DuckDB.

Each constant is a DuckDB query over the input tables, registered as views
under their own names (``event_lines``, ``feed_files``, ``index_fields``,
``search_terms``). The SQL states what a query returns, independently of how
the Spark job computes it. Series queries have no SQL here: DuckDB has no
zlib inflate, so they are checked by packing known samples and reading them
back instead.
"""

from __future__ import annotations

# Every non-header event line with its fields, key columns and first failed check.
KEYED_EVENT_LINES = r"""
WITH m AS (
  SELECT source_file, fleet_id, load_id FROM feed_files WHERE feed = 'event'
), s AS (
  SELECT l.source_file, l.line_no, l.line, m.fleet_id, m.load_id, string_split(l.line, chr(9)) AS f
  FROM event_lines l JOIN m USING (source_file)
), p AS (
  SELECT *, len(f) AS n_fields, coalesce(f[3] = 'OPTIME', false) AS is_header,
         f[1] AS rdf_name, f[2] AS sn, f[3] AS op_time, f[4] AS event_id, f[5] AS event_name,
         f[6] AS event_time, f[7] AS duration, f[8] AS exceedance, f[9] AS pilot_initiated,
         f[10] AS has_lds, f[11] AS event_type, f[12] AS event_func, f[13] AS insert_idx, f[14] AS lds_data
  FROM s
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(op_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:?\d{2})')
         THEN epoch_ms(try_strptime(regexp_replace(op_time, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')) END AS op_ms,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:?\d{2})')
         THEN epoch_ms(try_strptime(regexp_replace(event_time, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')) END AS event_ms
  FROM p WHERE NOT is_header
), e AS (
  SELECT *,
    CASE WHEN n_fields < 14 THEN 'too_few_fields'
         WHEN op_ms IS NULL THEN 'bad_op_time'
         WHEN op_ms < 0 THEN 'op_before_1970'
         WHEN event_ms IS NULL THEN 'bad_event_time'
         WHEN contains(fleet_id, '|') OR contains(sn, '|') OR contains(event_id, '|') THEN 'separator_in_key'
    END AS error
  FROM t
), h AS (
  SELECT *, event_ms - op_ms AS "offset",
    list_reduce(list_prepend(0::BIGINT, list_transform(string_split(fleet_id || sn, ''), lambda x: unicode(x)::BIGINT)),
                lambda a, x: (a * 31 + x) % 4294967296) AS hu
  FROM e WHERE error IS NULL
), k AS (
  SELECT *, abs((CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END) % 100)::INTEGER AS salt,
    fleet_id || '|' || sn || '|' || (9223372036854775807 - op_ms)::VARCHAR || '|' || event_id || '|' || "offset"::VARCHAR AS logical_key
  FROM h
), keyed AS (
  SELECT *, unhex(printf('%04x', salt)) || encode(logical_key) AS row_key, least(salt // 10, 9)::INTEGER AS bucket
  FROM k
)
"""

# The event table: one row per row key, greatest load_id then greatest field tuple.
EVENT_TABLE = KEYED_EVENT_LINES + r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY load_id DESC, rdf_name DESC, sn DESC, op_time DESC,
      event_id DESC, event_name DESC, event_time DESC, duration DESC, exceedance DESC, pilot_initiated DESC,
      has_lds DESC, event_type DESC, event_func DESC, insert_idx DESC, lds_data DESC) AS rn
  FROM keyed
), event_table AS (
  SELECT fleet_id, sn, op_ms, event_id, "offset", salt, logical_key, row_key, bucket, load_id, rdf_name, op_time,
         event_name, event_time, duration, exceedance, pilot_initiated, has_lds, event_type, event_func,
         insert_idx, lds_data
  FROM ranked WHERE rn = 1
)
"""

READ_EVENT_FEED = KEYED_EVENT_LINES + """
SELECT source_file, line_no, fleet_id, load_id, rdf_name, sn, op_time, event_id, event_name, event_time, duration,
       exceedance, pilot_initiated, has_lds, event_type, event_func, insert_idx, lds_data
FROM e WHERE n_fields >= 14
"""

KEY_EVENT_ROWS = KEYED_EVENT_LINES + """
SELECT source_file, line_no, fleet_id, sn, op_ms, event_id, "offset", salt, logical_key, row_key, bucket, load_id
FROM keyed
"""

EVENT_LOAD_REJECTS = KEYED_EVENT_LINES + """
SELECT source_file, line_no, error, line FROM e WHERE error IS NOT NULL
"""

EVENT_REJECT_SUMMARY = KEYED_EVENT_LINES + """
SELECT source_file, error, count(*) AS rejected FROM e WHERE error IS NOT NULL GROUP BY source_file, error
"""

LOAD_EVENT_FEED = EVENT_TABLE + """
SELECT * FROM event_table
"""

LATEST_EVENT_ROWS = KEYED_EVENT_LINES + """
, ranked AS (
  SELECT row_key, load_id, lds_data, count(*) OVER (PARTITION BY row_key) AS versions,
         row_number() OVER (PARTITION BY row_key ORDER BY load_id DESC, rdf_name DESC, sn DESC, op_time DESC,
           event_id DESC, event_name DESC, event_time DESC, duration DESC, exceedance DESC, pilot_initiated DESC,
           has_lds DESC, event_type DESC, event_func DESC, insert_idx DESC, lds_data DESC) AS rn
  FROM keyed
)
SELECT row_key, load_id, versions, lds_data FROM ranked WHERE rn = 1
"""

OVERWRITTEN_EVENT_KEYS = KEYED_EVENT_LINES + """
SELECT row_key, count(*) AS rows,
       count(DISTINCT (rdf_name, sn, op_time, event_id, event_name, event_time, duration, exceedance,
                       pilot_initiated, has_lds, event_type, event_func, insert_idx, lds_data)) AS versions,
       count(DISTINCT load_id) AS loads, max(load_id) AS winning_load_id
FROM keyed GROUP BY row_key HAVING count(*) > 1
"""

FILTER_KEY_REGEX = EVENT_TABLE + r"""
SELECT row_key, logical_key, row_number() OVER (ORDER BY row_key)::INTEGER AS key_rank
FROM event_table WHERE regexp_matches(logical_key, '\|312\|')
"""

SCAN_SALT_RANGE_REGEX = EVENT_TABLE + """
SELECT row_key, logical_key, lds_data, row_number() OVER (ORDER BY row_key)::INTEGER AS key_rank
FROM event_table WHERE row_key >= '\\x00\\x06'::BLOB AND row_key < '\\x00\\x08'::BLOB
  AND regexp_matches(logical_key, '312')
"""

SCAN_COUNT_ROWS_CELLS = EVENT_TABLE + """
SELECT count(*) AS rows, 14 * count(*) AS cells
FROM event_table WHERE row_key >= '\\x00\\x06'::BLOB AND row_key < '\\x00\\x08'::BLOB
  AND regexp_matches(logical_key, '312')
"""

SCAN_KEY_RANGE = EVENT_TABLE + """
SELECT row_key, salt, bucket, logical_key, load_id, row_number() OVER (ORDER BY row_key)::INTEGER AS key_rank
FROM event_table WHERE row_key >= '\\x00\\x00'::BLOB AND row_key < '\\x00\\x32'::BLOB
"""

SCAN_KEY_PREFIX = EVENT_TABLE + """
SELECT row_key, op_ms, event_id, "offset", row_number() OVER (ORDER BY row_key)::INTEGER AS key_rank
FROM event_table WHERE fleet_id = 'F1' AND sn = 'tail_num_000073'
"""

GET_EVENT_ROW = EVENT_TABLE + """
SELECT row_key, load_id, sn, op_time, event_id, event_time, lds_data
FROM event_table WHERE row_key = (SELECT min(row_key) FROM event_table) OR row_key = '\\xFF\\xFF'::BLOB
"""

FIND_EVENT_ID_OFFSET = EVENT_TABLE + """
SELECT row_key, fleet_id, sn, op_ms FROM event_table WHERE event_id = '175' AND "offset" = 0
"""

ENTITY_EVENT_HISTORY = EVENT_TABLE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY row_key)::INTEGER AS rank, row_key, op_ms, event_id, "offset", event_name
  FROM event_table
  WHERE fleet_id = 'F1' AND sn = 'tail_num_000073' AND op_ms >= 1433116800000 AND op_ms < 1435708800000
) WHERE rank <= 500
"""

DAILY_EVENT_TYPE_COUNTS = EVENT_TABLE + """
SELECT fleet_id, (DATE '1970-01-01' + CAST(floor(op_ms / 86400000) AS INTEGER)) AS day, event_type,
       count(*) AS events, count(DISTINCT sn) AS aircraft, count(*) FILTER (WHERE exceedance = '1') AS exceedances
FROM event_table GROUP BY ALL
"""

# Typed search documents over the event table, before the schema cut.
_TYPED_DOCUMENTS = EVENT_TABLE + r"""
, typed AS (
  SELECT upper(hex(row_key)) AS doc_id, load_id, rdf_name AS RDF_Name, sn AS SN, op_time AS OpTime,
    event_id AS Event_ID, event_name AS Event_Name, event_time AS "Timestamp",
    CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN try_cast(duration AS INTEGER) END AS Duration,
    CASE WHEN regexp_full_match(exceedance, '[+-]?[0-9]+') THEN try_cast(exceedance AS INTEGER) END AS Exceedence,
    CASE lower(pilot_initiated) WHEN 'true' THEN true WHEN 'false' THEN false END AS Pilot_initiated,
    CASE lower(has_lds) WHEN 'true' THEN true WHEN 'false' THEN false END AS Has_LDS,
    event_type AS Event_Type, event_func AS Event_Func, lds_data AS LDS_Data
  FROM event_table
)
"""

EVENT_DOCUMENTS = _TYPED_DOCUMENTS + """
SELECT * FROM typed
"""

# Postings of every indexed, non-null document field.
_POSTINGS = _TYPED_DOCUMENTS + """
, long AS (
  SELECT doc_id, load_id, 'RDF_Name' AS field, RDF_Name AS term FROM typed
  UNION ALL SELECT doc_id, load_id, 'SN', SN FROM typed
  UNION ALL SELECT doc_id, load_id, 'OpTime', OpTime FROM typed
  UNION ALL SELECT doc_id, load_id, 'Event_ID', Event_ID FROM typed
  UNION ALL SELECT doc_id, load_id, 'Event_Name', Event_Name FROM typed
  UNION ALL SELECT doc_id, load_id, 'Timestamp', "Timestamp" FROM typed
  UNION ALL SELECT doc_id, load_id, 'Duration', CAST(Duration AS VARCHAR) FROM typed
  UNION ALL SELECT doc_id, load_id, 'Exceedence', CAST(Exceedence AS VARCHAR) FROM typed
  UNION ALL SELECT doc_id, load_id, 'Pilot_initiated', CAST(Pilot_initiated AS VARCHAR) FROM typed
  UNION ALL SELECT doc_id, load_id, 'Has_LDS', CAST(Has_LDS AS VARCHAR) FROM typed
  UNION ALL SELECT doc_id, load_id, 'Event_Type', Event_Type FROM typed
  UNION ALL SELECT doc_id, load_id, 'Event_Func', Event_Func FROM typed
  UNION ALL SELECT doc_id, load_id, 'Insert_IDX', NULL FROM typed
  UNION ALL SELECT doc_id, load_id, 'LDS_Data', LDS_Data FROM typed
), postings AS (
  SELECT l.field, l.term, l.doc_id, l.load_id FROM long l
  JOIN index_fields f ON f.field_name = l.field AND f.indexed
  WHERE l.term IS NOT NULL
)
"""

DOCUMENT_FACET_COUNTS = _POSTINGS + """
SELECT field, term, count(DISTINCT doc_id) AS docs FROM postings GROUP BY field, term
"""

SEARCH_DOCUMENTS = _POSTINGS + """
, wanted AS (
  SELECT DISTINCT request_id, field, term, mode FROM search_terms
), need AS (
  SELECT request_id, count(*) FILTER (WHERE mode = 'all') AS n_all
  FROM wanted GROUP BY request_id
), hits AS (
  SELECT w.request_id, p.doc_id, max(p.load_id) AS load_id,
         count(*) FILTER (WHERE w.mode = 'all') AS hit_all, count(*) FILTER (WHERE w.mode = 'any') AS hit_any
  FROM wanted w JOIN postings p ON p.field = w.field AND p.term = w.term
  GROUP BY w.request_id, p.doc_id
)
SELECT h.request_id, h.doc_id, h.load_id FROM hits h JOIN need n USING (request_id)
WHERE CASE WHEN n.n_all > 0 THEN h.hit_all = n.n_all ELSE h.hit_any >= 1 END
"""

SEARCH_THEN_FETCH_LDS = SEARCH_DOCUMENTS.replace(
    "SELECT h.request_id, h.doc_id, h.load_id FROM hits h JOIN need n USING (request_id)",
    "SELECT h.request_id, h.doc_id, et.sn, et.op_ms, et.lds_data FROM hits h JOIN need n USING (request_id)"
    " JOIN event_table et ON upper(hex(et.row_key)) = h.doc_id")

OPERATION_EVENT_SUMMARY = _TYPED_DOCUMENTS + """
SELECT et.fleet_id, et.sn, et.op_ms, count(*) AS n_events,
       count(*) FILTER (WHERE t.Exceedence = 1) AS n_exceedance,
       count(*) FILTER (WHERE t.Pilot_initiated) AS n_pilot,
       sum(CAST(t.Duration AS BIGINT)) AS total_duration,
       min(et."offset") AS first_offset, max(et."offset") AS last_offset
FROM event_table et JOIN typed t ON t.doc_id = upper(hex(et.row_key))
GROUP BY et.fleet_id, et.sn, et.op_ms
"""

EVENT_CELLS = EVENT_TABLE + """
SELECT row_key, 'f' AS family, qualifier, encode(value) AS value, load_id FROM (
  UNPIVOT (SELECT row_key, load_id, rdf_name AS "F", sn AS "SN", op_time AS "OT", event_id AS "EI",
                  event_name AS "EN", event_time AS "T", duration AS "D", exceedance AS "X",
                  pilot_initiated AS "PI", has_lds AS "HL", event_type AS "ET", event_func AS "EF",
                  insert_idx AS "II", lds_data AS "LD" FROM event_table)
  ON "F", "SN", "OT", "EI", "EN", "T", "D", "X", "PI", "HL", "ET", "EF", "II", "LD"
  INTO NAME qualifier VALUE value
)
"""

CELLS_TO_RECORDS = EVENT_TABLE + """
SELECT row_key, rdf_name, sn, op_time, event_id, event_name, event_time, duration, exceedance, pilot_initiated,
       has_lds, event_type, event_func, insert_idx, lds_data
FROM event_table
"""

NORMALIZE_DOCUMENT_DATES = KEYED_EVENT_LINES + r"""
, d AS (
  SELECT source_file, line_no, coalesce(
      try_strptime(op_time, '%B %-d, %Y'), try_strptime(op_time, '%Y-%m-%d'),
      try_strptime(op_time, '%B %-d,%Y'), try_strptime(op_time, '%Y-%m-%dT%H:%M:%S.%gZ')) AS ts
  FROM e WHERE n_fields >= 14
)
SELECT source_file, line_no, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS dated FROM d
"""

REDELIVERED_LINES = r"""
SELECT feed, line, count(*) AS occurrences, count(DISTINCT source_file) AS files FROM (
  SELECT 'event' AS feed, source_file, line FROM event_lines
  UNION ALL SELECT 'series', source_file, line FROM series_lines
)
WHERE line <> '' AND coalesce(string_split(line, chr(9))[3] <> 'OPTIME', true)
GROUP BY feed, line HAVING count(*) > 1
"""


# The event table as if files that were sent again had never come.
WITHDRAW_LANDING_FILES = EVENT_TABLE.replace("FROM keyed", "FROM keyed WHERE NOT contains(source_file, 'evt_resend_')") + """
SELECT * FROM event_table
"""

# The event table with its keys spread over 10 regions of 5 salts.
NAMED_EVENT_TABLE = EVENT_TABLE + r"""
, spread AS (
  SELECT e.*, abs((CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END) % 50)::INTEGER AS own_salt
  FROM event_table e JOIN (SELECT DISTINCT fleet_id, sn, hu FROM keyed) USING (fleet_id, sn)
)
SELECT unhex(printf('%04x', own_salt)) || encode(logical_key) AS row_key, own_salt AS salt,
       least(own_salt // 5, 9)::INTEGER AS bucket, logical_key, load_id, event_name, duration, lds_data
FROM spread
"""

EVENT_CHANGE_FEED = KEYED_EVENT_LINES + """
, offered AS (
  SELECT *, [rdf_name, sn, op_time, event_id, event_name, event_time, duration, exceedance, pilot_initiated,
             has_lds, event_type, event_func, insert_idx, lds_data] AS texts,
    ['rdf_name', 'sn', 'op_time', 'event_id', 'event_name', 'event_time', 'duration', 'exceedance', 'pilot_initiated',
     'has_lds', 'event_type', 'event_func', 'insert_idx', 'lds_data'] AS names
  FROM keyed
), winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, load_id ORDER BY texts DESC) AS rn FROM offered) WHERE rn = 1
), compared AS (
  SELECT *, lag(texts) OVER (PARTITION BY row_key ORDER BY load_id) AS before FROM winners
), changes AS (
  SELECT *, list_filter(names, lambda name, i: before IS NULL OR texts[i] IS DISTINCT FROM before[i]) AS changed_fields FROM compared
)
SELECT load_id, row_key, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change, changed_fields,
       rdf_name, sn, op_time, event_id, event_name, event_time, duration, exceedance, pilot_initiated, has_lds,
       event_type, event_func, insert_idx, lds_data
FROM changes WHERE len(changed_fields) > 0
"""

RECURRING_EXCEEDANCES = EVENT_TABLE + """
, operations AS (
  SELECT fleet_id, sn, op_ms, row_number() OVER (PARTITION BY fleet_id, sn ORDER BY op_ms) AS place
  FROM (SELECT DISTINCT fleet_id, sn, op_ms FROM event_table)
), shown AS (
  SELECT fleet_id, sn, event_id, op_ms, count(*) AS n FROM event_table WHERE exceedance = '1' GROUP BY ALL
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY fleet_id, sn, event_id ORDER BY op_ms) AS run
  FROM shown JOIN operations USING (fleet_id, sn, op_ms)
)
SELECT fleet_id, sn, event_id, min(op_ms) AS first_op_ms, max(op_ms) AS last_op_ms, count(*) AS operations, sum(n)::BIGINT AS events
FROM runs GROUP BY fleet_id, sn, event_id, run HAVING count(*) > 1
"""

def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has reference SQL.

    Loads applied one batch at a time, interrupted and rerun, or streamed in
    must all end in the same event table as the bulk load.
    """
    return {
        "read_event_feed": READ_EVENT_FEED,
        "key_event_rows": KEY_EVENT_ROWS,
        "event_load_rejects": EVENT_LOAD_REJECTS,
        "event_reject_summary": EVENT_REJECT_SUMMARY,
        "load_event_feed": LOAD_EVENT_FEED,
        "upsert_event_batch": LOAD_EVENT_FEED,
        "restart_event_load": LOAD_EVENT_FEED,
        "stream_load_event_feed": LOAD_EVENT_FEED,
        "load_landing_folder": LOAD_EVENT_FEED,
        "compact_keyed_table": LOAD_EVENT_FEED,
        "withdraw_landing_files": WITHDRAW_LANDING_FILES,
        "named_event_table": NAMED_EVENT_TABLE,
        "event_change_feed": EVENT_CHANGE_FEED,
        "recurring_exceedances": RECURRING_EXCEEDANCES,
        "latest_event_rows": LATEST_EVENT_ROWS,
        "overwritten_event_keys": OVERWRITTEN_EVENT_KEYS,
        "filter_key_regex": FILTER_KEY_REGEX,
        "scan_salt_range_regex": SCAN_SALT_RANGE_REGEX,
        "scan_count_rows_cells": SCAN_COUNT_ROWS_CELLS,
        "scan_key_range": SCAN_KEY_RANGE,
        "scan_key_prefix": SCAN_KEY_PREFIX,
        "get_event_row": GET_EVENT_ROW,
        "find_event_id_offset": FIND_EVENT_ID_OFFSET,
        "entity_event_history": ENTITY_EVENT_HISTORY,
        "daily_event_type_counts": DAILY_EVENT_TYPE_COUNTS,
        "event_documents": EVENT_DOCUMENTS,
        "stream_event_index": EVENT_DOCUMENTS,
        "document_facet_counts": DOCUMENT_FACET_COUNTS,
        "search_documents": SEARCH_DOCUMENTS,
        "search_then_fetch_lds": SEARCH_THEN_FETCH_LDS,
        "operation_event_summary": OPERATION_EVENT_SUMMARY,
        "event_cells": EVENT_CELLS,
        "cells_to_records": CELLS_TO_RECORDS,
        "normalize_document_dates": NORMALIZE_DOCUMENT_DATES,
        "redelivered_lines": REDELIVERED_LINES,
    }
