"""Reference SQL (DuckDB) of the merge plans, used by the tests to check them."""

from doctally.plans.sql_rules import (
    COMPLETE,
    KEY,
    LIST_HEADER,
    REPORT_CELLS,
    REPORT_HEADER,
    WS,
    canonical_id,
    normalized_select,
    with_merge,
)

MERGED_LEDGER_SQL = with_merge("SELECT * FROM merged")

NORMALIZED_BATCH_SQL = with_merge("""
SELECT source_file, row_no, received_date, received_raw, patient_id, document_name, staff, department,
       doctor, remarks, request_date, request_raw, memo FROM batch_norm
""")

DEDUPED_STORED_LEDGER_SQL = with_merge(f"""
SELECT received_date, received_raw, patient_id, document_name, staff, department, doctor, remarks,
       request_date, request_raw, memo, ledger_row
FROM ledger_norm WHERE {COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY ledger_row) = 1
""")

DEDUPED_REPORT_LAYOUT_SQL = f"""
WITH report_files AS (
  SELECT DISTINCT source_file FROM sheet_files WHERE readable AND coalesce(header = {REPORT_HEADER}, false)),
raw AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM sheet_rows
  WHERE source_file IN (SELECT source_file FROM report_files)),
norm AS (SELECT {normalized_select(REPORT_CELLS, "source_file, row_no")} FROM raw)
SELECT received_date, received_raw, patient_id, patient_name, document_name, department, requesting_doctor,
       requesting_unit, request_date, request_raw, staff, source_file, row_no
FROM norm WHERE {COMPLETE}
QUALIFY row_number() OVER (
  PARTITION BY received_date, received_raw, patient_id, document_name, department
  ORDER BY source_file, row_no) = 1
"""

INCOMPLETE_ROWS_SQL = with_merge(f"""
SELECT origin, source_file, row_no, ledger_row,
       CASE WHEN staff IS NULL AND request_date IS NULL AND request_raw IS NULL THEN 'both'
            WHEN staff IS NULL THEN 'staff' ELSE 'request_date' END AS reason
FROM candidates WHERE NOT {COMPLETE}
""")

BAD_DATE_ROWS_SQL = with_merge("""
SELECT origin, source_file, row_no, ledger_row, 'received' AS field, received_text AS original,
       received_raw AS normalized
FROM candidates WHERE received_date IS NULL AND received_raw IS NOT NULL
UNION ALL
SELECT origin, source_file, row_no, ledger_row, 'request', request_text, request_raw
FROM candidates WHERE request_date IS NULL AND request_raw IS NOT NULL
""")

PENDING_DOCUMENTS_SQL = with_merge(f"""
SELECT {KEY},
       count(*) FILTER (WHERE origin = 'batch') AS n_rows,
       bool_or(origin = 'batch' AND staff IS NULL) AS missing_staff,
       bool_or(origin = 'batch' AND request_date IS NULL AND request_raw IS NULL) AS missing_request
FROM candidates
GROUP BY ALL
HAVING count(*) FILTER (WHERE origin = 'batch') > 0 AND NOT bool_or({COMPLETE})
""")

STAFF_CONFLICTS_SQL = with_merge(f"""
, complete AS (SELECT * FROM candidates WHERE {COMPLETE}),
grouped AS (
  SELECT {KEY}, count(*) AS n_rows, count(DISTINCT staff) AS n_staff,
         list_sort(list(DISTINCT staff)) AS staff_values
  FROM complete GROUP BY ALL HAVING count(DISTINCT staff) >= 2)
SELECT g.received_date, g.received_raw, g.patient_id, g.document_name, g.department, g.doctor,
       g.n_rows, g.n_staff, m.staff AS survivor_staff, g.staff_values
FROM grouped g JOIN merged m
  ON g.received_date IS NOT DISTINCT FROM m.received_date AND g.received_raw IS NOT DISTINCT FROM m.received_raw
 AND g.patient_id IS NOT DISTINCT FROM m.patient_id AND g.document_name IS NOT DISTINCT FROM m.document_name
 AND g.department IS NOT DISTINCT FROM m.department AND g.doctor IS NOT DISTINCT FROM m.doctor
""")

MERGE_STAGE_COUNTS_SQL = with_merge(f"""
SELECT (SELECT count(*) FROM batch_norm) AS batch_rows,
       (SELECT count(*) FROM ledger_norm) AS stored_rows,
       (SELECT count(*) FROM candidates) AS after_union,
       (SELECT count(*) FROM candidates WHERE request_date IS NOT NULL OR request_raw IS NOT NULL)
         AS after_request_filter,
       (SELECT count(*) FROM candidates WHERE {COMPLETE}) AS after_staff_filter,
       (SELECT count(*) FROM merged) AS after_dedup,
       (SELECT count(*) FROM merged) AS saved
""")

MERGE_CHANGE_LOG_SQL = with_merge(f"""
, stored AS (SELECT {KEY}, count(*) AS n_stored FROM ledger_norm GROUP BY ALL),
result AS (SELECT {KEY}, origin FROM merged)
SELECT coalesce(s.received_date, r.received_date) AS received_date,
       coalesce(s.received_raw, r.received_raw) AS received_raw,
       coalesce(s.patient_id, r.patient_id) AS patient_id,
       coalesce(s.document_name, r.document_name) AS document_name,
       coalesce(s.department, r.department) AS department,
       coalesce(s.doctor, r.doctor) AS doctor,
       CASE WHEN s.n_stored IS NULL THEN 'added' WHEN r.origin IS NULL THEN 'purged'
            WHEN r.origin = 'batch' THEN 'replaced' ELSE 'kept' END AS action,
       coalesce(s.n_stored, 0) AS n_stored
FROM stored s FULL OUTER JOIN result r
  ON s.received_date IS NOT DISTINCT FROM r.received_date AND s.received_raw IS NOT DISTINCT FROM r.received_raw
 AND s.patient_id IS NOT DISTINCT FROM r.patient_id AND s.document_name IS NOT DISTINCT FROM r.document_name
 AND s.department IS NOT DISTINCT FROM r.department AND s.doctor IS NOT DISTINCT FROM r.doctor
""")

PARALLEL_MERGES_SQL = with_merge(f"""
, turns AS (
  SELECT DISTINCT source_file, upload_id % 2 AS turn FROM sheet_files
  WHERE readable AND coalesce(header = {LIST_HEADER}, false))
SELECT received_date, received_raw, patient_id, document_name, staff, department, doctor, remarks,
       request_date, request_raw, memo, source_file, row_no, ledger_row
FROM candidates LEFT JOIN turns USING (source_file) WHERE {COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY priority, turn, source_file, row_no, ledger_row) = 1
""")

_SPACELESS = {c: f"nullif(regexp_replace({c}, '[{WS}]+', '', 'g'), '')" for c in ("document_name", "department", "doctor")}
_PATIENT = rf"regexp_replace(regexp_replace(patient_id, '[{WS}]+', '', 'g'), '\.0\z', '')"
_FIELDS = ("doc", "dep", "dpt")
_FITS = " AND ".join(f"(a.{c} IS NULL OR a.{c} = b.{c})" for c in _FIELDS)
_FULLER = " OR ".join(f"(a.{c} IS NULL AND b.{c} IS NOT NULL)" for c in _FIELDS)

DOUBLE_COUNTED_SQL = with_merge(f"""
, compared AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, document_name NULLS FIRST, department NULLS FIRST,
                               doctor NULLS FIRST) AS place,
         {canonical_id(_PATIENT)} AS pat, {_SPACELESS['document_name']} AS doc,
         {_SPACELESS['department']} AS dep, {_SPACELESS['doctor']} AS dpt
  FROM merged WHERE received_date IS NOT NULL),
repeats AS (
  SELECT a.received_date, a.place, bool_or({_FULLER}) AS blank
  FROM compared a JOIN compared b ON a.received_date = b.received_date AND a.pat = b.pat AND {_FITS}
   AND (({_FULLER}) OR b.place < a.place)
  GROUP BY ALL)
SELECT received_date, patient_id, document_name, department, doctor, staff,
       CASE WHEN blank THEN 'blank' ELSE 'spelling' END AS kind
FROM compared JOIN repeats USING (received_date, place)
""")
