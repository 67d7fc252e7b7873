"""Reference SQL (DuckDB) of the upload-history plans.

The stream's final state is stated here by its per-key rule: the complete row
of the latest upload that holds one, lowest row first, else the first complete
stored row.
"""

from doctally.plans.sql_rules import COMPLETE, KEY, LIST_HEADER, with_merge
from doctally.plans.workload_sql import REQUEST_CTES, _matrix

_COLUMNS = """received_date, received_raw, patient_id, document_name, staff, department, doctor, remarks,
       request_date, request_raw, memo, origin, source_file, row_no, ledger_row"""

_UPLOADS = f"""
, usable AS (
  SELECT upload_id, source_file, uploaded_at FROM sheet_files
  WHERE readable AND coalesce(header = {LIST_HEADER}, false)
    AND source_file IN (SELECT source_file FROM sheet_rows)),
stream_rows AS (
  SELECT b.*, u.upload_id, u.uploaded_at, 'batch' AS origin, CAST(NULL AS BIGINT) AS ledger_row
  FROM usable u JOIN batch_norm b USING (source_file)
  WHERE {COMPLETE.replace('staff', 'b.staff').replace('request_date', 'b.request_date').replace('request_raw', 'b.request_raw')}),
stored_complete AS (
  SELECT *, 'ledger' AS origin, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS INTEGER) AS row_no
  FROM ledger_norm WHERE {COMPLETE})
"""


def _state(moment: str | None) -> str:
    cut = f"WHERE uploaded_at < TIMESTAMPTZ '{moment}'" if moment else ""
    return f"""
, state AS (
  SELECT {_COLUMNS} FROM (
    SELECT {_COLUMNS}, 0 AS pri, uploaded_at, upload_id FROM stream_rows {cut}
    UNION ALL BY NAME
    SELECT {_COLUMNS}, 1 AS pri, NULL AS uploaded_at, NULL AS upload_id FROM stored_complete)
  QUALIFY row_number() OVER (PARTITION BY {KEY}
    ORDER BY pri, uploaded_at DESC NULLS LAST, upload_id DESC NULLS LAST, row_no, ledger_row) = 1)
"""


STREAM_FINAL_LEDGER_SQL = with_merge(_UPLOADS + _state(None) + "SELECT * FROM state")

LEDGER_AS_OF_SQL = with_merge(_UPLOADS + _state("2025-01-01 00:00:00+00") + "SELECT * FROM state")

LIVE_COUNTS_SQL = with_merge(_UPLOADS + _state(None) + """
SELECT strftime(received_date, '%Y-%m') AS received_month, staff, department, count(*) AS doc_count
FROM state GROUP BY ALL
""")

LATEST_UPLOAD_MERGE_SQL = with_merge(_UPLOADS + f"""
, latest AS (SELECT source_file FROM usable ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1),
one AS (
  SELECT *, 'batch' AS origin, 0 AS priority, CAST(NULL AS BIGINT) AS ledger_row FROM batch_norm
  WHERE source_file = (SELECT source_file FROM latest)
  UNION ALL BY NAME
  SELECT *, 'ledger' AS origin, 1 AS priority, CAST(NULL AS VARCHAR) AS source_file,
         CAST(NULL AS INTEGER) AS row_no FROM ledger_norm)
SELECT {_COLUMNS} FROM one WHERE {COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY priority, row_no NULLS FIRST, ledger_row NULLS FIRST) = 1
""")

REPORT_DRIFT_SQL = with_merge(_UPLOADS + f"""
, {REQUEST_CTES.strip()},
then_state AS (
  SELECT * FROM (
    SELECT q.request_id, s.received_date, s.received_raw, s.patient_id, s.document_name, s.staff, s.department,
           s.doctor, s.row_no, s.ledger_row, 0 AS pri, s.uploaded_at, s.upload_id
    FROM ok_req q JOIN stream_rows s ON s.uploaded_at < q.requested_at
    UNION ALL
    SELECT q.request_id, s.received_date, s.received_raw, s.patient_id, s.document_name, s.staff, s.department,
           s.doctor, s.row_no, s.ledger_row, 1, NULL, NULL
    FROM ok_req q CROSS JOIN stored_complete s)
  QUALIFY row_number() OVER (PARTITION BY request_id, {KEY}
    ORDER BY pri, uploaded_at DESC NULLS LAST, upload_id DESC NULLS LAST, row_no, ledger_row) = 1)
{_state(None)}
, then_rows AS (
  SELECT t.request_id, t.staff, t.department FROM then_state t JOIN ok_req q USING (request_id)
  WHERE NOT q.filtered OR t.received_date BETWEEN q.start_day AND q.end_day),
now_rows AS (
  SELECT q.request_id, s.staff, s.department FROM ok_req q JOIN state s
    ON NOT q.filtered OR s.received_date BETWEEN q.start_day AND q.end_day),
then_m AS (WITH {_matrix('request_id', 'ok_req', 'then_rows').strip()}),
now_m AS (WITH {_matrix('request_id', 'ok_req', 'now_rows').strip()})
SELECT t.request_id, t.row_pos, t.col_pos, t.staff, t.department, t.doc_count AS count_then, n.doc_count AS count_now
FROM then_m t JOIN now_m n USING (request_id, row_pos, col_pos)
WHERE t.doc_count <> n.doc_count
""")
