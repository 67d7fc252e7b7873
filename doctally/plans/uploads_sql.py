"""Reference SQL (DuckDB) of the upload checks."""

from doctally.plans.sql_rules import LIST_HEADER, REPORT_HEADER, strip_ws, with_merge

_LAYOUT = f"""CASE WHEN NOT readable THEN 'unreadable'
       WHEN coalesce(header = {LIST_HEADER}, false) THEN 'list'
       WHEN coalesce(header = {REPORT_HEADER}, false) THEN 'report' ELSE 'invalid' END"""

UPLOAD_LAYOUTS_SQL = f"""
WITH n AS (SELECT source_file, count(DISTINCT row_no) AS n_rows FROM sheet_rows GROUP BY ALL),
u AS (SELECT upload_id, source_file, {_LAYOUT} AS layout FROM sheet_files)
SELECT u.upload_id, u.source_file, u.layout, coalesce(n.n_rows, 0) AS n_rows,
       u.layout = 'list' AND coalesce(n.n_rows, 0) > 0 AS usable
FROM u LEFT JOIN n USING (source_file)
"""

WORKBOOK_CELLS_SQL = """
WITH f AS (
  SELECT source_file, bool_or(NOT readable) AS unreadable,
         max(CASE WHEN readable THEN header END) AS header
  FROM sheet_files GROUP BY ALL),
e AS (
  SELECT source_file, header,
    CASE WHEN unreadable THEN 'unreadable'
         WHEN len(list_filter(header, lambda h: h IS NOT NULL))
              > len(list_distinct(header)) THEN 'repeated header' END AS error
  FROM f),
rows AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM sheet_rows
  WHERE source_file IN (SELECT source_file FROM e WHERE error IS NULL)),
cells AS (
  SELECT r.source_file, r.row_no, i AS position, e.header[i] AS header,
         [r.cell_a, r.cell_b, r.cell_c, r.cell_d, r.cell_e, r.cell_f, r.cell_g, r.cell_h, r.cell_i][i] AS value
  FROM rows r JOIN e USING (source_file), generate_series(1, 9) t(i))
SELECT source_file, CAST(row_no AS INTEGER) AS row_no, CAST(position AS INTEGER) AS position, header, value,
       CAST(NULL AS VARCHAR) AS error
FROM cells WHERE header IS NOT NULL
UNION ALL
SELECT source_file, NULL, NULL, NULL, NULL, error FROM e WHERE error IS NOT NULL
"""

UPLOAD_OVERLAP_SQL = with_merge("""
, k AS (SELECT DISTINCT received_date, received_raw, patient_id, document_name, department, doctor FROM ledger_norm),
flagged AS (
  SELECT b.source_file,
    EXISTS (SELECT 1 FROM k WHERE k.received_date IS NOT DISTINCT FROM b.received_date
            AND k.received_raw IS NOT DISTINCT FROM b.received_raw AND k.patient_id IS NOT DISTINCT FROM b.patient_id
            AND k.document_name IS NOT DISTINCT FROM b.document_name
            AND k.department IS NOT DISTINCT FROM b.department AND k.doctor IS NOT DISTINCT FROM b.doctor) AS in_ledger,
    EXISTS (SELECT 1 FROM batch_norm o WHERE o.source_file <> b.source_file
            AND o.received_date IS NOT DISTINCT FROM b.received_date
            AND o.received_raw IS NOT DISTINCT FROM b.received_raw AND o.patient_id IS NOT DISTINCT FROM b.patient_id
            AND o.document_name IS NOT DISTINCT FROM b.document_name
            AND o.department IS NOT DISTINCT FROM b.department AND o.doctor IS NOT DISTINCT FROM b.doctor) AS in_other
  FROM batch_norm b)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE in_ledger) AS in_ledger,
       count(*) FILTER (WHERE in_other) AS in_other_files,
       count(*) FILTER (WHERE NOT in_ledger AND NOT in_other) AS new_rows
FROM flagged GROUP BY ALL
""")

LATE_ENTRIES_SQL = with_merge("""
, up AS (SELECT source_file, min(CAST(timezone('UTC', uploaded_at) AS DATE)) AS upload_day
         FROM sheet_files WHERE readable GROUP BY ALL),
l AS (SELECT b.source_file, up.upload_day - b.received_date AS lag
      FROM batch_norm b LEFT JOIN up USING (source_file))
SELECT source_file, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 31) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS future_rows
FROM l GROUP BY ALL
""")

UPLOAD_QUALITY_SQL = with_merge(rf"""
, twins AS (
  SELECT b.source_file, count(*) AS typed_twice FROM batch_raw b
  WHERE EXISTS (SELECT 1 FROM batch_raw o WHERE o.source_file = b.source_file AND o.row_no < b.row_no
     AND o.cell_a IS NOT DISTINCT FROM b.cell_a AND o.cell_b IS NOT DISTINCT FROM b.cell_b
     AND o.cell_c IS NOT DISTINCT FROM b.cell_c AND o.cell_d IS NOT DISTINCT FROM b.cell_d
     AND o.cell_e IS NOT DISTINCT FROM b.cell_e AND o.cell_f IS NOT DISTINCT FROM b.cell_f
     AND o.cell_g IS NOT DISTINCT FROM b.cell_g AND o.cell_h IS NOT DISTINCT FROM b.cell_h
     AND o.cell_i IS NOT DISTINCT FROM b.cell_i)
  GROUP BY ALL),
q AS (
  SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (WHERE staff IS NULL) AS blank_staff,
    count(*) FILTER (WHERE request_date IS NULL AND request_raw IS NULL) AS blank_request,
    count(*) FILTER (WHERE received_date IS NULL AND received_raw IS NOT NULL) AS bad_received,
    count(*) FILTER (WHERE request_date IS NULL AND request_raw IS NOT NULL) AS bad_request,
    count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT regexp_matches(patient_id, '\A-?[0-9]+\z')) AS text_ids,
    count(*) FILTER (WHERE staff IS NOT NULL AND staff <> {strip_ws('staff')}) AS padded_staff
  FROM batch_norm GROUP BY ALL)
SELECT q.*, coalesce(t.typed_twice, 0) AS typed_twice FROM q LEFT JOIN twins t USING (source_file)
""")


UPLOAD_HISTORY_SQL = f"""
SELECT source_file, count(*) AS n_uploads, count(*) FILTER (WHERE readable) AS n_readable,
       timezone('UTC', min(uploaded_at)) AS first_uploaded_at, timezone('UTC', max(uploaded_at)) AS last_uploaded_at,
       list_sort(list(DISTINCT {_LAYOUT})) AS layouts
FROM sheet_files GROUP BY ALL
"""
