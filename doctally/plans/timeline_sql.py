"""Reference SQL (DuckDB) of the document timeline, stated by comparing whole states."""

from doctally.plans.history_sql import _UPLOADS
from doctally.plans.sql_rules import KEY, with_merge

_SURVIVORS = f"""
, each AS (
  SELECT *, row_no AS place FROM stream_rows
  UNION ALL BY NAME
  SELECT *, ledger_row AS place, CAST(NULL AS BIGINT) AS upload_id, CAST(NULL AS TIMESTAMPTZ) AS uploaded_at FROM stored_complete),
one AS (SELECT * FROM each QUALIFY row_number() OVER (PARTITION BY {KEY}, upload_id ORDER BY place) = 1),
held AS (
  SELECT {KEY}, staff, remarks, request_date, request_raw, memo, upload_id, uploaded_at,
         row_number() OVER (PARTITION BY {KEY} ORDER BY uploaded_at NULLS FIRST, upload_id NULLS FIRST) AS turn
  FROM one)
"""

_SAME_KEY = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in KEY.split(", "))

DOCUMENT_HISTORY_SQL = with_merge(_UPLOADS + _SURVIVORS + f"""
, entries AS (
  SELECT a.* FROM held a LEFT JOIN held b ON {_SAME_KEY} AND b.turn = a.turn - 1
  WHERE b.turn IS NULL OR a.staff <> b.staff
     OR a.request_date IS DISTINCT FROM b.request_date OR a.request_raw IS DISTINCT FROM b.request_raw)
SELECT {KEY}, row_number() OVER w AS entry_no, staff, request_date, request_raw, upload_id,
       uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to
FROM entries WINDOW w AS (PARTITION BY {KEY} ORDER BY turn)
""")

WITHDRAWAL_EFFECTS_SQL = with_merge(_UPLOADS + _SURVIVORS + f"""
, final AS (SELECT * FROM held QUALIFY turn = max(turn) OVER (PARTITION BY {KEY})),
without AS (
  SELECT a.upload_id, b.turn IS NULL AS lost,
         b.turn IS NOT NULL AND (a.staff, a.remarks, a.request_date, a.request_raw, a.memo)
           IS DISTINCT FROM (b.staff, b.remarks, b.request_date, b.request_raw, b.memo) AS changed
  FROM final a LEFT JOIN held b ON {_SAME_KEY} AND b.turn = a.turn - 1)
SELECT u.upload_id, count(w.upload_id) AS held, count(*) FILTER (w.lost) AS lost, count(*) FILTER (w.changed) AS changed
FROM usable u LEFT JOIN without w USING (upload_id) GROUP BY ALL
""")
