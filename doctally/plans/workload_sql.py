"""Reference SQL (DuckDB) of the report plans, used by the tests to check them."""

from doctally.layout import NAME_LABEL, NO_DATA_RANGE, NO_DATE_LABEL, TITLE_PREFIX, TOTAL_LABEL
from doctally.plans.sql_rules import date_norm, parse_ymd, strip_ws, with_merge


def _items(x: str) -> str:
    return f"(CASE WHEN {x} = '' THEN CAST([] AS VARCHAR[]) ELSE list_transform(string_split({x}, ','), lambda p: {strip_ws('p')}) END)"


_S = "nullif(start_date, '')"
_E = "nullif(end_date, '')"

# Requests with bounds, lists and status.
REQUEST_CTES = f"""
req_parsed AS (
  SELECT request_id, requested_at, {_S} AS s_txt, {_E} AS e_txt,
         {parse_ymd(_S, '-')} AS start_day, {parse_ymd(_E, '-')} AS end_day,
         {_items('ordered_names')} AS staff_items, {_items('clinical_departments')} AS dept_items
  FROM report_requests),
req AS (
  SELECT *,
    CASE WHEN (s_txt IS NOT NULL AND start_day IS NULL) OR (e_txt IS NOT NULL AND end_day IS NULL) THEN 'bad_bound'
         WHEN start_day > end_day THEN 'start_after_end'
         WHEN len(list_distinct(staff_items)) < len(staff_items)
           OR len(list_distinct(dept_items)) < len(dept_items) THEN 'repeated_item'
         ELSE 'ok' END AS status,
    s_txt IS NOT NULL AND e_txt IS NOT NULL AS filtered
  FROM req_parsed),
ok_req AS (SELECT * FROM req WHERE status = 'ok')
"""

STORED_ROWS_CTE = f"""
rows AS (
  SELECT {parse_ymd(f"nullif({date_norm('received_date')}, '')", '/')} AS received_date,
         nullif(staff, '') AS staff, nullif(department, '') AS department
  FROM ledger_rows)
"""

MERGED_ROWS_CTE = "rows AS (SELECT received_date, staff, department FROM merged)"


def _matrix(period_key: str, periods: str, period_rows: str) -> str:
    """Report cells over ``periods`` (key, staff_items, dept_items) and ``period_rows`` (key, staff, department)."""
    k = period_key
    return f"""
pairs AS (SELECT {k}, staff, department, count(*) AS n FROM {period_rows} GROUP BY ALL),
staff_pos AS (
  SELECT {k}, i AS row_pos, staff_items[i] AS staff
  FROM (SELECT {k}, staff_items, unnest(generate_series(1, len(staff_items))) AS i FROM {periods})),
dept_pos AS (
  SELECT {k}, i AS col_pos, dept_items[i] AS department
  FROM (SELECT {k}, dept_items, unnest(generate_series(1, len(dept_items))) AS i FROM {periods})),
n_staff AS (SELECT {k}, len(staff_items) + 1 AS total_pos FROM {periods}),
cells AS (
  SELECT s.{k}, s.row_pos, s.staff, d.col_pos, d.department, coalesce(p.n, 0) AS doc_count
  FROM staff_pos s JOIN dept_pos d ON s.{k} = d.{k} AND d.department <> '{TOTAL_LABEL}'
  LEFT JOIN pairs p ON p.{k} = s.{k} AND p.staff = s.staff AND p.department = d.department),
row_totals AS (
  SELECT s.{k}, s.row_pos, s.staff, d.col_pos, d.department,
         coalesce((SELECT sum(c.doc_count) FROM cells c WHERE c.{k} = s.{k} AND c.row_pos = s.row_pos), 0)
  FROM staff_pos s JOIN dept_pos d ON s.{k} = d.{k} AND d.department = '{TOTAL_LABEL}'),
total_row AS (
  SELECT d.{k}, t.total_pos, '{TOTAL_LABEL}', d.col_pos, d.department,
         coalesce((SELECT sum(p.n) FROM pairs p WHERE p.{k} = d.{k} AND p.department = d.department), 0)
  FROM dept_pos d JOIN n_staff t ON t.{k} = d.{k} WHERE d.department <> '{TOTAL_LABEL}'),
grand AS (
  SELECT d.{k}, t.total_pos, '{TOTAL_LABEL}', d.col_pos, d.department,
         coalesce((SELECT sum(p.n) FROM pairs p WHERE p.{k} = d.{k} AND p.staff IS NOT NULL), 0)
  FROM dept_pos d JOIN n_staff t ON t.{k} = d.{k} WHERE d.department = '{TOTAL_LABEL}')
SELECT {k}, row_pos, staff, col_pos, department, CAST(doc_count AS BIGINT) AS doc_count FROM (
  SELECT * FROM cells UNION ALL SELECT * FROM row_totals UNION ALL SELECT * FROM total_row
  UNION ALL SELECT * FROM grand)
"""


_PERIOD_ROWS = """
period_rows AS (
  SELECT q.request_id, r.received_date, r.staff, r.department
  FROM ok_req q JOIN rows r ON NOT q.filtered OR r.received_date BETWEEN q.start_day AND q.end_day)
"""

WORKLOAD_REPORT_SQL = f"""
WITH {REQUEST_CTES.strip()},
{STORED_ROWS_CTE.strip()},
{_PERIOD_ROWS.strip()},
{_matrix('request_id', 'ok_req', 'period_rows').strip()}
"""

MERGE_THEN_REPORT_SQL = with_merge(f"""
, {REQUEST_CTES.strip().replace("FROM report_requests)", "FROM report_requests WHERE request_id = 101)")},
{MERGED_ROWS_CTE},
{_PERIOD_ROWS.strip()},
{_matrix('request_id', 'ok_req', 'period_rows').strip()}
""")

MONTHLY_ROSTER_REPORT_SQL = with_merge(f"""
, {REQUEST_CTES.strip()},
months AS (
  SELECT strftime(m, '%Y-%m') AS month, staff_items, dept_items
  FROM req, generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
  WHERE request_id = 101),
month_rows AS (
  SELECT strftime(received_date, '%Y-%m') AS month, staff, department FROM merged
  WHERE received_date IS NOT NULL),
{_matrix('month', 'months', 'month_rows').strip()}
""")

_PERIOD_STATS = f"""
WITH {REQUEST_CTES.strip()},
{STORED_ROWS_CTE.strip()},
{_PERIOD_ROWS.strip()},
stats AS (
  SELECT q.request_id, count(p.request_id) AS period_rows, min(p.received_date) AS first_day,
         max(p.received_date) AS last_day
  FROM ok_req q LEFT JOIN period_rows p ON p.request_id = q.request_id GROUP BY q.request_id)
"""

OBSERVED_PERIOD_SQL = _PERIOD_STATS + "SELECT request_id, period_rows, first_day, last_day FROM stats"

PERIOD_LABELS_SQL = _PERIOD_STATS + f"""
, labelled AS (
  SELECT request_id,
    CASE WHEN first_day IS NULL THEN '{NO_DATA_RANGE}'
         ELSE strftime(first_day, '%Y%m%d') || '-' || strftime(last_day, '%Y%m%d') END AS range_label,
    '{TITLE_PREFIX} ' ||
    CASE WHEN first_day IS NULL THEN '{NO_DATE_LABEL}-{NO_DATE_LABEL}'
         ELSE strftime(first_day, '%Y年%m月%d日') || '-' || strftime(last_day, '%Y年%m月%d日') END AS title
  FROM stats)
SELECT request_id, range_label, title, '{TITLE_PREFIX}' || range_label AS file_stem FROM labelled
"""

TOTALS_RECONCILIATION_SQL = f"""
WITH {REQUEST_CTES.strip()},
{STORED_ROWS_CTE.strip()},
{_PERIOD_ROWS.strip()}
SELECT q.request_id,
  CAST(coalesce((SELECT count(*) FROM period_rows p WHERE p.request_id = q.request_id
     AND list_contains(q.staff_items, p.staff) AND p.department <> '{TOTAL_LABEL}'
     AND list_contains(q.dept_items, p.department)), 0) AS BIGINT) AS cells_sum,
  CAST(coalesce((SELECT count(*) FROM period_rows p WHERE p.request_id = q.request_id
     AND p.department <> '{TOTAL_LABEL}' AND list_contains(q.dept_items, p.department)), 0) AS BIGINT)
     AS column_totals_sum,
  CAST((SELECT count(*) FROM period_rows p WHERE p.request_id = q.request_id AND p.staff IS NOT NULL) AS BIGINT)
     AS grand_total,
  CAST((SELECT count(*) FROM period_rows p WHERE p.request_id = q.request_id) AS BIGINT) AS period_rows
FROM ok_req q
"""

UNLISTED_NAMES_SQL = f"""
WITH {REQUEST_CTES.strip()},
{STORED_ROWS_CTE.strip()},
{_PERIOD_ROWS.strip()}
SELECT p.request_id, 'staff' AS kind, p.staff AS value, count(*) AS doc_count
FROM period_rows p JOIN ok_req q USING (request_id)
WHERE p.staff IS NULL OR NOT list_contains(q.staff_items, p.staff)
GROUP BY ALL
UNION ALL
SELECT p.request_id, 'department', p.department, count(*)
FROM period_rows p JOIN ok_req q USING (request_id)
WHERE p.department IS NULL OR p.department = '{TOTAL_LABEL}' OR NOT list_contains(q.dept_items, p.department)
GROUP BY ALL
"""

VALIDATED_REQUESTS_SQL = f"""
WITH {REQUEST_CTES.strip()}
SELECT request_id, status, start_day, end_day, filtered, CAST(len(staff_items) AS INTEGER) AS n_staff,
       CAST(len(dept_items) AS INTEGER) AS n_departments,
       list_contains(dept_items, '{TOTAL_LABEL}') AS has_total_column
FROM req
"""

ROSTER_ITEMS_SQL = f"""
WITH {REQUEST_CTES.strip()},
lists AS (
  SELECT request_id, 'staff' AS list, staff_items AS items FROM req
  UNION ALL SELECT request_id, 'department', dept_items FROM req)
SELECT request_id, list, CAST(i AS INTEGER) AS pos, items[i] AS item
FROM (SELECT request_id, list, items, unnest(generate_series(1, len(items))) AS i FROM lists)
"""

REPORT_SHEETS_SQL = with_merge(f"""
, {REQUEST_CTES.strip()},
{MERGED_ROWS_CTE},
{_PERIOD_ROWS.strip()},
matrix AS (WITH {_matrix('request_id', 'ok_req', 'period_rows').strip()}),
observed AS (
  SELECT q.request_id, strftime(min(p.received_date), '%Y年%m月%d日') AS first, strftime(max(p.received_date), '%Y年%m月%d日') AS last
  FROM ok_req q LEFT JOIN period_rows p USING (request_id) GROUP BY ALL),
names AS (
  SELECT request_id, unnest(list_append(staff_items, '{TOTAL_LABEL}')) AS name,
         unnest(generate_series(1, len(staff_items) + 1)) AS row_pos FROM ok_req)
SELECT request_id, 1 AS sheet_row, ['{TITLE_PREFIX} ' || coalesce(first, '{NO_DATE_LABEL}') || '-' || coalesce(last, '{NO_DATE_LABEL}')] AS cells
FROM observed
UNION ALL
SELECT request_id, 2, CASE WHEN len(dept_items) = 0 THEN [] ELSE list_concat(['{NAME_LABEL}'], dept_items) END FROM ok_req
UNION ALL
SELECT n.request_id, n.row_pos + 2, list_concat([n.name], coalesce(
  (SELECT list(CAST(m.doc_count AS VARCHAR) ORDER BY m.col_pos) FROM matrix m WHERE m.request_id = n.request_id AND m.row_pos = n.row_pos), []))
FROM names n
""")
