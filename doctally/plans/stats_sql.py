"""Reference SQL (DuckDB) of the count and statistics plans."""

from doctally.plans.sql_rules import KEY, id_is_number, with_merge

STAFF_DEPARTMENT_COUNTS_SQL = """
SELECT nullif(staff, '') AS staff, nullif(department, '') AS department, count(*) AS doc_count
FROM ledger_rows WHERE nullif(staff, '') IS NOT NULL AND nullif(department, '') IS NOT NULL
GROUP BY ALL
"""

STAFF_COUNTS_SQL = """
WITH c AS (SELECT nullif(staff, '') AS staff, count(*) AS doc_count FROM ledger_rows
           WHERE nullif(staff, '') IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY staff) AS INTEGER) AS pos, staff, doc_count FROM c
"""

DEPARTMENT_COUNTS_SQL = """
WITH c AS (SELECT nullif(department, '') AS department, count(*) AS doc_count FROM ledger_rows
           WHERE nullif(department, '') IS NOT NULL GROUP BY ALL)
SELECT department, doc_count, CAST(rank() OVER (ORDER BY doc_count DESC) AS INTEGER) AS rank FROM c
"""

DOCTOR_COUNTS_SQL = with_merge("""
SELECT doctor, department, count(*) AS doc_count FROM merged
WHERE doctor IS NOT NULL AND department IS NOT NULL GROUP BY ALL
""")

DOCUMENT_TYPE_COUNTS_SQL = with_merge("""
SELECT document_name, CAST(year(received_date) AS INTEGER) AS received_year, count(*) AS doc_count
FROM merged GROUP BY ALL
""")

MONTHLY_WORKLOAD_SQL = with_merge("""
SELECT strftime(received_date, '%Y-%m') AS received_month, staff, department, count(*) AS doc_count
FROM merged GROUP BY ALL
""")

DISTINCT_PATIENTS_SQL = with_merge("""
SELECT department, count(DISTINCT patient_id) AS patients, count(*) AS doc_count
FROM merged WHERE department IS NOT NULL GROUP BY ALL
""")

REQUEST_LAG_SQL = with_merge("""
, lags AS (SELECT department, request_date - received_date AS lag FROM merged
           WHERE department IS NOT NULL AND received_date IS NOT NULL AND request_date IS NOT NULL)
SELECT department, count(*) AS n, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       avg(lag) AS mean_lag, count(*) FILTER (WHERE lag < 0) AS negative_rows
FROM lags GROUP BY ALL
""")

DAILY_RECEIVED_COUNTS_SQL = with_merge("""
, dated AS (SELECT * FROM merged WHERE received_date IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS received_day
         FROM generate_series((SELECT min(received_date) FROM dated), (SELECT max(received_date) FROM dated),
                              INTERVAL 1 DAY) t(d)),
depts AS (SELECT DISTINCT department FROM merged WHERE department IS NOT NULL),
counts AS (SELECT received_date, department, count(*) AS n FROM dated WHERE department IS NOT NULL GROUP BY ALL)
SELECT d.received_day, p.department, coalesce(c.n, 0) AS doc_count
FROM days d CROSS JOIN depts p
LEFT JOIN counts c ON c.received_date = d.received_day AND c.department = p.department
""")

TOP_PATIENTS_SQL = with_merge("""
, c AS (SELECT patient_id, count(*) AS doc_count FROM merged WHERE patient_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY doc_count DESC) AS INTEGER) AS rank FROM c)
SELECT patient_id, doc_count, rank FROM r WHERE rank <= 20
""")

LEDGER_SORT_RANK_SQL = with_merge(f"""
, keyed AS (
  SELECT *, patient_id IS NULL OR {id_is_number('patient_id')} AS is_int FROM merged)
SELECT {KEY},
  rank() OVER (ORDER BY received_date NULLS FIRST, received_raw NULLS FIRST,
               department NULLS FIRST, CASE WHEN is_int THEN 0 ELSE 1 END,
               CASE WHEN is_int THEN coalesce(CAST(patient_id AS HUGEINT), 0) END NULLS FIRST,
               CASE WHEN NOT is_int THEN patient_id END NULLS FIRST) AS sort_rank
FROM keyed
""")
