"""Reference SQL (DuckDB) of the text audits."""

from doctally.plans.sql_rules import LIST_HEADER, WS, canonical_id, date_norm, id_is_number, parse_ymd, strip_ws

_LIST_ROWS = f"""
list_files AS (
  SELECT DISTINCT source_file FROM sheet_files WHERE readable AND coalesce(header = {LIST_HEADER}, false)),
batch_raw AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM sheet_rows
  WHERE source_file IN (SELECT source_file FROM list_files))
"""


def _texts(cells: list[str], stored: list[str]) -> str:
    parts = [f"SELECT {c} AS original FROM batch_raw" for c in cells]
    parts += [f"SELECT {c} FROM ledger_rows" for c in stored]
    return f"WITH {_LIST_ROWS.strip()},\ntexts AS (SELECT DISTINCT original FROM ({' UNION ALL '.join(parts)}) WHERE original IS NOT NULL)\n"


STANDARDIZED_TEXT_SQL = """
SELECT CAST(ledger_row AS VARCHAR) AS ledger_row, coalesce(received_date, '') AS received_date,
       coalesce(patient_id, '') AS patient_id, coalesce(document_name, '') AS document_name,
       coalesce(staff, '') AS staff, coalesce(department, '') AS department, coalesce(doctor, '') AS doctor,
       coalesce(remarks, '') AS remarks, coalesce(request_date, '') AS request_date, coalesce(memo, '') AS memo
FROM ledger_rows
"""

DATE_TEXT_FORMS_SQL = _texts(["cell_a", "cell_h"], ["received_date", "request_date"]) + f"""
SELECT original, {date_norm('original')} AS normalized, {parse_ymd(date_norm('original'), '/')} AS parsed FROM texts
"""

_BLANK = rf"(original IS NULL OR regexp_matches(original, '\A[{WS}]*\z'))"
_PARSED = parse_ymd(date_norm("original"), "/")

DATE_LABELS_SQL = f"""
WITH texts AS (SELECT DISTINCT received_date AS original FROM ledger_rows)
SELECT original,
  CASE WHEN {_BLANK} THEN '' WHEN {_PARSED} IS NOT NULL THEN strftime({_PARSED}, '%Y%m%d')
       ELSE replace(original, '/', '') END AS file_label,
  CASE WHEN {_BLANK} THEN '' WHEN {_PARSED} IS NOT NULL THEN strftime({_PARSED}, '%Y年%m月%d日')
       ELSE original END AS display_label
FROM texts
"""

CANONICAL_IDS_SQL = _texts(["cell_b"], ["patient_id"]) + f"""
SELECT original, {canonical_id('original')} AS canonical, {id_is_number('original')} AS is_number FROM texts
"""

_D = "[0-9](_?[0-9])*"
_NUM = rf"'\A[+-]?({_D}(\.({_D})?)?|\.{_D})([eE][+-]?{_D})?\z'"
_T = strip_ws("translate(original, '０１２３４５６７８９', '0123456789')")

NUMERIC_MEMO_SQL = _texts(["cell_i"], ["memo"]) + f"""
SELECT original,
  CASE WHEN regexp_matches({_T}, {_NUM}) THEN CAST(replace({_T}, '_', '') AS DOUBLE)
       WHEN regexp_matches(lower({_T}), '\\A[+-]?nan\\z') THEN CAST('nan' AS DOUBLE)
       WHEN regexp_matches(lower({_T}), '\\A-(inf|infinity)\\z') THEN CAST('-inf' AS DOUBLE)
       WHEN regexp_matches(lower({_T}), '\\A[+]?(inf|infinity)\\z') THEN CAST('inf' AS DOUBLE)
  END AS value
FROM texts
"""

_PAIR = r"\(([^)\n]*)\)"
REMARK_NAMES_SQL = _texts(["cell_g"], ["remarks"]) + f"""
SELECT original,
  CASE WHEN regexp_matches(original, '{_PAIR}') THEN regexp_extract(original, '{_PAIR}', 1) END AS name,
  CASE WHEN regexp_matches(original, '{_PAIR}')
       THEN regexp_extract({strip_ws(f"regexp_replace(original, '{_PAIR}', '', 'g')")}, '[^{WS}]+', 0)
       ELSE original END AS cleaned
FROM texts
"""

STAFF_NAME_VARIANTS_SQL = f"""
WITH {_LIST_ROWS.strip()},
vals AS (SELECT cell_d AS original FROM batch_raw UNION ALL SELECT staff FROM ledger_rows),
per AS (SELECT original, {strip_ws('original')} AS stripped, count(*) AS n_rows FROM vals
        WHERE original IS NOT NULL AND original <> '' GROUP BY ALL)
SELECT stripped, original, n_rows FROM per
WHERE stripped IN (SELECT stripped FROM per GROUP BY stripped HAVING count(*) > 1)
"""

UPLOAD_DAY_TEXT_SQL = """
SELECT upload_id, strftime(CAST(timezone('UTC', uploaded_at) AS DATE), '%Y/%m/%d') AS upload_day FROM sheet_files
"""

ROWS_IN_PERIOD_SQL = f"""
WITH r AS (SELECT ledger_row, {parse_ymd(f"nullif({date_norm('received_date')}, '')", '/')} AS received_day
           FROM ledger_rows)
SELECT ledger_row, received_day FROM r WHERE received_day BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
"""
