"""DuckDB reference SQL for lost, misdated and finished documents."""

from __future__ import annotations

from doctally.layout import LIST_LAYOUT, LIST_ROLES
from doctally.plans.sql_rules import COMPLETE, KEY, LIST_HEADER, WS, normalized_select, with_merge

_NO_TEXT = "CAST(NULL AS VARCHAR)"
_NOTED = {
    "received": "received_date", "patient_id": "patient_id", "document_name": "document_name",
    "department": "department", "doctor": "doctor", "request": _NO_TEXT,
}
_LOG = f"log AS (SELECT {normalized_select(_NOTED, 'handover_id, handed_over_at')} FROM handovers)"


def _same(columns: str, a: str = "a", b: str = "b") -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in columns.split(", "))


_PLAIN = f"regexp_replace(translate(received_raw, '０１２３４５６７８９', '0123456789'), '[{WS}]+', '', 'g')"
_WRITTEN = r"'\A(?:([0-9]{4})(?:\.([0-9]{1,2})\.([0-9]{1,2})|年([0-9]{1,2})月([0-9]{1,2})日|([0-9]{2})([0-9]{2})))\z'"
_REIWA = r"'\A(?:令和(元|[0-9]{1,2})年([0-9]{1,2})月([0-9]{1,2})日|R(元|[0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2}))\z'"


def _group(pattern: str, *groups: int) -> str:
    return "CAST(nullif(" + " || ".join(f"replace(regexp_extract(plain, {pattern}, {g}), '元', '1')" for g in groups) + ", '') AS INTEGER)"


RECOVERED_DATES_SQL = with_merge(f"""
, texts AS (SELECT *, {_PLAIN} AS plain FROM merged),
dated AS (
  SELECT *, CASE
    WHEN regexp_matches(plain, {_WRITTEN}) AND plain NOT LIKE '0000%' THEN
      try(make_date({_group(_WRITTEN, 1)}, {_group(_WRITTEN, 2, 4, 6)}, {_group(_WRITTEN, 3, 5, 7)}))
    WHEN regexp_matches(plain, {_REIWA}) AND {_group(_REIWA, 1, 4)} > 0 THEN
      try(make_date(2018 + {_group(_REIWA, 1, 4)}, {_group(_REIWA, 2, 5)}, {_group(_REIWA, 3, 6)}))
    END AS recovered_date
  FROM texts)
SELECT received_raw, patient_id, document_name, department, doctor, recovered_date,
       recovered_date IS NOT NULL AND (
         SELECT count(*) FROM dated b
         WHERE coalesce(b.received_date, b.recovered_date) = a.recovered_date
           AND {_same("patient_id, document_name, department, doctor")}) > 1 AS repeats
FROM dated a WHERE received_raw IS NOT NULL
""")

_NAMES = {role: name for role, name in zip(LIST_ROLES, LIST_LAYOUT) if role not in ("doctor", "remarks", "memo")}
_ONCE = " AND ".join(f"len(list_filter(header, lambda h: h = '{name}')) = 1" for name in _NAMES.values())
_FOUND = {role: f"cells[list_position(header, '{name}')]" for role, name in _NAMES.items()}
_SHEET_KEY = "received_date, received_raw, patient_id, document_name, department"

STRANDED_DOCUMENTS_SQL = with_merge(f"""
, newest AS (
  SELECT source_file, header FROM sheet_files
  WHERE readable AND source_file NOT IN (SELECT source_file FROM list_files)
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY uploaded_at DESC, upload_id DESC) = 1),
named AS (
  SELECT DISTINCT source_file, row_no, header,
         [cell_a, cell_b, cell_c, cell_d, cell_e, cell_f, cell_g, cell_h, cell_i] AS cells
  FROM sheet_rows JOIN newest USING (source_file) WHERE {_ONCE}),
found AS (SELECT {normalized_select(_FOUND, "source_file, row_no")} FROM named)
SELECT {_SHEET_KEY}, staff, request_date, request_raw, source_file, row_no
FROM found a WHERE {COMPLETE} AND NOT EXISTS (SELECT 1 FROM merged b WHERE {_same(_SHEET_KEY)})
QUALIFY row_number() OVER (PARTITION BY {_SHEET_KEY} ORDER BY source_file, row_no) = 1
""")

STAFF_TURNAROUND_SQL = with_merge(f"""
, {_LOG},
taken AS (
  SELECT a.staff, {KEY.replace("received_date", "a.received_date").replace(", ", ", a.")},
         min(CAST(b.handed_over_at AT TIME ZONE 'UTC' AS DATE) - a.received_date) AS days
  FROM merged a LEFT JOIN log b
    ON {_same(KEY)} AND CAST(b.handed_over_at AT TIME ZONE 'UTC' AS DATE) >= a.received_date
  WHERE a.received_date IS NOT NULL GROUP BY ALL),
listed AS (
  SELECT staff, count(*) AS documents, count(days) AS n, list(days ORDER BY days) FILTER (days IS NOT NULL) AS days
  FROM taken GROUP BY staff)
SELECT staff, documents, n AS handed_over, CAST(days[(n + 1) // 2] AS INTEGER) AS median_days,
       CAST(days[(9 * n + 9) // 10] AS INTEGER) AS p90_days
FROM listed
""")

UNCOUNTED_HANDOVERS_SQL = with_merge(f"""
, {_LOG},
missing AS (SELECT * FROM log a WHERE NOT EXISTS (SELECT 1 FROM merged b WHERE {_same(KEY)})),
compared AS (
  SELECT a.handover_id, list_filter([
    CASE WHEN NOT ({_same("received_date, received_raw")}) THEN 'received_date' END,
    CASE WHEN NOT ({_same("document_name")}) THEN 'document_name' END,
    CASE WHEN NOT ({_same("department")}) THEN 'department' END,
    CASE WHEN NOT ({_same("doctor")}) THEN 'doctor' END], lambda x: x IS NOT NULL) AS differing
  FROM missing a JOIN merged b ON a.patient_id = b.patient_id),
near AS (SELECT handover_id, list(DISTINCT differing[1]) AS found FROM compared WHERE len(differing) = 1 GROUP BY handover_id),
judged AS (
  SELECT a.*, near.found, EXISTS (SELECT 1 FROM candidates b WHERE {_same(KEY)}) AS known
  FROM missing a LEFT JOIN near USING (handover_id))
SELECT handover_id, CASE WHEN known THEN 'incomplete' WHEN found IS NOT NULL THEN 'field' ELSE 'unknown' END AS cause,
       CASE WHEN known OR found IS NULL THEN CAST([] AS VARCHAR[])
       ELSE list_filter(['received_date', 'document_name', 'department', 'doctor'], lambda x: list_contains(found, x)) END AS fields
FROM judged
""")
