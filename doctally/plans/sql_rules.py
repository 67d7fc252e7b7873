"""DuckDB SQL fragments that state the ledger's text rules independently of Spark.

The reference SQL constants of the plan modules are built from these pieces;
the tests run them in DuckDB over the same Parquet tables and compare the
results with the Spark plans.  Each helper returns SQL text for an expression
over the given column expression.
"""

from __future__ import annotations

from doctally.layout import LIST_LAYOUT, REPORT_LAYOUT

# Unicode white space (the White_Space property) as an RE2 character-class body.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def sql_list(values: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


LIST_HEADER = sql_list(LIST_LAYOUT)
REPORT_HEADER = sql_list(REPORT_LAYOUT)


def strip_ws(x: str) -> str:
    return rf"regexp_replace({x}, '\A[{WS}]+|[{WS}]+\z', '', 'g')"


def first_token(x: str) -> str:
    return f"(CASE WHEN contains({x}, ' ') THEN regexp_extract({x}, '[^{WS}]+', 0) ELSE {x} END)"


def date_norm(x: str) -> str:
    """Normalised date text: first token if an ASCII space, then three '-' parts joined by '/'."""
    t = first_token(x)
    return rf"(CASE WHEN regexp_matches({t}, '\A[^-]*-[^-]*-[^-]*\z') THEN replace({t}, '-', '/') ELSE {t} END)"


def parse_ymd(n: str, sep: str) -> str:
    """Date of 'yyyy<sep>m<sep>d' text when it exists, else null."""
    parts = [f"CAST(split_part({n}, '{sep}', {i}) AS INTEGER)" for i in (1, 2, 3)]
    shape = rf"'\A[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}}\z'"
    return (
        f"(CASE WHEN regexp_matches({n}, {shape}) AND split_part({n}, '{sep}', 1) <> '0000' "
        f"THEN try(make_date({parts[0]}, {parts[1]}, {parts[2]})) END)"
    )


def compact_id(x: str) -> str:
    return f"regexp_replace(translate({x}, '０１２３４５６７８９', '0123456789'), '[{WS}]+', '', 'g')"


def id_is_number(x: str) -> str:
    return rf"coalesce(regexp_matches({compact_id(x)}, '\A[+-]?[0-9]+(_[0-9]+)*\z'), false)"


def canonical_id(x: str) -> str:
    t = compact_id(x)
    digits = f"ltrim(regexp_replace({t}, '[+_-]', '', 'g'), '0')"
    digits = f"(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    sign = f"(CASE WHEN starts_with({t}, '-') AND {digits} <> '0' THEN '-' ELSE '' END)"
    return f"(CASE WHEN {x} = '' THEN NULL WHEN {id_is_number(x)} THEN {sign} || {digits} ELSE {x} END)"


def normalized_select(cells: dict[str, str], ids: str) -> str:
    """SELECT list of normalised ledger columns from role -> column expression."""
    rec_n = f"nullif({date_norm(cells['received'])}, '')"
    req_n = f"nullif({date_norm(cells['request'])}, '')"
    rec_d = parse_ymd(rec_n, "/")
    req_d = parse_ymd(req_n, "/")
    cols = [
        ids,
        f"{rec_d} AS received_date",
        f"CASE WHEN {rec_d} IS NULL THEN {rec_n} END AS received_raw",
        f"{canonical_id(cells['patient_id'])} AS patient_id",
    ]
    for role, expr in cells.items():
        if role in ("received", "request", "patient_id"):
            continue
        cols.append(f"nullif({expr}, '') AS {role}")
    cols += [
        f"{req_d} AS request_date",
        f"CASE WHEN {req_d} IS NULL THEN {req_n} END AS request_raw",
        f"{cells['received']} AS received_text",
        f"{cells['request']} AS request_text",
    ]
    return ",\n  ".join(cols)


LIST_CELLS = {
    "received": "cell_a", "patient_id": "cell_b", "document_name": "cell_c", "staff": "cell_d",
    "department": "cell_e", "doctor": "cell_f", "remarks": "cell_g", "request": "cell_h", "memo": "cell_i",
}
REPORT_CELLS = {
    "received": "cell_a", "patient_id": "cell_b", "patient_name": "cell_c", "document_name": "cell_d",
    "department": "cell_e", "requesting_doctor": "cell_f", "requesting_unit": "cell_g", "request": "cell_h",
    "staff": "cell_i",
}
STORED_CELLS = {
    "received": "received_date", "patient_id": "patient_id", "document_name": "document_name", "staff": "staff",
    "department": "department", "doctor": "doctor", "remarks": "remarks", "request": "request_date", "memo": "memo",
}

KEY = "received_date, received_raw, patient_id, document_name, department, doctor"
COMPLETE = "(staff IS NOT NULL AND (request_date IS NOT NULL OR request_raw IS NOT NULL))"

# Common table expressions: list-layout batch rows, stored rows, candidates and the merged ledger.
MERGE_CTES = f"""
list_files AS (
  SELECT DISTINCT source_file FROM sheet_files
  WHERE readable AND coalesce(header = {LIST_HEADER}, false)),
batch_raw AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM sheet_rows
  WHERE source_file IN (SELECT source_file FROM list_files)),
batch_norm AS (
  SELECT {normalized_select(LIST_CELLS, "source_file, row_no")}
  FROM batch_raw),
ledger_norm AS (
  SELECT {normalized_select(STORED_CELLS, "ledger_row")}
  FROM ledger_rows),
candidates AS (
  SELECT *, 'batch' AS origin, 0 AS priority, CAST(NULL AS BIGINT) AS ledger_row FROM batch_norm
  UNION ALL BY NAME
  SELECT *, 'ledger' AS origin, 1 AS priority, CAST(NULL AS VARCHAR) AS source_file,
         CAST(NULL AS INTEGER) AS row_no FROM ledger_norm),
merged AS (
  SELECT received_date, received_raw, patient_id, document_name, staff, department, doctor, remarks,
         request_date, request_raw, memo, origin, source_file, row_no, ledger_row
  FROM candidates WHERE {COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY {KEY}
          ORDER BY priority, source_file NULLS FIRST, row_no NULLS FIRST, ledger_row NULLS FIRST) = 1)
"""


def with_merge(body: str) -> str:
    """A query over the merge CTEs."""
    return f"WITH {MERGE_CTES.strip()}\n{body.strip()}\n"
