"""Small sheet and ledger rows built by the tests (all names invented)."""

from __future__ import annotations

from doctally.layout import CELL_COLUMNS

SHEET_SCHEMA = "source_file string, row_no int, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
LEDGER_SCHEMA = (
    "ledger_row bigint, received_date string, patient_id string, document_name string, staff string, "
    "department string, doctor string, remarks string, request_date string, memo string"
)

R1 = ("2024/11/03", "7041", "入院証明", "佐久間", "眼科", "長谷部", "窓口渡し", "2024/11/05", None)
R2 = ("2024/11/04", "88", "就労可否意見", "石動", "整形外科", None, None, "2024/11/04", "3,300")
R3 = ("2024/12/27", "T-552", "障害年金用紙", "佐久間", "神経内科", "陣内", "", "2025/01/06", "")


def sheet(spark, *rows, source_file="lists/a.xlsm", start=2):
    data = [(source_file, start + i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_SCHEMA)


def stored(spark, *rows):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def empty_stored(spark):
    return spark.createDataFrame([], LEDGER_SCHEMA)
