"""A data folder of a few rows, written by the tests; all names are invented."""

from __future__ import annotations

import datetime as dt

from doctally.layout import LIST_LAYOUT, REPORT_LAYOUT
from tests.rows import LEDGER_SCHEMA, SHEET_SCHEMA

FILES = "upload_id bigint, source_file string, uploaded_at timestamp, sheet_title string, header array<string>, readable boolean, byte_size bigint"
REQUESTS = "request_id bigint, start_date string, end_date string, ordered_names string, clinical_departments string, requested_at timestamp"
HANDOVERS = "handover_id bigint, handed_over_at timestamp, received_date string, patient_id string, document_name string, department string, doctor string"
A, B, C, D, E = "d1/2024/01/a.xlsx", "d1/2024/02/b.xlsx", "d1/2024/03/c.xlsx", "d2/2024/01/d.xlsx", "loose.xlsx"


def day(month: int, of_month: int) -> dt.datetime:
    return dt.datetime(2024, month, of_month, 9, tzinfo=dt.timezone.utc)


def write_tables(spark, base: str, more_stored=()) -> str:
    """Uploads of five files, five sheet rows, three stored rows and those given, three report requests, nine hand-overs."""
    lists, reports = list(LIST_LAYOUT), list(REPORT_LAYOUT)
    files = [
        (1, A, day(2, 2), "s", lists, True, 9), (2, B, day(3, 5), "s", lists, True, 9), (3, C, day(4, 2), None, None, False, 9),
        (4, D, day(2, 3), "s", lists, True, 9), (5, C, day(4, 9), "s", lists, True, 9), (6, E, day(2, 4), "s", reports, True, 9),
    ]
    rows = [
        (A, 2, "2024/01/10", "7", "証明", "佐久間", "眼科", "陣内", None, "2024/01/12", None),
        (A, 3, "2024-01-10", "007", "証明", "甲斐", "眼科", "陣内", None, "2024/01/13", None),
        (A, 4, "2024/01/15", "8", "意見", "石動 ", "眼科", "", None, "", None),
        (B, 2, "2024/01/15", "8", "意見", "石動", "眼科", None, "代理(乙部)", "2024/02/20", None),
        (C, 2, "2024/03/01", "T-1", "証明", "石動", "外科", "陣内", None, "不明", "3,300"),
    ]
    stored = [
        (1, "2023/12/01", "5", "証明", "佐久間", "外科", "陣内", None, "2023/12/02", None),
        (2, "2024/01/10", "7", "証明", "鳥居", "眼科", "陣内", None, "2024/01/11", None),
        (3, "2023/12/05", "6", "証明", None, "外科", "陣内", None, "2023/12/06", None),
        *more_stored,
    ]
    requests = [
        (101, "2024-01-01", "2024-01-31", "佐久間,石動", "眼科,合計", day(2, 20)),
        (102, None, None, "鳥居", "外科,合計", day(2, 20)),
        (103, "2024-02-30", "2024-03-01", "", "", day(2, 20)),
    ]
    handovers = [
        (1, day(1, 20), "2024-01-10", "007", "証明", "眼科", "陣内"), (2, day(1, 25), "2024/01/10", "7", "証明", "眼科", "陣内"),
        (3, day(1, 2), "2023/12/01", "5", "証明", "外科", "陣内"), (4, day(1, 1), "2024/01/15", "8", "意見", "眼科", None),
        (5, None, "2023/12/05", "6", "証明", "外科", "陣内"), (6, day(3, 9), "2024/03/02", "T-1", "証明", "外科", "陣内"),
        (7, day(3, 9), "2024/03/01", "99", "証明", "外科", "陣内"), (8, day(2, 9), "2024/01/10", "7", "証明", "外科", "陣内"),
        (9, day(2, 9), "2024/01/10", None, "証明", "眼科", "陣内"),
    ]
    for name, data, schema in [("sheet_files", files, FILES), ("sheet_rows", rows, SHEET_SCHEMA),
                               ("ledger_rows", stored, LEDGER_SCHEMA), ("report_requests", requests, REQUESTS),
                               ("handovers", handovers, HANDOVERS)]:
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    return base
