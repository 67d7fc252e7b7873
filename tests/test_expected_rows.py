"""Results of single queries on a few rows, with the expected rows written out by hand."""

import datetime as dt

import pytest

from doctally.catalog import QUERIES
from tests.rows import SHEET_SCHEMA
from tests.small_tables import A, B, C, D, E, day, write_tables

def at(month, of_month):
    return day(month, of_month).replace(tzinfo=None)


D1, D2, D3, D4 = dt.date(2023, 12, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 15), dt.date(2024, 3, 1)
K1 = (D1, None, "5", "証明", "外科", "陣内")
K2 = (D2, None, "7", "証明", "眼科", "陣内")
K3 = (D3, None, "8", "意見", "眼科", None)
K4 = (D4, None, "T-1", "証明", "外科", "陣内")
PURGED = (dt.date(2023, 12, 5), None, "6", "証明", "外科", "陣内")
MONTHS = [("2023-12", "佐久間", "外科", 1), ("2024-01", "佐久間", "眼科", 1), ("2024-01", "石動", "眼科", 1), ("2024-03", "石動", "外科", 1)]
MERGED = [
    (D1, None, "5", "証明", "佐久間", "外科", "陣内", None, dt.date(2023, 12, 2), None, None, "ledger", None, None, 1),
    (D2, None, "7", "証明", "佐久間", "眼科", "陣内", None, dt.date(2024, 1, 12), None, None, "batch", A, 2, None),
    (D3, None, "8", "意見", "石動", "眼科", None, "代理(乙部)", dt.date(2024, 2, 20), None, None, "batch", B, 2, None),
    (D4, None, "T-1", "証明", "石動", "外科", "陣内", None, None, "不明", "3,300", "batch", C, 2, None),
]

EXPECTED = {
    "merge_ledger": MERGED,
    "merge_ledger_stream": MERGED,
    "ledger_as_of": MERGED,
    "merge_change_log": [(*K1, "kept", 1), (*PURGED, "purged", 1), (*K2, "replaced", 1), (*K3, "added", 0), (*K4, "added", 0)],
    "sort_ledger": [(*K1, 1), (*K2, 2), (*K3, 3), (*K4, 4)],
    "request_lag": [("外科", 1, 1, 1, 1.0, 0), ("眼科", 2, 2, 36, 19.0, 0)],
    "count_by_doctor": [("陣内", "外科", 2), ("陣内", "眼科", 1)],
    "count_by_document_type": [("意見", 2024, 1), ("証明", 2023, 1), ("証明", 2024, 2)],
    "distinct_patients_by_department": [("外科", 2, 2), ("眼科", 2, 2)],
    "duplicate_key_conflicts": [(*K2, 3, 3, "佐久間", ["佐久間", "甲斐", "鳥居"])],
    "upload_overlap": [(A, 3, 2, 1, 0), (B, 1, 0, 1, 0), (C, 1, 0, 0, 1)],
    "late_entries": [(A, 3, 0, 23, 0), (B, 1, 1, 50, 0), (C, 1, 1, 39, 0)],
    "upload_quality_summary": [(A, 3, 0, 1, 0, 0, 0, 1, 0), (B, 1, 0, 0, 0, 0, 0, 0, 0), (C, 1, 0, 0, 0, 1, 1, 0, 0)],
    "classify_uploads": [
        (1, A, "list", 3, True), (2, B, "list", 1, True), (3, C, "unreadable", 1, False), (4, D, "list", 0, False),
        (5, C, "list", 1, True), (6, E, "report", 0, False),
    ],
    "bad_date_rows": [("batch", C, 2, None, "request", "不明", "不明")],
    "dedup_ledger": [
        (D1, None, "5", "証明", "佐久間", "外科", "陣内", None, dt.date(2023, 12, 2), None, None, 1),
        (D2, None, "7", "証明", "鳥居", "眼科", "陣内", None, dt.date(2024, 1, 11), None, None, 2),
    ],
    "report_drift": [
        (101, 2, 1, "石動", "眼科", 0, 1), (101, 2, 2, "石動", "合計", 0, 1), (101, 3, 1, "合計", "眼科", 1, 2),
        (101, 3, 2, "合計", "合計", 1, 2), (102, 2, 1, "合計", "外科", 1, 2), (102, 2, 2, "合計", "合計", 2, 4),
    ],
    "document_history": [
        (*K1, 1, "佐久間", dt.date(2023, 12, 2), None, None, None, None),
        (*K2, 1, "鳥居", dt.date(2024, 1, 11), None, None, None, at(2, 2)),
        (*K2, 2, "佐久間", dt.date(2024, 1, 12), None, 1, at(2, 2), None),
        (*K3, 1, "石動", dt.date(2024, 2, 20), None, 2, at(3, 5), None), (*K4, 1, "石動", None, "不明", 5, at(4, 9), None),
    ],
    "withdrawal_effects": [(1, 1, 0, 1), (2, 1, 1, 0), (5, 1, 1, 0)],
    "successive_merges": [(1, "2024-02", 3, 3, 0, 1, 1, 2), (2, "2024-03", 1, 2, 1, 0, 2, 3), (3, "2024-04", 1, 3, 1, 0, 3, 4)],
    "parallel_merges": [(*r[:11], *r[12:]) for r in MERGED],
    "double_counted_documents": [],
    "report_sheets": [
        (101, 1, ["医療文書作成件数 2024年01月10日-2024年01月15日"]), (101, 2, ["氏名", "眼科", "合計"]), (101, 3, ["佐久間", "1", "1"]),
        (101, 4, ["石動", "1", "1"]), (101, 5, ["合計", "2", "2"]), (102, 1, ["医療文書作成件数 2023年12月01日-2024年03月01日"]),
        (102, 2, ["氏名", "外科", "合計"]), (102, 3, ["鳥居", "0", "0"]), (102, 4, ["合計", "2", "4"]),
    ],
    "monthly_workload": MONTHS,
    "live_workload_counts": MONTHS,
    "validate_report_requests": [
        (101, "ok", dt.date(2024, 1, 1), dt.date(2024, 1, 31), True, 2, 2, True), (102, "ok", None, None, False, 1, 2, True),
        (103, "bad_bound", None, dt.date(2024, 3, 1), True, 0, 0, False),
    ],
    "count_by_staff_department": [("佐久間", "外科", 1), ("鳥居", "眼科", 1)],
    "totals_reconciliation": [(101, 0, 1, 1, 1), (102, 0, 2, 2, 3)],
    "unlisted_names": [(101, "staff", "鳥居", 1), (102, "department", "眼科", 1), (102, "staff", "佐久間", 1), (102, "staff", None, 1)],
    "staff_name_variants": [("石動", "石動 ", 1), ("石動", "石動", 2)],
    "missing_lists": [("d2", "2024-01", 1), ("d2", "2024-02", 0), ("d2", "2024-03", 0)],
    "stream_quarantine": [
        (3, C, at(4, 2), "unreadable", 5), (4, D, at(2, 3), "empty", None),
        (6, E, at(2, 4), "report", None),
    ],
    "staff_turnaround": [("佐久間", 2, 2, 10, 32), ("石動", 2, 0, None, None)],
    "uncounted_handovers": [
        (5, "incomplete", []), (6, "field", ["received_date"]), (7, "unknown", []), (8, "field", ["department"]), (9, "unknown", []),
    ],
    "stranded_documents": [],
    "recovered_dates": [],
    "staff_backlog": [("佐久間", D1, 1), ("佐久間", D2, 1), ("佐久間", dt.date(2024, 1, 11), 1)]
    + [("石動", D3 + dt.timedelta(days=i), 1) for i in range(36)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small") / "tables"))


@pytest.mark.parametrize("name", EXPECTED)
def test_expected_rows(spark, tables, name):
    found = [tuple(r) for r in QUERIES[name](spark, tables).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED[name], key=str)


def test_documents_counted_twice(spark, tmp_path):
    """Made-up rows of one patient and day; the first says most, and each other one repeats an earlier or fuller one, or none."""
    rows = [
        ("9", "証明", "内科", "乙部"), ("9.0", "証 明", "内科", "乙部"), ("９", "証明", "内科", None), ("9", None, None, "乙部"), ("9", "証明", "外科", None),
        ("9", None, "眼科", None), (None, "証明", "内科", "乙部"), ("T 9", "証明", "内科", "乙部"), ("9", " ", " ", "丙"), ("9", None, None, "丙"),
    ]
    stored = [(10 + i, "2024/06/03", p, d, "甲斐", dep, doc, None, "2024/06/04", None) for i, (p, d, dep, doc) in enumerate(rows)]
    base = write_tables(spark, str(tmp_path / "tables"), stored)
    found = {tuple(r)[1:5] + (r.kind,) for r in QUERIES["double_counted_documents"](spark, base).collect()}
    assert found == {
        ("9.0", "証 明", "内科", "乙部", "spelling"), ("9", "証明", "内科", None, "blank"), ("9", None, None, "乙部", "blank"),
        ("9", " ", " ", "丙", "spelling"),
    }


def test_documents_of_a_rejected_list(spark, tmp_path):
    """Made-up rows under other headings: a new document twice, one that the ledger has for another doctor, one without staff."""
    base = write_tables(spark, str(tmp_path / "tables"))
    new = ("2024/02/01", "11", "甲", "証明", "外科", "陣内", "受付", "2024/02/02", "佐久間")
    stored = ("2024/01/10", "7", "乙", "証明", "眼科", "丙", None, "2024/01/12", "甲斐")
    rows = [(E, 3, *new), (E, 2, *new), (E, 2, *new), (E, 4, *stored), (E, 5, *new[:1], "12", *new[2:8], None)]
    spark.createDataFrame(rows, SHEET_SCHEMA).write.mode("append").parquet(f"{base}/sheet_rows.parquet")
    found = [tuple(r) for r in QUERIES["stranded_documents"](spark, base).collect()]
    assert found == [(dt.date(2024, 2, 1), None, "11", "証明", "外科", "佐久間", dt.date(2024, 2, 2), None, E, 2)]


def test_dates_in_other_forms(spark, tmp_path):
    """Made-up documents: the first is stored under a slash date too, the second and third name one day."""
    texts = {
        "2023.12.01": (D1, True), "R6.5.1": (dt.date(2024, 5, 1), True), "令和６年05月1日": (dt.date(2024, 5, 1), True),
        "令和元年10月3日": (dt.date(2019, 10, 3), False), "20240229": (dt.date(2024, 2, 29), False), "20230229": (None, False),
        "R0.1.1": (None, False), "0000.1.1": (None, False), "2024.1.1頃": (None, False), "2024/02/30": (None, False), "不明": (None, False),
    }
    stored = [(10 + i, t, "5", "証明", "甲斐", "外科", "陣内", None, "2024/06/04", None) for i, t in enumerate(texts)]
    base = write_tables(spark, str(tmp_path / "tables"), stored)
    found = {r.received_raw: (r.recovered_date, r.repeats) for r in QUERIES["recovered_dates"](spark, base).collect()}
    assert found == texts
