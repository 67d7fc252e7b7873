"""The workload matrix on rows the tests build, including totals that do not add up."""

import datetime as dt

from doctally.layout import TOTAL_LABEL
from doctally.plans.workload import report_for_rows

REQUESTS = "request_id bigint, start_date string, end_date string, ordered_names string, clinical_departments string, requested_at timestamp"


def rows_df(spark, pairs, day=dt.date(2025, 1, 10)):
    return spark.createDataFrame([(day, s, d) for s, d in pairs], "received_date date, staff string, department string")


def requests_df(spark, *reqs):
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(*r, at) for r in reqs], REQUESTS)


def matrix(df):
    return {(r.row_pos, r.col_pos): (r.staff, r.department, r.doc_count) for r in df.collect()}


def test_totals_count_different_rows(spark):
    pairs = [("A", "X"), ("A", "X"), ("A", "Y"), ("A", "Z"), ("A", None), ("B", "Y"), ("U", "X"), ("U", "Z"),
             (None, "Y"), (None, None)]
    req = requests_df(spark, (1, "2025-01-01", "2025-01-31", "B,A,C", f"{TOTAL_LABEL},X,Y,W"))
    m = matrix(report_for_rows(rows_df(spark, pairs), req))
    grid = {k: v[2] for k, v in m.items()}
    expected = {
        (1, 1): 1, (1, 2): 0, (1, 3): 1, (1, 4): 0,
        (2, 1): 3, (2, 2): 2, (2, 3): 1, (2, 4): 0,
        (3, 1): 0, (3, 2): 0, (3, 3): 0, (3, 4): 0,
        (4, 1): 8, (4, 2): 3, (4, 3): 3, (4, 4): 0,
    }
    assert grid == expected
    assert m[(4, 1)][:2] == (TOTAL_LABEL, TOTAL_LABEL)


def test_identity_matrix_for_three_staff(spark):
    pairs = [("S1", "D1"), ("S2", "D2"), ("S3", "D3")]
    rows = spark.createDataFrame(
        [(dt.date(2025, 1, 10 + 5 * i), s, d) for i, (s, d) in enumerate(pairs)],
        "received_date date, staff string, department string",
    )
    req = requests_df(spark, (1, "2025-01-01", "2025-01-31", "S1,S2,S3", f"{TOTAL_LABEL},D1,D2,D3"))
    grid = {k: v[2] for k, v in matrix(report_for_rows(rows, req)).items()}
    for i in range(1, 4):
        for j in range(2, 5):
            assert grid[(i, j)] == (1 if j == i + 1 else 0)
        assert grid[(i, 1)] == 1 and grid[(4, i + 1)] == 1
    assert grid[(4, 1)] == 3


def test_empty_period_gives_zeros_and_rejected_requests_give_nothing(spark):
    rows = rows_df(spark, [("A", "X")])
    reqs = requests_df(
        spark,
        (1, "2030-01-01", "2030-01-31", "A", f"X,{TOTAL_LABEL}"),
        (2, "2025-02-30", "2025-03-31", "A", "X"),
        (3, "2025-03-31", "2025-03-01", "A", "X"),
        (4, "2025-01-01", "2025-01-31", "A,A", "X"),
    )
    out = report_for_rows(rows, reqs).collect()
    assert {r.request_id for r in out} == {1}
    assert all(r.doc_count == 0 for r in out) and len(out) == 4


def test_missing_bound_counts_every_row(spark):
    rows = rows_df(spark, [("A", "X")]).unionByName(
        spark.createDataFrame([(None, "A", "X")], "received_date date, staff string, department string")
    )
    reqs = requests_df(spark, (1, None, "2025-01-31", "A", "X"), (2, "", "", "A", "X"))
    grid = {(r.request_id, r.row_pos, r.col_pos): r.doc_count for r in report_for_rows(rows, reqs).collect()}
    assert grid[(1, 1, 1)] == 2 and grid[(2, 1, 1)] == 2


def test_wide_pivot_follows_roster_order(spark):
    from doctally.operators.report import pivot_report

    pairs = [("A", "X"), ("A", "Y"), ("B", "Y")]
    req = requests_df(spark, (1, "2025-01-01", "2025-01-31", "B,A", f"Y,{TOTAL_LABEL},X"))
    wide = pivot_report(report_for_rows(rows_df(spark, pairs), req), ["Y", TOTAL_LABEL, "X"])
    assert wide.columns == ["氏名", "Y", TOTAL_LABEL, "X"]
    assert [tuple(r) for r in wide.collect()] == [("B", 1, 1, 0), ("A", 1, 2, 1), (TOTAL_LABEL, 2, 3, 1)]


def test_a_period_holds_both_its_bounds(spark):
    """Rows dated on either bound count, rows without a readable date only where a bound is missing."""
    from doctally.plans.workload import period_labels_of, period_stats_of

    first, last = dt.date(2023, 2, 28), dt.date(2023, 3, 1)
    dates = [first, first, last, last + dt.timedelta(days=1), first - dt.timedelta(days=1), None, None]
    rows = spark.createDataFrame([(d, None, "外科") for d in dates], "received_date date, staff string, department string")
    requests = requests_df(spark, (1, "2023-02-28", "2023-03-01", "", ""), (2, "2023-02-28", None, "", ""), (3, "2023-03-03", "2023-03-03", "", ""))
    stats = period_stats_of(rows, requests)
    assert sorted(map(tuple, stats.collect())) == [(1, 3, first, last), (2, 7, dates[4], dates[3]), (3, 0, None, None)]
    assert sorted(map(tuple, period_labels_of(stats).collect())) == [
        (1, "20230228-20230301", "医療文書作成件数 2023年02月28日-2023年03月01日", "医療文書作成件数20230228-20230301"),
        (2, "20230227-20230302", "医療文書作成件数 2023年02月27日-2023年03月02日", "医療文書作成件数20230227-20230302"),
        (3, "no_data", "医療文書作成件数 該当なし-該当なし", "医療文書作成件数no_data"),
    ]

