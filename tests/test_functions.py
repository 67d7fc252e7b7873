"""Column rules on small inputs, including awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from doctally.functions import (
    canonical_patient_id,
    date_labels,
    date_rule,
    is_integer_id,
    normalize_date_text,
    numeric_value,
    paren_name,
    parse_dash_date,
    remark_cleaned,
    roster_array,
    slash_date_text,
    strip_space,
    utc_day,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_date_text(spark):
    forms = {
        "2023-05-15 10:30:00": "2023/05/15", "2023-5-1": "2023/5/1", "a-b-c": "a/b/c", "2023.05.15": "2023.05.15",
        "2023-05": "2023-05", "a-b-c-d": "a-b-c-d", "   ": "", "": "", None: None,
    }
    assert one_column(spark, list(forms), normalize_date_text) == list(forms.values())


def test_date_rule_splits_dates_and_raw_text(spark):
    values = ["2024/05/01", "2024-05-01 09:30:00", "2024/5/1", "2024/13/45", "不明", " ", "", None, "　", "2024/02/29",
              "2023/02/29", "0000/01/01", "2024/005/01"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    d, raw = date_rule(F.col("v"))
    got = [tuple(r) for r in df.select(d, raw).collect()]
    assert got == [
        (dt.date(2024, 5, 1), None),
        (dt.date(2024, 5, 1), None),
        (dt.date(2024, 5, 1), None),
        (None, "2024/13/45"),
        (None, "不明"),
        (None, None),
        (None, None),
        (None, None),
        (None, "　"),
        (dt.date(2024, 2, 29), None),
        (None, "2023/02/29"),
        (None, "0000/01/01"),
        (None, "2024/005/01"),
    ]


def test_dash_bounds(spark):
    got = one_column(spark, ["2025-04-01", "2025-4-1", "2025-02-30", "2025/04/01", None], parse_dash_date)
    assert got == [dt.date(2025, 4, 1), dt.date(2025, 4, 1), None, None, None]


@pytest.mark.parametrize("raw,canonical,number", [
    ("12345", "12345", True), ("007", "7", True), ("+5", "5", True), ("１２３", "123", True), ("1_000", "1000", True),
    ("-0", "0", True), ("-007", "-7", True), (" 42 ", "42", True), ("12.0", "12.0", False), ("ABC123", "ABC123", False),
    ("T-000123", "T-000123", False), ("1__0", "1__0", False), ("", None, False), (None, None, False),
    ("123456789012345678901234567890123456789012", "123456789012345678901234567890123456789012", True),
])
def test_canonical_patient_id(spark, raw, canonical, number):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(canonical_patient_id(F.col("v")), is_integer_id(F.col("v"))).first()
    assert tuple(row) == (canonical, number)


def test_numeric_value(spark):
    values = ["1e3", "３０００", " 4400 ", "5,500", "1d", "無料", "", "1_0.5", ".5", "1.", "-inf", "NaN", "+Infinity", "1e", None]
    got = one_column(spark, values, numeric_value)
    assert got[:3] == [1000.0, 3000.0, 4400.0]
    assert got[3:7] == [None, None, None, None]
    assert got[7:10] == [10.5, 0.5, 1.0]
    assert got[10] == float("-inf") and got[11] != got[11] and got[12] == float("inf")
    assert got[13:] == [None, None]


def test_remark_names(spark):
    # Remarks made up for the test.
    values = ["a(x)b c(y)", "(x)", "a () b", "no parens here", "代理受取（山田）", "x(a\nb)", "(a\nb) (c) d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(paren_name(F.col("v")), remark_cleaned(F.col("v"))).collect()]
    assert got == [
        ("x", "ab"), ("x", ""), ("", "a"), (None, "no parens here"), (None, "代理受取（山田）"),
        (None, "x(a\nb)"), ("c", "(a"),
    ]


def test_roster_array_and_strip(spark):
    got = one_column(spark, ["a, b", "a,,b", "", " 内島 ,　豊瀬　", None], roster_array)
    assert got == [["a", "b"], ["a", "", "b"], [], ["内島", "豊瀬"], None]
    assert one_column(spark, ["　a b ", " ", "x"], strip_space) == ["a b", "", "x"]


def test_date_labels(spark):
    df = spark.createDataFrame([(v,) for v in ["2024/08/19", "2023-5-1", "不明", None, "  ", "2024/13/01"]], "v string")
    f, d = date_labels(F.col("v"))
    got = [tuple(r) for r in df.select(f, d).collect()]
    assert got == [
        ("20240819", "2024年08月19日"), ("20230501", "2023年05月01日"), ("不明", "不明"), ("", ""), ("", ""),
        ("20241301", "2024/13/01"),
    ]


def test_utc_day_and_slash_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(slash_date_text(utc_day(F.col("t")))).first()[0] == "2024/03/05"


def test_safe_date_and_standardize(spark):
    from doctally.functions import safe_date
    from doctally.operators.cells import standardize

    assert one_column(spark, ["2023-5-1", "2023/05/01", None], safe_date) == [dt.date(2023, 5, 1), None, None]
    df = spark.createDataFrame([(None, "眼科", True), (42, None, None)], "n bigint, name string, done boolean")
    assert [tuple(r) for r in standardize(df).collect()] == [("", "眼科", "true"), ("42", "", "")]
