"""Merge semantics on rows the tests build: filters, keyed survivors, idempotence."""

from pyspark.sql import functions as F

from doctally.operators.merge import incomplete_reason, merge_candidates, merge_rows, stage_counts
from doctally.sources import normalize_batch_cells, normalize_ledger_rows
from tests.rows import R1, R2, R3, empty_stored, sheet, stored


def merged(spark, batch_rows, ledger_rows=None):
    batch = normalize_batch_cells(batch_rows)
    ledger = normalize_ledger_rows(ledger_rows if ledger_rows is not None else empty_stored(spark))
    return merge_rows(batch, ledger)


def test_new_ledger_from_three_rows(spark):
    assert merged(spark, sheet(spark, R1, R2, R3)).count() == 3


def test_batch_added_to_stored_rows(spark):
    out = merged(spark, sheet(spark, R3), stored(spark, R1, R2))
    assert sorted(r.origin for r in out.collect()) == ["batch", "ledger", "ledger"]


def test_repeated_row_kept_once(spark):
    assert merged(spark, sheet(spark, R1, R2, R3, R1)).count() == 3


def test_blank_fields_dropped_before_dedup(spark):
    no_request = R1[:7] + ("", None)
    no_staff = R2[:3] + ("",) + R2[4:]
    out = merged(spark, sheet(spark, no_request, R2, R3, R1, no_staff, R3))
    assert out.count() == 3
    # The complete copy of R1 survives although an incomplete one comes first.
    r1 = out.where(F.col("patient_id") == "7041").first()
    assert r1.row_no == 5 and r1.request_date is not None


def test_batch_staff_replaces_stored_staff(spark):
    changed = R1[:3] + ("鳥居",) + R1[4:]
    out = merged(spark, sheet(spark, changed), stored(spark, R1)).collect()
    assert len(out) == 1 and out[0].staff == "鳥居" and out[0].origin == "batch"


def test_hyphen_date_falls_together_with_slash_date(spark):
    hyphen = ("2024-11-03",) + R1[1:]
    assert merged(spark, sheet(spark, hyphen), stored(spark, R1)).count() == 1


def test_padded_and_fullwidth_ids_are_one_patient(spark):
    padded = R1[:1] + ("０７０４１",) + R1[2:]
    assert merged(spark, sheet(spark, padded), stored(spark, R1)).count() == 1


def test_stored_incomplete_rows_are_purged(spark):
    incomplete = R2[:3] + (None,) + R2[4:]
    out = merged(spark, sheet(spark, R1), stored(spark, incomplete))
    assert [r.patient_id for r in out.collect()] == ["7041"]


def test_whitespace_staff_is_a_value(spark):
    spaced = R1[:3] + ("　",) + R1[4:]
    assert merged(spark, sheet(spark, spaced)).count() == 1


def test_lowest_file_and_row_survive(spark):
    a = sheet(spark, R1[:3] + ("甲斐",) + R1[4:], source_file="lists/b.xlsm", start=2)
    b = sheet(spark, R1[:3] + ("乙部",) + R1[4:], source_file="lists/a.xlsm", start=9)
    out = merged(spark, a.unionByName(b)).collect()
    assert [(r.source_file, r.row_no, r.staff) for r in out] == [("lists/a.xlsm", 9, "乙部")]


def test_merging_twice_changes_nothing(spark):
    batch = sheet(spark, R1, R2, R3)
    first = merged(spark, batch, stored(spark, R2))
    # Store the first result as text rows and merge the same batch again.
    as_text = first.select(
        F.monotonically_increasing_id().alias("ledger_row"),
        F.coalesce(F.date_format("received_date", "yyyy/MM/dd"), "received_raw").alias("received_date"),
        "patient_id", "document_name", "staff", "department", "doctor", "remarks",
        F.coalesce(F.date_format("request_date", "yyyy/MM/dd"), "request_raw").alias("request_date"), "memo",
    )
    second = merged(spark, batch, as_text)
    cols = ["received_date", "patient_id", "document_name", "staff", "department", "doctor"]
    assert sorted(map(tuple, first.select(cols).collect())) == sorted(map(tuple, second.select(cols).collect()))


def test_stage_counts_and_reasons(spark):
    no_request = R1[:7] + ("", None)
    no_staff = R2[:3] + ("",) + R2[4:]
    both = R3[:3] + ("",) + R3[4:7] + ("", None)
    c = merge_candidates(normalize_batch_cells(sheet(spark, no_request, no_staff, both, R1)), normalize_ledger_rows(stored(spark, R2)))
    counts = stage_counts(c).first().asDict()
    assert counts == {"batch_rows": 4, "stored_rows": 1, "after_union": 5, "after_request_filter": 3,
                      "after_staff_filter": 2, "after_dedup": 2, "saved": 2}
    reasons = sorted(r[0] for r in c.select(incomplete_reason()).collect() if r[0])
    assert reasons == ["both", "request_date", "staff"]


def test_dedup_on_present_key_and_missing_columns(spark):
    import pytest

    from doctally.operators.merge import MissingColumns, dedup_on_present_key, require_columns

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "patient_id string, row_no int")
    assert sorted(r.row_no for r in dedup_on_present_key(df, ["received_date", "patient_id"], ["row_no"]).collect()) == [1, 3]
    assert dedup_on_present_key(df, ["doctor"], ["row_no"]).count() == 3
    with pytest.raises(MissingColumns):
        require_columns(df, ["staff"], "the ledger")


def test_patient_ids_through_the_staged_normalisation(spark):
    ids = ["0", "00", "-0", "12", "012", " 12", "１２", "T-1", "", None, "1_2", "12.0"]
    rows = [R1[:1] + (v,) + R1[2:] for v in ids]
    got = [r.patient_id for r in normalize_batch_cells(sheet(spark, *rows)).orderBy("row_no").collect()]
    assert got == ["0", "0", "0", "12", "12", "12", "12", "T-1", None, None, "12", "12.0"]
