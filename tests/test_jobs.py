"""Jobs that write state: versions, backups, logs, rejections and report files."""

import csv
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from doctally.layout import MERGED_COLUMNS
from doctally.operators.report import report_sheets
from doctally.plans import history, inputs, jobs, merge, timeline
from doctally.sinks import LedgerStore, write_report_sheets
from tests.frames import data_dir, normalize_rows
from tests.small_tables import A, B, write_tables


def rows_of(df, cols=MERGED_COLUMNS):
    return normalize_rows(df.select(*cols).collect())


def test_merge_writes_versions_backup_and_logs(spark, scratch):
    base = data_dir("sf0.001")
    store_root = os.path.join(scratch, "ledger")
    run = jobs.run_merge(spark, base, store_root)
    store = LedgerStore(spark, store_root)
    assert run.version == 1 and store.versions() == [1]
    expected = rows_of(merge.merge_ledger(spark, base))
    assert rows_of(store.read(1)) == expected
    assert rows_of(store.read(1, folder="backups")) == expected
    counts = merge.merge_stage_counts(spark, base).first().asDict()
    assert run.counts == counts
    assert store.read_log(1, "quarantine").count() == inputs.sheet_files(spark, base).count() - (
        history.usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base)).count()
    )
    assert store.read_log(1, "change_log").count() == merge.merge_change_log(spark, base).count()
    # A rerun writes the same ledger as the next version; the first stays readable.
    again = jobs.run_merge(spark, base, store_root)
    assert again.version == 2 and rows_of(store.read(2)) == expected and rows_of(store.read(1)) == expected


def test_failed_write_keeps_previous_version(spark, scratch):
    base = data_dir("sf0.001")
    store_root = os.path.join(scratch, "ledger")
    jobs.run_merge(spark, base, store_root)
    store = LedgerStore(spark, store_root)
    broken = merge.merge_ledger(spark, base).withColumn(
        "staff", F.when(F.col("staff").isNotNull(), F.raise_error(F.lit("disk full"))).cast("string")
    )
    with pytest.raises(Exception):
        store.write(broken)
    assert store.latest() == 1
    assert store.read().count() == merge.merge_ledger(spark, base).count()


def test_ledger_is_sorted_within_each_month(spark, scratch):
    base = data_dir("sf0.001")
    store_root = os.path.join(scratch, "ledger")
    jobs.run_merge(spark, base, store_root)
    ledger = LedgerStore(spark, store_root).read()
    files = ledger.select(F.input_file_name().alias("f"), "received_date", "department").collect()
    by_file = {}
    for f, d, dep in files:
        by_file.setdefault(f, []).append((d, dep or ""))
    for seq in by_file.values():
        dates = [d for d, _ in seq if d is not None]
        assert dates == sorted(dates)


def test_rejected_upload_writes_nothing(spark, scratch):
    base = data_dir("sf0.001")
    store_root = os.path.join(scratch, "ledger")
    files = inputs.sheet_files(spark, base)
    bad = files.where(~F.col("readable")).select("upload_id").first()[0]
    with pytest.raises(history.UploadRejected):
        jobs.run_single_upload(spark, base, bad, store_root)
    assert LedgerStore(spark, store_root).versions() == []
    good = history.latest_upload_id(spark, base)
    run = jobs.run_single_upload(spark, base, good, store_root)
    assert rows_of(LedgerStore(spark, store_root).read(run.version)) == rows_of(history.merge_upload(spark, base, good))
    assert run.counts["saved"] == run.counts["after_dedup"]


def test_empty_batch_stops_the_merge(spark, scratch):
    base = data_dir("sf0.001")
    empty = os.path.join(scratch, "tables")
    # Only the unreadable uploads: nothing can be folded in.
    inputs.sheet_files(spark, base).where(~F.col("readable")).write.parquet(f"{empty}/sheet_files.parquet")
    inputs.sheet_rows(spark, base).write.parquet(f"{empty}/sheet_rows.parquet")
    inputs.ledger_rows(spark, base).write.parquet(f"{empty}/ledger_rows.parquet")
    with pytest.raises(jobs.EmptyBatch):
        jobs.run_merge(spark, empty, os.path.join(scratch, "ledger"))


def test_reports_are_named_by_observed_period_and_replaced(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "reports")
    status = jobs.run_reports(spark, base, out).collect()
    accepted = [r for r in status if r.status == "ok"]
    assert accepted and all(r.report_name for r in accepted)
    assert all(r.report_name is None for r in status if r.status != "ok")
    written = spark.read.parquet(out)
    assert {r.report_name for r in written.select("report_name").distinct().collect()} == {r.report_name for r in accepted}
    n = written.count()
    jobs.run_reports(spark, base, out)
    again = spark.read.parquet(out)
    assert again.count() == n
    sheets = spark.read.text(f"{out}-sheets").select("request_id").distinct()
    # A request without departments has no cells in the long form, but still a sheet with its title and names.
    assert {r.request_id for r in sheets.collect()} == {r.request_id for r in accepted}


def test_report_sheets_stand_in_roster_order(spark, scratch):
    cells = [("Sato", 1, "surgery", 1, 2), ("Sato", 1, "eye \"B\"", 2, 0), ("Sato", 1, "合計", 3, 2),
             ("合計", 2, "surgery", 1, 5), ("合計", 2, "eye \"B\"", 2, 1), ("合計", 2, "合計", 3, 4)]
    report = spark.createDataFrame(
        [(7, *c) for c in reversed(cells)], "request_id int, staff string, row_pos int, department string, col_pos int, doc_count long"
    )
    labels = spark.createDataFrame([(7, "Counts June", "june")], "request_id int, title string, file_stem string")
    rosters = spark.createDataFrame([(7, ["Sato"], ["surgery", 'eye "B"', "合計"])], "request_id int, staff_items array<string>, dept_items array<string>")
    out = os.path.join(scratch, "sheets")
    for _ in range(2):
        write_report_sheets(report_sheets(report, rosters, labels, ["request_id"]), labels, out)
    (sheet,) = glob.glob(f"{out}/report_name=june/request_id=7/part-*")
    with open(sheet, encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [
            ["Counts June"], ["氏名", "surgery", 'eye "B"', "合計"], ["Sato", "2", "0", "2"], ["合計", "5", "1", "4"]
        ]


def test_written_cells_can_be_changed(spark, scratch):
    sheets = spark.createDataFrame([(7, 2, ["Sato", "0", "12"]), (7, 1, ["0", "eye"])], "request_id int, sheet_row int, cells array<string>")
    labels = spark.createDataFrame([(7, "june")], "request_id int, file_stem string")
    out = os.path.join(scratch, "sheets")
    write_report_sheets(sheets, labels, out, lambda position, text: F.when((position == 1) | (text != "0"), F.upper(text)))
    (sheet,) = glob.glob(f"{out}/report_name=june/request_id=7/part-*")
    with open(sheet, encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [["0", "EYE"], ["SATO", "", "12"]]


def test_report_of_empty_ledger_fails(spark, scratch):
    rows = spark.createDataFrame([], "received_date date, staff string, department string")
    with pytest.raises(jobs.EmptyLedger):
        jobs.run_reports(spark, data_dir("sf0.001"), os.path.join(scratch, "reports"), rows)


def test_merge_then_report_reads_the_new_version(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "reports")
    run, status = jobs.run_merge_then_report(spark, base, os.path.join(scratch, "ledger"), out)
    assert run.version == 1
    assert [r.request_id for r in status.collect()] == [101]
    from doctally.plans import workload

    expected = normalize_rows(workload.merge_then_report(spark, base).collect())
    written = spark.read.parquet(out).drop("report_name")
    assert normalize_rows(written.select(*workload.merge_then_report(spark, base).columns).collect()) == expected


def test_period_read_prunes_month_partitions(spark, scratch):
    import datetime as dt

    base = data_dir("sf0.001")
    store_root = os.path.join(scratch, "ledger")
    jobs.run_merge(spark, base, store_root)
    store = LedgerStore(spark, store_root)
    start, end = dt.date(2024, 4, 1), dt.date(2024, 6, 30)
    period = store.read_period(start, end)
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(received_month" in plan
    expected = store.read().where(F.col("received_date").between(start, end)).count()
    assert period.count() == expected


def test_uploads_build_on_each_other(spark, scratch):
    base, root = write_tables(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ledger")
    jobs.run_single_upload(spark, base, 1, root)
    run = jobs.run_single_upload(spark, base, 2, root)
    ledger = LedgerStore(spark, root).read()
    assert run.version == 2 and run.counts["stored_rows"] == 2
    assert {(r.patient_id, r.staff) for r in ledger.collect()} == {("5", "佐久間"), ("7", "佐久間"), ("8", "石動")}
    assert jobs.run_dedup_ledger(spark, base, root) == 3
    assert LedgerStore(spark, root).read().count() == 3


def test_full_versions_are_numbered_after_deltas(spark, scratch):
    base, store = write_tables(spark, os.path.join(scratch, "tables")), LedgerStore(spark, os.path.join(scratch, "ledger"))
    rows = merge.merge_ledger(spark, base)
    store.write(rows, version=0)
    store.write_delta(rows.where("patient_id = '5'"), None, 1)
    assert store.write(rows.where("patient_id = '7'")) == 2
    assert [r.patient_id for r in store.read().collect()] == ["7"]


def test_a_period_without_documents_is_reported_as_zeros(spark, scratch):
    base = write_tables(spark, os.path.join(scratch, "tables"))
    quiet = inputs.report_requests(spark, base).withColumns({"start_date": F.lit("2031-01-01"), "end_date": F.lit("2031-01-31")})
    other = os.path.join(scratch, "other")
    quiet.write.parquet(f"{other}/report_requests.parquet")
    for name in ("sheet_files", "sheet_rows", "ledger_rows"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{other}/{name}.parquet")
    out = os.path.join(scratch, "reports")
    jobs.run_merge_then_report(spark, other, os.path.join(scratch, "ledger"), out)
    assert {r.doc_count for r in spark.read.parquet(out).collect()} == {0}
    jobs.run_reports(spark, base, os.path.join(scratch, "more"), store_root=os.path.join(scratch, "ledger"))
    assert spark.read.parquet(os.path.join(scratch, "more")).agg(F.max("doc_count")).first()[0] == 4


def test_merged_rows_keep_the_file_they_came_from(spark, scratch):
    base, root = write_tables(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ledger")
    jobs.run_single_upload(spark, base, 1, root)
    jobs.run_single_upload(spark, base, 2, root)
    jobs.run_dedup_ledger(spark, base, root)
    found = {(r.patient_id, r.source_file, r.row_no, r.ledger_row) for r in LedgerStore(spark, root).read().collect()}
    assert found == {("5", None, None, 1), ("7", A, 2, None), ("8", B, 2, None)}


def test_monthly_merges_go_on_after_a_stop(spark, scratch):
    base, root = write_tables(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ledger")
    store = LedgerStore(spark, root)
    assert jobs.run_monthly_merges(spark, base, root) == [1, 2, 3] == store.versions()
    expected = timeline.successive_merges(spark, base).orderBy("version").collect()
    assert [store.read(r.version).count() for r in expected] == [r.rows_after for r in expected]
    assert jobs.run_monthly_merges(spark, base, root) == []


def test_two_merges_at_the_same_time_lose_no_document(spark, scratch):
    base, root = data_dir("sf0.001"), os.path.join(scratch, "ledger")

    def merge_turn(turn):
        return jobs.run_turn(spark, base, root, turn, F.col("upload_id") % 2 == turn % 2)

    with ThreadPoolExecutor(2) as at_once:
        versions = list(at_once.map(merge_turn, [1, 2]))
    store = LedgerStore(spark, root)
    assert sorted(versions) == [1, 2] == store.versions()
    expected = merge.parallel_merges(spark, base)
    assert normalize_rows(store.read().select(*expected.columns).collect()) == normalize_rows(expected.collect())
    assert merge_turn(1) == 3  # run again, it changes nothing
    assert normalize_rows(store.read().select(*expected.columns).collect()) == normalize_rows(expected.collect())
