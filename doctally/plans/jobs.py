"""Jobs that change stored state: merges into the versioned ledger and report files.

The query plans in the other modules return DataFrames; these jobs run them
and keep what a desk needs to audit a run: the quarantined uploads, the row
counts after each step, the change log and a backup, all beside the ledger
version they belong to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.layout import LEDGER_COLUMNS, MERGE_KEY
from doctally.operators.merge import (
    SURVIVOR_ORDER,
    change_log_of,
    is_complete,
    keep_first_per_key,
    key_summary,
    merge_candidates,
    merge_rows,
    require_columns,
    stage_counts,
    stage_counts_of,
    tag_batch,
    tag_ledger,
)
from doctally.operators.report import report_sheets
from doctally.plans import history, inputs, stats, timeline, workload
from doctally.plans.requests import accepted_requests, checked_requests
from doctally.sinks import LedgerStore, write_report_sheets, write_reports
from doctally.session import stable
from doctally.sources import classify_uploads, list_layout_files


class EmptyBatch(ValueError):
    """Raised when a merge finds no batch rows to fold in."""


class EmptyLedger(ValueError):
    """Raised when a report is asked of a ledger without rows."""


@dataclass
class MergeRun:
    version: int
    backup: str
    counts: dict
    logs: dict = field(default_factory=dict)


QUARANTINE_REASONS = {
    "unreadable": "the file could not be opened",
    "report": "the header has the report layout, not the list layout",
    "invalid": "the header is not the list layout",
}


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Uploads a merge leaves out, with the reason: unreadable, another header, or no rows."""
    c = classify_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    reason = F.when(F.col("layout") == F.lit("list"), F.lit("the sheet has no rows"))
    for layout, text in QUARANTINE_REASONS.items():
        reason = F.when(F.col("layout") == F.lit(layout), F.lit(text)).otherwise(reason)
    return c.where(~F.col("usable")).select("upload_id", "source_file", "layout", reason.alias("reason"))


def stored_ledger(spark: SparkSession, base: str, store: LedgerStore) -> DataFrame:
    """Rows that the next merge starts from: the newest finished version, or ``ledger_rows`` while there is none."""
    if store.latest() is None:
        return inputs.stored(spark, base)
    return store.read().select(*LEDGER_COLUMNS, "source_file", "row_no", "ledger_row")


def _finish(store: LedgerStore, merged: DataFrame, counts: DataFrame, logs: dict[str, DataFrame]) -> MergeRun:
    version = store.write(merged, stats.ledger_sort_keys(merged))
    backup = store.backup(version)
    written = {name: store.write_log(version, name, df) for name, df in logs.items()}
    # "saved" is counted on the written version itself.
    saved = store.read(version).count()
    counts_row = counts.withColumn("saved", F.lit(saved).cast("bigint"))
    written["stage_counts"] = store.write_log(version, "stage_counts", counts_row)
    return MergeRun(version, backup, store.read_log(version, "stage_counts").first().asDict(), written)


def run_merge(spark: SparkSession, base: str, store_root: str) -> MergeRun:
    """Fold every list-layout upload into the newest ledger version and write the next one.

    Unusable uploads are listed in the ``quarantine`` log; an empty batch stops
    the run before anything is written.  The change log and the stage counts
    are kept beside the new version, and a backup copy of it is written.
    """
    store = LedgerStore(spark, store_root)
    batch = inputs.batch(spark, base, distinct=False)
    if batch.isEmpty():
        raise EmptyBatch("no list-layout upload has rows")
    stored = stored_ledger(spark, base, store)
    merged = merge_rows(batch, stored)
    # One per-key summary of the candidates gives both the change log and the stage counts.
    summary = stable(key_summary(merge_candidates(inputs.batch(spark, base), stored)))
    logs = {"quarantine": quarantine(spark, base), "change_log": change_log_of(summary)}
    return _finish(store, merged, stage_counts_of(summary), logs)


def run_single_upload(spark: SparkSession, base: str, upload_id: int, store_root: str) -> MergeRun:
    """Fold one upload into the newest ledger version; a rejected upload raises and writes nothing."""
    store = LedgerStore(spark, store_root)
    batch = history.upload_batch(spark, base, upload_id)
    stored = stored_ledger(spark, base, store)
    counts = stage_counts(merge_candidates(batch, stored))
    return _finish(store, merge_rows(batch, stored), counts, {})


def run_dedup_ledger(spark: SparkSession, base: str, store_root: str) -> int:
    """Write the newest ledger version cleaned on its own as the next one; the previous one stays readable."""
    store = LedgerStore(spark, store_root)
    stored = tag_ledger(stored_ledger(spark, base, store)).where(is_complete())
    cleaned = keep_first_per_key(stored, MERGE_KEY, ("ledger_row",))
    return store.write(cleaned, stats.ledger_sort_keys(cleaned))


def run_monthly_merges(spark: SparkSession, base: str, store_root: str) -> list[int]:
    """Merge the uploads month after month, each into the version before; returns the versions written now.

    Month ``n`` becomes version ``n`` of a store of its own.  After a stop,
    finished versions are kept and the run goes on with the next month.
    """
    store, written = LedgerStore(spark, store_root), []
    files = stable(timeline.monthly_batches(spark, base))
    # One number for each month with uploads.
    for version in sorted(r.version for r in files.select("version").distinct().collect()):
        if store.is_finished(version):
            continue
        stored = inputs.stored(spark, base) if version == 1 else store.read(version - 1).drop("origin", "received_month")
        rows = inputs.batch(spark, base, distinct=False).join(files.where(F.col("version") == version), "source_file", "left_semi")
        merged = merge_rows(rows, stored)
        written.append(store.write(merged, stats.ledger_sort_keys(merged), version))
    return written


def run_turn(
    spark: SparkSession, base: str, store_root: str, turn: int, uploads: Column, group: str = "merge", turns: int = 2,
    start: int | None = None,
) -> int:
    """One of ``turns`` merges that run at the same time; returns the version that it wrote.

    ``uploads`` selects its rows of ``sheet_files``, and ``start`` is the version
    that all of the group build on, ``ledger_rows`` if none is given.  Where two
    merges hold a document, the row of the higher turn stands.

    Each merge first keeps its own rows, then claims a version number, and then
    merges the rows of all turns kept so far.  Whoever claims the highest number
    has seen the rows of all others, so the newest version is complete whichever
    merge ends first.  If one fails, the others' versions lack only its rows, and
    it can be run again.
    """
    store = LedgerStore(spark, store_root)
    files = list_layout_files(inputs.sheet_files(spark, base).where(uploads))
    batch = tag_batch(inputs.batch(spark, base, distinct=False).join(files, "source_file", "left_semi").where(is_complete()))
    store.keep_part(group, turn, keep_first_per_key(batch, MERGE_KEY, SURVIVOR_ORDER))
    version = store.claim()
    stored = inputs.stored(spark, base) if start is None else store.read(start).drop("origin", "received_month")
    rows = store.parts(group, turns).unionByName(tag_ledger(stored).withColumn("turn", F.lit(0)).where(is_complete()))
    merged = keep_first_per_key(rows.withColumn("order", -F.col("turn")), MERGE_KEY, ("order", *SURVIVOR_ORDER))
    return store.write(merged, stats.ledger_sort_keys(merged), version)


def run_reports(
    spark: SparkSession, base: str, out_dir: str, rows: DataFrame | None = None, request_ids: list[int] | None = None,
    store_root: str | None = None, may_be_empty: bool = False, cell: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Write the workload report of each accepted request under its observed-period name.

    The long form goes to ``out_dir``, and CSV sheets for people go to a folder
    of the same name that ends in ``-sheets``, each cell rewritten by ``cell(position, text)`` if given.

    ``rows`` are report rows (received_date, staff, department).  Without them the
    newest version under ``store_root`` is reported, or else ``ledger_rows``.  Returns every request with its
    status and, for accepted ones, the report name; rejected requests are
    listed with the reason and get no report.  An empty ledger is an error
    unless ``may_be_empty``; a period without documents is reported as zeros.
    """
    from doctally.plans.requests import stored_report_rows

    if rows is None and store_root is not None:
        rows = workload.merged_report_rows(LedgerStore(spark, store_root).read())
    if rows is None:
        ledger = inputs.ledger_rows(spark, base)
        require_columns(ledger, ["received_date", "staff", "department"], "the ledger")
        rows = stored_report_rows(ledger)
    if not may_be_empty and rows.isEmpty():
        raise EmptyLedger("the ledger has no rows")
    requests = inputs.report_requests(spark, base)
    if request_ids is not None:
        requests = requests.where(F.col("request_id").isin(request_ids))
    report = workload.report_for_rows(rows, requests)
    labels = workload.period_labels_of(workload.period_stats_of(rows, requests))
    names = write_reports(report, labels, out_dir)
    sheets = report_sheets(report, accepted_requests(requests), labels, ["request_id"])
    write_report_sheets(sheets, labels, f"{out_dir.rstrip('/')}-sheets", cell)
    status = checked_requests(requests).select("request_id", "status")
    return status.join(names, "request_id", "left")


def run_merge_then_report(spark: SparkSession, base: str, store_root: str, out_dir: str) -> tuple[MergeRun, DataFrame]:
    """Merge every upload, then report the default request from the new ledger version."""
    run = run_merge(spark, base, store_root)
    store = LedgerStore(spark, store_root)
    if store.read(run.version).isEmpty():
        raise EmptyLedger("the ledger has no rows")
    request = checked_requests(inputs.report_requests(spark, base)).where(
        F.col("request_id") == workload.DEFAULT_REQUEST
    ).select("status", "filtered", "start_day", "end_day").first()
    if request is not None and request.status == "ok" and request.filtered:
        # A bounded period reads only its months of the new version.
        ledger = store.read_period(request.start_day, request.end_day, run.version)
    else:
        ledger = store.read(run.version)
    rows = workload.merged_report_rows(ledger)
    return run, run_reports(spark, base, out_dir, rows, [workload.DEFAULT_REQUEST], may_be_empty=True)
