"""Every plan with a reference SQL statement gives the same rows as DuckDB over the same tables."""

import os

import pytest

from doctally.plans import (
    history,
    history_sql,
    lost_documents,
    lost_documents_sql,
    merge,
    merge_sql,
    requests,
    stats,
    stats_sql,
    texts,
    texts_sql,
    timeline,
    timeline_sql,
    uploads,
    uploads_sql,
    workload,
    workload_sql,
)
from tests.frames import data_dir, diff

PLANS = [
    (merge.merge_ledger, merge_sql.MERGED_LEDGER_SQL),
    (merge.normalize_batch_cells, merge_sql.NORMALIZED_BATCH_SQL),
    (merge.dedup_ledger, merge_sql.DEDUPED_STORED_LEDGER_SQL),
    (merge.dedup_report_layout_rows, merge_sql.DEDUPED_REPORT_LAYOUT_SQL),
    (merge.incomplete_rows, merge_sql.INCOMPLETE_ROWS_SQL),
    (merge.bad_date_rows, merge_sql.BAD_DATE_ROWS_SQL),
    (merge.pending_documents, merge_sql.PENDING_DOCUMENTS_SQL),
    (merge.duplicate_key_conflicts, merge_sql.STAFF_CONFLICTS_SQL),
    (merge.merge_stage_counts, merge_sql.MERGE_STAGE_COUNTS_SQL),
    (merge.merge_change_log, merge_sql.MERGE_CHANGE_LOG_SQL),
    (workload.workload_report, workload_sql.WORKLOAD_REPORT_SQL),
    (workload.merge_then_report, workload_sql.MERGE_THEN_REPORT_SQL),
    (workload.monthly_roster_report, workload_sql.MONTHLY_ROSTER_REPORT_SQL),
    (workload.observed_period, workload_sql.OBSERVED_PERIOD_SQL),
    (workload.period_labels, workload_sql.PERIOD_LABELS_SQL),
    (workload.totals_reconciliation, workload_sql.TOTALS_RECONCILIATION_SQL),
    (workload.unlisted_names, workload_sql.UNLISTED_NAMES_SQL),
    (requests.validate_report_requests, workload_sql.VALIDATED_REQUESTS_SQL),
    (requests.roster_items, workload_sql.ROSTER_ITEMS_SQL),
    (stats.count_by_staff_department, stats_sql.STAFF_DEPARTMENT_COUNTS_SQL),
    (stats.count_by_staff, stats_sql.STAFF_COUNTS_SQL),
    (stats.count_by_department, stats_sql.DEPARTMENT_COUNTS_SQL),
    (stats.count_by_doctor, stats_sql.DOCTOR_COUNTS_SQL),
    (stats.count_by_document_type, stats_sql.DOCUMENT_TYPE_COUNTS_SQL),
    (stats.monthly_workload, stats_sql.MONTHLY_WORKLOAD_SQL),
    (stats.distinct_patients_by_department, stats_sql.DISTINCT_PATIENTS_SQL),
    (stats.request_lag, stats_sql.REQUEST_LAG_SQL),
    (stats.daily_received_counts, stats_sql.DAILY_RECEIVED_COUNTS_SQL),
    (stats.top_patients_by_documents, stats_sql.TOP_PATIENTS_SQL),
    (stats.sort_ledger, stats_sql.LEDGER_SORT_RANK_SQL),
    (texts.standardize_text, texts_sql.STANDARDIZED_TEXT_SQL),
    (texts.date_text_forms, texts_sql.DATE_TEXT_FORMS_SQL),
    (texts.date_labels, texts_sql.DATE_LABELS_SQL),
    (texts.canonical_patient_ids, texts_sql.CANONICAL_IDS_SQL),
    (texts.numeric_memo_values, texts_sql.NUMERIC_MEMO_SQL),
    (texts.remark_names, texts_sql.REMARK_NAMES_SQL),
    (texts.staff_name_variants, texts_sql.STAFF_NAME_VARIANTS_SQL),
    (texts.upload_dates_text, texts_sql.UPLOAD_DAY_TEXT_SQL),
    (texts.rows_in_period, texts_sql.ROWS_IN_PERIOD_SQL),
    (uploads.classify_uploads, uploads_sql.UPLOAD_LAYOUTS_SQL),
    (uploads.workbook_ingest, uploads_sql.WORKBOOK_CELLS_SQL),
    (uploads.upload_overlap, uploads_sql.UPLOAD_OVERLAP_SQL),
    (uploads.late_entries, uploads_sql.LATE_ENTRIES_SQL),
    (uploads.upload_quality_summary, uploads_sql.UPLOAD_QUALITY_SQL),
    (uploads.upload_history, uploads_sql.UPLOAD_HISTORY_SQL),
    (history.merge_ledger_stream, history_sql.STREAM_FINAL_LEDGER_SQL),
    (history.ledger_as_of, history_sql.LEDGER_AS_OF_SQL),
    (history.live_workload_counts, history_sql.LIVE_COUNTS_SQL),
    (history.merge_single_upload, history_sql.LATEST_UPLOAD_MERGE_SQL),
    (timeline.report_drift, history_sql.REPORT_DRIFT_SQL),
    (timeline.document_history, timeline_sql.DOCUMENT_HISTORY_SQL),
    (timeline.withdrawal_effects, timeline_sql.WITHDRAWAL_EFFECTS_SQL),
    (merge.parallel_merges, merge_sql.PARALLEL_MERGES_SQL),
    (merge.double_counted_documents, merge_sql.DOUBLE_COUNTED_SQL),
    (workload.merged_report_sheets, workload_sql.REPORT_SHEETS_SQL),
    (lost_documents.recovered_dates, lost_documents_sql.RECOVERED_DATES_SQL),
    (lost_documents.stranded_documents, lost_documents_sql.STRANDED_DOCUMENTS_SQL),
    (lost_documents.uncounted_handovers, lost_documents_sql.UNCOUNTED_HANDOVERS_SQL),
    (lost_documents.staff_turnaround, lost_documents_sql.STAFF_TURNAROUND_SQL),
]

# The odd tables hold nulls, repeated rows and repeated keys.
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("plan,sql", PLANS, ids=[p.__name__ for p, _ in PLANS])
def test_plan_matches_reference_sql(spark, scale, plan, sql):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    report = diff(plan(spark, base), sql, base)
    assert report == "", report
