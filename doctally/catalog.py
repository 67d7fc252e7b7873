"""Every query by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doctally.plans import history, lost_documents, merge, requests, stats, texts, timeline, uploads, workload

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # Merge and its audits.
    "merge_ledger": merge.merge_ledger,
    "merge_single_upload": history.merge_single_upload,
    "merge_stage_counts": merge.merge_stage_counts,
    "merge_change_log": merge.merge_change_log,
    "normalize_batch_cells": merge.normalize_batch_cells,
    "dedup_ledger": merge.dedup_ledger,
    "dedup_report_layout_rows": merge.dedup_report_layout_rows,
    "incomplete_rows": merge.incomplete_rows,
    "bad_date_rows": merge.bad_date_rows,
    "pending_documents": merge.pending_documents,
    "duplicate_key_conflicts": merge.duplicate_key_conflicts,
    "sort_ledger": stats.sort_ledger,
    "parallel_merges": merge.parallel_merges,
    "double_counted_documents": merge.double_counted_documents,
    # Lost and finished documents.
    "recovered_dates": lost_documents.recovered_dates,
    "stranded_documents": lost_documents.stranded_documents,
    "uncounted_handovers": lost_documents.uncounted_handovers,
    "staff_turnaround": lost_documents.staff_turnaround,
    # Uploads.
    "classify_uploads": uploads.classify_uploads,
    "workbook_ingest": uploads.workbook_ingest,
    "upload_overlap": uploads.upload_overlap,
    "late_entries": uploads.late_entries,
    "upload_quality_summary": uploads.upload_quality_summary,
    "custom_cell_transform": uploads.custom_cell_transform,
    "upload_dates_text": texts.upload_dates_text,
    "upload_history": uploads.upload_history,
    "missing_lists": uploads.missing_lists,
    "stream_quarantine": uploads.stream_quarantine,
    "workbook_decode": uploads.workbook_decode,
    # Texts.
    "standardize_text": texts.standardize_text,
    "date_text_forms": texts.date_text_forms,
    "date_labels": texts.date_labels,
    "canonical_patient_ids": texts.canonical_patient_ids,
    "numeric_memo_values": texts.numeric_memo_values,
    "remark_names": texts.remark_names,
    "staff_name_variants": texts.staff_name_variants,
    "rows_in_period": texts.rows_in_period,
    # Counts.
    "count_by_staff_department": stats.count_by_staff_department,
    "count_by_staff": stats.count_by_staff,
    "count_by_department": stats.count_by_department,
    "count_by_doctor": stats.count_by_doctor,
    "count_by_document_type": stats.count_by_document_type,
    "monthly_workload": stats.monthly_workload,
    "distinct_patients_by_department": stats.distinct_patients_by_department,
    "approx_distinct_patients_by_department": stats.approx_distinct_patients_by_department,
    "request_lag": stats.request_lag,
    "approx_request_lag_quantiles": stats.approx_request_lag_quantiles,
    "daily_received_counts": stats.daily_received_counts,
    "top_patients_by_documents": stats.top_patients_by_documents,
    # Reports.
    "validate_report_requests": requests.validate_report_requests,
    "roster_items": requests.roster_items,
    "workload_report": workload.workload_report,
    "merge_then_report": workload.merge_then_report,
    "monthly_roster_report": workload.monthly_roster_report,
    "observed_period": workload.observed_period,
    "period_labels": workload.period_labels,
    "totals_reconciliation": workload.totals_reconciliation,
    "unlisted_names": workload.unlisted_names,
    "staff_backlog": workload.staff_backlog,
    "report_sheets": workload.merged_report_sheets,
    # Upload history.
    "merge_ledger_stream": history.merge_ledger_stream,
    "ledger_as_of": history.ledger_as_of,
    "live_workload_counts": history.live_workload_counts,
    "report_drift": timeline.report_drift,
    "document_history": timeline.document_history,
    "withdrawal_effects": timeline.withdrawal_effects,
    "successive_merges": timeline.successive_merges,
}


def describe(name: str) -> str:
    """First line of the query's docstring."""
    doc = QUERIES[name].__doc__ or ""
    return doc.strip().splitlines()[0] if doc.strip() else ""
