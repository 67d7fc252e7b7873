"""Workload reports and the figures around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.functions import date_labels, utc_day
from doctally.layout import MERGE_KEY, NO_DATA_RANGE, NO_DATE_LABEL, TITLE_PREFIX, TOTAL_LABEL
from doctally.operators.merge import SURVIVOR_ORDER, has_staff, is_complete, keep_first_per_key, merge_candidates
from doctally.operators.report import REPORT_COLUMNS, report_matrix, report_sheets, roster_positions
from doctally.plans import inputs
from doctally.plans.merge import merge_ledger
from doctally.plans.requests import (
    accepted_requests,
    checked_requests,
    daily_pairs,
    request_daily,
    request_pairs,
    request_pairs_of,
    stored_report_rows,
)
from doctally.session import stable

# Months covered by the monthly roster report, first and last inclusive.
MONTHLY_FIRST = "2023-01-01"
MONTHLY_LAST = "2025-12-01"
# The request whose rosters the default reports use.
DEFAULT_REQUEST = 101


def report_for_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Workload matrices of the accepted requests over ``rows`` (received_date, staff, department)."""
    accepted = accepted_requests(requests)
    pairs = request_pairs_of(rows, accepted)
    matrix = report_matrix(pairs, accepted.select("request_id", "staff_items", "dept_items"), ["request_id"])
    return matrix.select("request_id", *REPORT_COLUMNS)


def workload_report(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted request: listed staff by listed department in its period, with totals."""
    rows = stored_report_rows(inputs.ledger_rows(spark, base))
    return report_for_rows(rows, inputs.report_requests(spark, base))


def merged_report_rows(merged: DataFrame) -> DataFrame:
    """Merged ledger rows as the report reads them; dates are already typed."""
    return merged.select("received_date", "staff", "department")


def merge_then_report(spark: SparkSession, base: str) -> DataFrame:
    """All uploads merged into the ledger, then the default request's report over it."""
    rows = merged_report_rows(merge_ledger(spark, base))
    requests = inputs.report_requests(spark, base).where(F.col("request_id") == F.lit(DEFAULT_REQUEST))
    return report_for_rows(rows, requests)


def sheets_for_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The reports of the accepted requests over ``rows`` as sheets: ``request_id, sheet_row, cells``.

    The rows are read once, for the daily counts that both the cells and the titles come from.
    """
    accepted = accepted_requests(requests)
    per_day = request_daily(stable(daily_pairs(rows)), accepted)
    report = report_matrix(stable(request_pairs(per_day)), accepted.select("request_id", "staff_items", "dept_items"), ["request_id"])
    return report_sheets(report, accepted, period_labels_of(_stats_of_days(per_day, accepted)), ["request_id"])


def merged_report_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Each request's report over the merged ledger as the sheet people read, with title, headings and totals."""
    return sheets_for_rows(merged_report_rows(merge_ledger(spark, base)), inputs.report_requests(spark, base))


def monthly_roster_report(spark: SparkSession, base: str) -> DataFrame:
    """The default request's rosters reported for every month of the span, over the merged ledger."""
    merged = merge_ledger(spark, base)
    month = F.date_format("received_date", "yyyy-MM")
    pairs = stable(
        merged.where(F.col("received_date").isNotNull())
        .groupBy(month.alias("month"), "staff", "department")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roster = checked_requests(inputs.report_requests(spark, base)).where(
        F.col("request_id") == F.lit(DEFAULT_REQUEST)
    )
    months = F.sequence(F.to_date(F.lit(MONTHLY_FIRST)), F.to_date(F.lit(MONTHLY_LAST)), F.expr("interval 1 month"))
    rosters = roster.select(
        F.transform(months, lambda m: F.date_format(m, "yyyy-MM")).alias("_months"), "staff_items", "dept_items"
    ).select(F.explode("_months").alias("month"), "staff_items", "dept_items")
    matrix = report_matrix(pairs, rosters, ["month"])
    return matrix.select("month", *REPORT_COLUMNS)


def _period_stats(spark: SparkSession, base: str) -> DataFrame:
    rows = stored_report_rows(inputs.ledger_rows(spark, base))
    return period_stats_of(rows, inputs.report_requests(spark, base))


def period_stats_of(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Per accepted request: rows in its period and the first and last readable date among them."""
    accepted = accepted_requests(requests)
    return _stats_of_days(request_daily(stable(daily_pairs(rows)), accepted), accepted)


def _stats_of_days(per_day: DataFrame, accepted: DataFrame) -> DataFrame:
    stats = per_day.groupBy("request_id").agg(
        F.sum("n").alias("period_rows"),
        F.min("received_date").alias("first_day"),
        F.max("received_date").alias("last_day"),
    )
    return accepted.select("request_id").join(stats, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("period_rows"), F.lit(0)).cast("bigint").alias("period_rows"),
        "first_day",
        "last_day",
    )


def observed_period(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted request, the rows in its period and the first and last received date found."""
    return _period_stats(spark, base)


def period_labels_of(stats: DataFrame) -> DataFrame:
    """Title, range label and file stem of each observed period."""
    first_file, first_display = date_labels(F.date_format("first_day", "yyyy/MM/dd"))
    last_file, last_display = date_labels(F.date_format("last_day", "yyyy/MM/dd"))
    dated = F.col("first_day").isNotNull() & F.col("last_day").isNotNull()
    range_label = F.when(dated, F.concat(first_file, F.lit("-"), last_file)).otherwise(F.lit(NO_DATA_RANGE))
    title = F.concat(
        F.lit(TITLE_PREFIX + " "),
        F.when(dated, first_display).otherwise(F.lit(NO_DATE_LABEL)),
        F.lit("-"),
        F.when(dated, last_display).otherwise(F.lit(NO_DATE_LABEL)),
    )
    return stats.select(
        "request_id",
        range_label.alias("range_label"),
        title.alias("title"),
        F.concat(F.lit(TITLE_PREFIX), range_label).alias("file_stem"),
    )


def period_labels(spark: SparkSession, base: str) -> DataFrame:
    """Report title, range label and file name stem of each accepted request."""
    return period_labels_of(_period_stats(spark, base))


def totals_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted request, the three ways of totalling side by side, with the period size."""
    accepted = accepted_requests(inputs.report_requests(spark, base))
    rows = stored_report_rows(inputs.ledger_rows(spark, base))
    pairs = request_pairs_of(rows, accepted)
    staff, depts = roster_positions(accepted, ["request_id"])
    listed = depts.where(F.col("department") != F.lit(TOTAL_LABEL)).select("request_id", "department").distinct()
    listed_staff = staff.select("request_id", "staff").distinct()
    cells = pairs.join(listed_staff, ["request_id", "staff"]).join(listed, ["request_id", "department"])
    cells_sum = cells.groupBy("request_id").agg(F.sum("n").alias("cells_sum"))
    column_totals = pairs.join(listed, ["request_id", "department"]).groupBy("request_id").agg(
        F.sum("n").alias("column_totals_sum")
    )
    sums = pairs.groupBy("request_id").agg(
        F.sum(F.when(F.col("staff").isNotNull(), F.col("n"))).alias("grand_total"),
        F.sum("n").alias("period_rows"),
    )
    out = accepted.select("request_id")
    for part in (cells_sum, column_totals, sums):
        out = out.join(part, "request_id", "left")
    names = ["cells_sum", "column_totals_sum", "grand_total", "period_rows"]
    return out.select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def unlisted_names(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted request, staff and department values in the period that the report does not show."""
    accepted = accepted_requests(inputs.report_requests(spark, base))
    rows = stored_report_rows(inputs.ledger_rows(spark, base))
    pairs = request_pairs_of(rows, accepted)
    staff, depts = roster_positions(accepted, ["request_id"])
    listed_depts = depts.where(F.col("department") != F.lit(TOTAL_LABEL))
    by_staff = pairs.groupBy("request_id", "staff").agg(F.sum("n").alias("doc_count"))
    by_dept = pairs.groupBy("request_id", "department").agg(F.sum("n").alias("doc_count"))
    unlisted_staff = by_staff.join(staff.select("request_id", "staff"), ["request_id", "staff"], "left_anti")
    unlisted_depts = by_dept.join(
        listed_depts.select("request_id", "department"), ["request_id", "department"], "left_anti"
    )
    return unlisted_staff.select(
        "request_id", F.lit("staff").alias("kind"), F.col("staff").alias("value"),
        F.col("doc_count").cast("bigint"),
    ).unionByName(unlisted_depts.select(
        "request_id", F.lit("department").alias("kind"), F.col("department").alias("value"),
        F.col("doc_count").cast("bigint"),
    ))


def staff_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per staff member and day, the documents received but not yet requested from the doctor.

    Each document adds one on its first day of waiting and takes one away on the
    day of its request.  The waiting numbers are running sums of these changes,
    so no row is made for each document and day.
    """
    candidates = merge_candidates(inputs.batch(spark, base, distinct=False), inputs.stored(spark, base)).where(has_staff())
    # A complete row beats every incomplete one; among equals the merge's order holds.
    ranked = candidates.withColumn("incomplete", (~is_complete()).cast("int"))
    documents = keep_first_per_key(ranked, MERGE_KEY, ("incomplete", *SURVIVOR_ORDER))
    last = inputs.sheet_files(spark, base).agg(F.max(utc_day(F.col("uploaded_at"))).alias("last")).scalar()
    until = F.least(F.coalesce("request_date", F.date_add(last, 1)), F.date_add(last, 1))
    waiting = documents.where(F.col("received_date").isNotNull() & F.col("request_raw").isNull())
    waiting = waiting.select("staff", F.col("received_date").alias("start"), until.alias("until")).where("start < until")
    changes = waiting.select("staff", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")),
    )).alias("c")).groupBy("staff", F.col("c.day").alias("day")).agg(F.sum("c.n").alias("n"))
    in_order = Window.partitionBy("staff").orderBy("day")
    spans = changes.select("staff", "day", F.sum("n").over(in_order).alias("waiting"), F.lead("day").over(in_order).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return spans.where("waiting > 0").select("staff", days.alias("day"), F.col("waiting").cast("bigint"))
