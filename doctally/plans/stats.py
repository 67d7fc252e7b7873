"""Counts and statistics over the stored and the merged ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.functions import blank_to_null, is_integer_id
from doctally.layout import MERGE_KEY
from doctally.operators.ranking import global_rank, rank_by_count
from doctally.plans import inputs
from doctally.plans.merge import merge_ledger
from doctally.session import stable

# Patients shown by the top-patients report (ties at the boundary are all kept).
TOP_PATIENTS = 20
# Relative standard deviation of the distinct-patient sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01
# Accuracy of the lag quantile sketch; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _stored_names(spark: SparkSession, base: str) -> DataFrame:
    ledger = inputs.ledger_rows(spark, base)
    return ledger.select(
        blank_to_null(F.col("staff")).alias("staff"),
        blank_to_null(F.col("department")).alias("department"),
    )


def count_by_staff_department(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents per (staff, department), both present."""
    names = _stored_names(spark, base).where(F.col("staff").isNotNull() & F.col("department").isNotNull())
    return names.groupBy("staff", "department").agg(F.count(F.lit(1)).alias("doc_count"))


def count_by_staff(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents per staff member, numbered by name in code-point order."""
    counts = (
        _stored_names(spark, base).where(F.col("staff").isNotNull())
        .groupBy("staff").agg(F.count(F.lit(1)).alias("doc_count"))
    )
    ranked = global_rank(counts, [F.col("staff")], "pos", ties=False)
    return ranked.select(F.col("pos").cast("int"), "staff", "doc_count")


def count_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents per department, ranked by count; equal counts share a rank."""
    counts = stable(
        _stored_names(spark, base).where(F.col("department").isNotNull())
        .groupBy("department").agg(F.count(F.lit(1)).alias("doc_count"))
    )
    return rank_by_count(counts, "doc_count").select("department", "doc_count", "rank")


def count_by_doctor(spark: SparkSession, base: str) -> DataFrame:
    """Merged documents per (doctor, department), both present."""
    m = merge_ledger(spark, base).where(F.col("doctor").isNotNull() & F.col("department").isNotNull())
    return m.groupBy("doctor", "department").agg(F.count(F.lit(1)).alias("doc_count"))


def count_by_document_type(spark: SparkSession, base: str) -> DataFrame:
    """Merged documents per (document type, received year); null is its own group."""
    m = merge_ledger(spark, base)
    return m.groupBy("document_name", F.year("received_date").alias("received_year")).agg(
        F.count(F.lit(1)).alias("doc_count")
    )


def monthly_workload(spark: SparkSession, base: str) -> DataFrame:
    """Merged documents per (received month, staff, department) over the whole history."""
    m = merge_ledger(spark, base)
    return m.groupBy(F.date_format("received_date", "yyyy-MM").alias("received_month"), "staff", "department").agg(
        F.count(F.lit(1)).alias("doc_count")
    )


def distinct_patients_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Distinct patients and documents per department of the merged ledger."""
    m = merge_ledger(spark, base).where(F.col("department").isNotNull())
    # Two-level aggregation: (department, patient) first, so a busy department
    # is combined map-side rather than in one task.
    per_patient = m.groupBy("department", "patient_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_patient.groupBy("department").agg(
        F.count("patient_id").alias("patients"),
        F.sum("_n").cast("bigint").alias("doc_count"),
    )


def approx_distinct_patients_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct patients per department with a mergeable sketch; exact document counts."""
    m = merge_ledger(spark, base).where(F.col("department").isNotNull())
    return m.groupBy("department").agg(
        F.approx_count_distinct("patient_id", DISTINCT_SKETCH_RSD).cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("doc_count"),
    )


def _lags(spark: SparkSession, base: str) -> DataFrame:
    m = merge_ledger(spark, base).where(
        F.col("department").isNotNull() & F.col("received_date").isNotNull() & F.col("request_date").isNotNull()
    )
    return m.select("department", F.datediff("request_date", "received_date").alias("lag"))


def request_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from receipt to doctor request per department: count, range, mean, negatives."""
    return _lags(spark, base).groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"),
    )


def approx_request_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based median and 90th percentile of the request lag per department."""
    q = F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    out = _lags(spark, base).groupBy("department").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "department", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def daily_received_counts(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled calendar of merged documents per day and department over the ledger's span.

    The departments are every department of the merged ledger, dated or not;
    the days run from its earliest to its latest received date.
    """
    m = merge_ledger(spark, base)
    # One pass over the ledger, materialised: the span, the departments and the
    # counts all derive from this small table.
    by_day = stable(m.groupBy("received_date", "department").agg(F.count(F.lit(1)).alias("n")))
    counts = by_day.where(F.col("received_date").isNotNull() & F.col("department").isNotNull())
    # The span is a scalar subquery, so every department row expands into the
    # span's days on the executors without a join.
    span = by_day.select(
        F.struct(F.min("received_date").alias("lo"), F.max("received_date").alias("hi"))
    ).scalar()
    departments = by_day.where(F.col("department").isNotNull()).select("department").distinct()
    calendar = departments.select(
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"))).alias("received_day"), "department"
    )
    filled = calendar.join(
        counts.withColumnRenamed("received_date", "received_day"), ["received_day", "department"], "left"
    )
    return filled.select(
        "received_day", "department", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("doc_count")
    )


def top_patients_by_documents(spark: SparkSession, base: str) -> DataFrame:
    """Patients with the most merged documents: rank at most 20, ties included."""
    m = merge_ledger(spark, base).where(F.col("patient_id").isNotNull())
    counts = stable(m.groupBy("patient_id").agg(F.count(F.lit(1)).alias("doc_count")))
    # The count in the last shown place; only patients that reach it are ranked.
    shown = counts.orderBy(F.desc("doc_count")).limit(TOP_PATIENTS).agg(F.min("doc_count")).scalar()
    ranked = rank_by_count(counts.where(F.col("doc_count") >= shown), "doc_count")
    return ranked.where(F.col("rank") <= TOP_PATIENTS).select("patient_id", "doc_count", "rank")


def ledger_sort_keys(df: DataFrame) -> list:
    """Sort key of the ledger: date, raw date, department, then numeric IDs before text IDs.

    A null patient ID sorts as the number 0.  Canonical integer IDs of any length
    compare by value: by their number of digits, below zero for negative ones,
    then digit by digit, with the digits of negative ones turned round.  Text
    IDs compare by code point.
    """
    number = F.coalesce("patient_id", F.lit("0"))
    is_int = is_integer_id(number)
    negative = number.startswith("-")
    digits = F.regexp_replace(number, "^-", "")
    size = F.when(is_int, F.when(negative, -F.length(digits)).otherwise(F.length(digits)))
    digits = F.when(is_int, F.when(negative, F.translate(digits, "0123456789", "9876543210")).otherwise(digits))
    return [
        F.col("received_date"),
        F.col("received_raw"),
        F.col("department"),
        F.when(is_int, F.lit(0)).otherwise(F.lit(1)),
        size,
        digits,
        F.when(~is_int, F.col("patient_id")),
    ]


def sort_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Each merged row's rank in the ledger order; rows equal on the whole sort key share it."""
    m = merge_ledger(spark, base)
    keys = m.select(*MERGE_KEY)
    ranked = global_rank(keys, ledger_sort_keys(keys), "sort_rank")
    return ranked.select(*MERGE_KEY, F.col("sort_rank").cast("bigint"))
