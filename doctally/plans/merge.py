"""Merging uploads into the ledger, and the audits around a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.functions import blank_to_null, canonical_patient_id, without_space
from doctally.layout import LEDGER_COLUMNS, MERGE_KEY, MERGED_COLUMNS, REPORT_LAYOUT_KEY
from doctally.operators.merge import (
    SURVIVOR_ORDER,
    change_log_of,
    has_request,
    has_staff,
    incomplete_reason,
    is_complete,
    keep_first_per_key,
    key_summary,
    ledger_only,
    merge_candidates,
    merge_rows,
    stage_counts,
)
from doctally.plans import inputs
from doctally.session import stable
from doctally.sources import layout_rows, report_layout_files
from doctally.sources.uploads import normalize_report_cells, upload_layout


def merge_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every list-layout upload folded into the stored ledger, one row per document."""
    return merge_rows(inputs.batch(spark, base, distinct=False), inputs.stored(spark, base))


def normalize_batch_cells(spark: SparkSession, base: str) -> DataFrame:
    """Raw cells of list-layout sheets as typed ledger columns; nothing filtered."""
    b = inputs.batch(spark, base)
    return b.select("source_file", "row_no", *LEDGER_COLUMNS)


def dedup_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The stored ledger cleaned on its own: normalised, complete, one row per document."""
    return ledger_only(inputs.stored(spark, base))


def dedup_report_layout_rows(spark: SparkSession, base: str) -> DataFrame:
    """Report-layout sheets cleaned and deduplicated on the key columns they have."""
    files = report_layout_files(inputs.sheet_files(spark, base))
    rows = normalize_report_cells(layout_rows(inputs.sheet_rows(spark, base), files))
    complete = rows.where(is_complete())
    survivors = keep_first_per_key(complete, REPORT_LAYOUT_KEY, ("source_file", "row_no"))
    return survivors.select(
        "received_date", "received_raw", "patient_id", "patient_name", "document_name", "department",
        "requesting_doctor", "requesting_unit", "request_date", "request_raw", "staff", "source_file", "row_no",
    )


def candidates(spark: SparkSession, base: str, keep_text: bool = False, distinct: bool = True) -> DataFrame:
    """Normalised batch and stored rows before any filter, tagged with their origin."""
    batch = inputs.batch(spark, base, keep_text, distinct)
    return merge_candidates(batch, inputs.stored(spark, base, keep_text))


def incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows the merge drops for a blank staff member or doctor request date, with the reason."""
    c = candidates(spark, base).where(~is_complete())
    return c.select("origin", "source_file", "row_no", "ledger_row", incomplete_reason().alias("reason"))


def bad_date_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose received or request date is present but does not read as a date."""
    c = candidates(spark, base, keep_text=True)
    ids = ["origin", "source_file", "row_no", "ledger_row"]
    received = c.where(F.col("received_date").isNull() & F.col("received_raw").isNotNull()).select(
        *ids, F.lit("received").alias("field"),
        F.col("received_text").alias("original"), F.col("received_raw").alias("normalized"),
    )
    request = c.where(F.col("request_date").isNull() & F.col("request_raw").isNotNull()).select(
        *ids, F.lit("request").alias("field"),
        F.col("request_text").alias("original"), F.col("request_raw").alias("normalized"),
    )
    return received.unionByName(request)


def pending_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents seen in uploads with no complete row anywhere yet."""
    c = candidates(spark, base)
    is_batch = F.col("origin") == F.lit("batch")
    per_key = c.groupBy(*MERGE_KEY).agg(
        F.count_if(is_batch).alias("n_rows"),
        F.max(is_complete()).alias("_any_complete"),
        F.max(is_batch & ~has_staff()).alias("missing_staff"),
        F.max(is_batch & ~has_request()).alias("missing_request"),
    )
    pending = per_key.where((F.col("n_rows") > 0) & ~F.col("_any_complete"))
    return pending.select(*MERGE_KEY, "n_rows", "missing_staff", "missing_request")


def duplicate_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose complete copies name different staff members, with the survivor's."""
    c = candidates(spark, base).where(is_complete())
    survivor = F.struct(*[F.col(x) for x in SURVIVOR_ORDER], F.col("staff"))
    # Pre-aggregate per (key, staff) so a key's group holds one row per staff value.
    per_staff = c.groupBy(*MERGE_KEY, "staff").agg(
        F.count(F.lit(1)).alias("_n"), F.min(survivor).alias("_first"),
    )
    per_key = per_staff.groupBy(*MERGE_KEY).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_staff"),
        F.min("_first").getField("staff").alias("survivor_staff"),
        F.array_sort(F.collect_list("staff")).alias("staff_values"),
    )
    return per_key.where(F.col("n_staff") >= 2)


def merge_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows read, kept after each filter and after dedup, and saved, for one merge run."""
    return stage_counts(candidates(spark, base))


def merge_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Per document key, whether the merge added, replaced, kept or purged it."""
    return change_log_of(key_summary(candidates(spark, base, distinct=False)))


def parallel_merges(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after two merges at the same time, one of the odd and one of the even upload ids.

    Where both hold a document, the row of the second merge stands, whichever
    finishes first (see :func:`doctally.plans.jobs.run_turn`).
    """
    files = inputs.sheet_files(spark, base).where(upload_layout() == F.lit("list"))
    turns = files.groupBy("source_file").agg(F.min(F.pmod("upload_id", F.lit(2))).alias("turn"))
    rows = merge_candidates(inputs.batch(spark, base, distinct=False).join(turns, "source_file"), inputs.stored(spark, base))
    survivors = keep_first_per_key(rows.where(is_complete()), MERGE_KEY, ("priority", "turn", *SURVIVOR_ORDER[1:]))
    return survivors.select(*[c for c in MERGED_COLUMNS if c != "origin"])


_COMPARED = ("document_name", "department", "doctor")


def double_counted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Merged documents that repeat another one, spelled differently or with fields left blank.

    A blank field fits any value.  Instead of comparing all documents of a
    patient and day, every row states the forms it would have with some of its
    filled fields blank; a row that equals such a form repeats that row.
    """
    key = ("patient_id", *_COMPARED)
    merged = merge_ledger(spark, base).where("received_date is not null").select("received_date", *key, "staff")
    patient = canonical_patient_id(F.regexp_replace(without_space(F.col("patient_id")), r"\.0\z", ""))
    forms = {f"_{c}": blank_to_null(without_space(F.col(c))) for c in _COMPARED}
    rows = stable(merged.withColumns({"_patient": patient, **forms}).where("_patient is not null"))

    same = ["received_date", "_patient", *forms]
    in_order = Window.partitionBy(*same).orderBy(*[F.asc_nulls_first(c) for c in key])
    rows = rows.withColumn("_later", F.row_number().over(in_order) > 1)
    days = rows.where(" or ".join(f"{c} is null" for c in forms)).select("received_date", "_patient").distinct()
    blanked = F.array(*[
        F.struct(*[(F.lit(None).cast("string") if mask >> i & 1 else F.col(c)).alias(c) for i, c in enumerate(forms)], F.lit(mask).alias("mask"))
        for mask in range(1, 1 << len(forms))
    ])
    # Blanking a field that is blank already makes no other form.
    filled = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(forms)), F.lit(0))
    fuller = rows.join(days, ["received_date", "_patient"], "left_semi").select("received_date", "_patient", filled.alias("_filled"), F.inline(blanked))
    fuller = fuller.where("mask & _filled = mask").select(*[F.col(c).alias(f"{c}_of") for c in same]).distinct()
    fuller = fuller.withColumn("_blank", F.lit(True))
    found = rows.join(fuller, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in same], "left").where("_later or _blank")
    kind = F.when(F.col("_blank"), F.lit("blank")).otherwise(F.lit("spelling"))
    return found.select("received_date", *key, "staff", kind.alias("kind"))
