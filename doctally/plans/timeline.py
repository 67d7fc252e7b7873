"""What every document looked like after each upload, and what follows from it.

Each upload that holds a complete row for a document replaces the row before.
All rows of a document are put in upload order once; its history, reports as
they stood at any moment, the effect of every merge and that of taking an
upload back are then read off neighbouring rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from doctally.functions import utc_day
from doctally.layout import MERGE_KEY
from doctally.operators.merge import is_complete
from doctally.operators.report import report_matrix
from doctally.plans import inputs
from doctally.plans.history import stored_complete, stream_candidates, usable_uploads
from doctally.plans.requests import accepted_requests, attach_periods
from doctally.session import stable

def _in_upload_order() -> WindowSpec:
    order = ("_up_at", "_up_id", "row_no", "ledger_row")
    return Window.partitionBy(*MERGE_KEY).orderBy(F.desc("priority"), *map(F.asc_nulls_first, order))


def _changes(value: Column) -> Column:
    """The row is the document's first, or ``value`` differs from the row before."""
    return (F.row_number().over(_in_upload_order()) == 1) | ~F.lag(value).over(_in_upload_order()).eqNullSafe(value)


def survivors(spark: SparkSession, base: str) -> DataFrame:
    """One row per document and upload holding a complete row for it, after one for the stored row, if any.

    ``_up_at`` and ``_up_id`` are the upload's time and id, null for stored rows.
    The rows are shuffled once, by document; later windows over ``MERGE_KEY``
    keep that order.
    """
    uploads = usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    uploads = uploads.select("source_file", F.col("uploaded_at").alias("_up_at"), F.col("upload_id").alias("_up_id"))
    rows = stream_candidates(spark, base, uploads).unionByName(stored_complete(spark, base))
    return rows.withColumn("_first", _changes(F.struct("priority", "_up_id"))).where("_first").drop("_first")


def _entries(spark: SparkSession, base: str) -> DataFrame:
    """Runs of survivors with one staff member and doctor request, each with the time it held."""
    value = F.struct("staff", "request_date", "request_raw")
    begun = survivors(spark, base).withColumn("_begins", _changes(value)).where("_begins")
    return begun.withColumns({
        "entry_no": F.row_number().over(_in_upload_order()),
        "valid_from": F.col("_up_at"),
        "valid_to": F.lead("_up_at").over(_in_upload_order()),
    })


def document_history(spark: SparkSession, base: str) -> DataFrame:
    """Which staff member and doctor request each document had, from which upload until which later one."""
    return _entries(spark, base).select(
        *MERGE_KEY, "entry_no", "staff", "request_date", "request_raw", F.col("_up_id").alias("upload_id"), "valid_from", "valid_to"
    )


def report_drift(spark: SparkSession, base: str) -> DataFrame:
    """Report cells that changed between each request's moment and the latest ledger.

    The history's entries are counted per day, staff member, department and
    the span of requests that saw them.  Requests are matched with these
    counts, so no row of the ledger is copied for a request.
    """
    requests = accepted_requests(inputs.report_requests(spark, base))
    moments = requests.agg(F.array_sort(F.collect_set("requested_at"))).scalar()

    def until(moment: Column) -> Column:
        return F.size(F.filter("moments", lambda m: m <= moment))

    # The moments after "seen" up to "last" saw an entry; one more stands for the present.
    spans = _entries(spark, base).withColumn("moments", moments).select(
        "received_date", "staff", "department",
        F.when(F.col("valid_from").isNull(), 0).otherwise(until(F.col("valid_from"))).alias("seen"),
        F.when(F.col("valid_to").isNull(), F.size("moments") + 1).otherwise(until(F.col("valid_to"))).alias("last"),
    ).where("seen < last")
    counts = stable(spans.groupBy("received_date", "staff", "department", "seen", "last").agg(F.count(F.lit(1)).alias("n")))

    place = requests.select("request_id", F.array_position(moments, F.col("requested_at")).alias("place"), F.size(moments).alias("of"))
    held = attach_periods(counts, requests).join(place, "request_id")
    pairs = stable(held.groupBy("request_id", "staff", "department").agg(
        F.sum(F.when((F.col("place") > F.col("seen")) & (F.col("place") <= F.col("last")), F.col("n")).otherwise(0)).alias("then"),
        F.sum(F.when(F.col("last") > F.col("of"), F.col("n")).otherwise(0)).alias("now"),
    ))
    rosters = requests.select("request_id", "staff_items", "dept_items")
    cell = ["request_id", "row_pos", "col_pos"]
    then, now = (
        report_matrix(pairs.withColumnRenamed(c, "n"), rosters, ["request_id"]).withColumnRenamed("doc_count", f"count_{c}")
        for c in ("then", "now")
    )
    both = then.join(now.select(*cell, "count_now"), cell).where("count_then <> count_now")
    return both.select(*cell, "staff", "department", "count_then", "count_now")


def withdrawal_effects(spark: SparkSession, base: str) -> DataFrame:
    """For every upload, how many documents the ledger holds from it, and would lose or change without it."""
    payload = F.struct("staff", "remarks", "request_date", "request_raw", "memo")
    rows = survivors(spark, base).withColumns({
        "_latest": F.lead("priority").over(_in_upload_order()).isNull(),
        "_only": F.row_number().over(_in_upload_order()) == 1,
        "_new": _changes(payload),
    })
    held = rows.where("_latest and _up_id is not null").groupBy(F.col("_up_id").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("held"), F.count_if("_only").alias("lost"), F.count_if(F.col("_new") & ~F.col("_only")).alias("changed")
    )
    uploads = usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    return uploads.select("upload_id").join(held, "upload_id", "left").na.fill(0)


def monthly_batches(spark: SparkSession, base: str) -> DataFrame:
    """``version, upload_month, source_file``: the files that each month's merge takes in, months without any skipped."""
    uploads = usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    month = F.date_format(utc_day(F.col("uploaded_at")), "yyyy-MM")
    files = uploads.select(month.alias("upload_month"), "source_file").distinct()
    # One row per month, so ranking them needs no second task.
    months = files.select("upload_month").distinct().withColumn("version", F.row_number().over(Window.orderBy("upload_month")))
    return files.join(months, "upload_month").select("version", "upload_month", "source_file")


def successive_merges(spark: SparkSession, base: str) -> DataFrame:
    """What every version of the ledger changed, when each month's uploads are merged into the version before.

    A document enters the ledger with its first complete row and stays.  So its
    part in all merges follows from the months that hold one and from its
    stored rows, and no merge has to wait for another.
    """
    files = monthly_batches(spark, base)
    sheets = inputs.raw_batch(spark, base).select("source_file").groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    merges = files.join(sheets, "source_file").groupBy("version", "upload_month").agg(F.sum("n").alias("batch_rows"))

    batch = inputs.batch(spark, base, distinct=False).where(is_complete()).join(files, "source_file")
    stored = inputs.stored(spark, base).withColumn("version", F.when(is_complete(), 0).otherwise(-1))
    held = batch.select(*MERGE_KEY, "version").unionByName(stored.select(*MERGE_KEY, "version")).distinct()
    # At most one value for each month.
    documents = held.groupBy(*MERGE_KEY).agg(F.array_sort(F.collect_list("version")).alias("held"))
    merged = F.filter("held", lambda v: v > 0)
    documents = documents.select(
        merged.alias("merged"), F.array_contains("held", 0).alias("complete"), (F.element_at("held", 1) <= 0).alias("stored")
    )
    counts = documents.groupBy("merged", "complete", "stored").agg(F.count(F.lit(1)).alias("n"))
    first = F.col("version") == F.get("merged", F.lit(0))
    new = first & ~F.col("complete")
    counts = stable(counts.select("*", F.explode_outer("merged").alias("version")).select(
        F.coalesce("version", F.lit(1)).alias("version"), F.col("version").isNotNull().alias("merges"),
        "n", F.coalesce(new, F.lit(False)).alias("new"), "stored", "complete", F.coalesce(first, F.lit(True)).alias("first"),
    ))
    # Only the first merge meets incomplete stored rows.
    known = F.col("stored") & (F.col("version") == 1)
    per = counts.groupBy("version").agg(
        F.sum(F.when(F.col("merges") & F.col("new") & ~known, F.col("n")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("merges") & (~F.col("new") | known), F.col("n")).otherwise(0)).alias("replaced"),
        F.sum(F.when(F.col("merges") & F.col("new"), F.col("n")).otherwise(0)).alias("entered"),
    )
    start = counts.where(F.col("first") & F.col("complete")).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    stored_rows = inputs.ledger_rows(spark, base).agg(F.count(F.lit(1))).scalar()
    so_far = Window.orderBy("version")
    rows = merges.join(per, "version", "left").na.fill(0).withColumn("rows_after", start + F.sum("entered").over(so_far))
    before = F.coalesce(F.lag("rows_after").over(so_far), stored_rows)
    return rows.select(
        "version", "upload_month", "batch_rows", before.alias("rows_before"), "added", "replaced",
        (F.col("rows_after") - F.col("added") - F.col("replaced")).alias("kept"), "rows_after",
    )
