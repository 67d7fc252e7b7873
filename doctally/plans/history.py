"""The ledger as uploads arrive one after another: single uploads, stream state, past states.

Folding uploads in upload order has a closed form.  After any sequence of
folds, a document key's survivor is the lowest-``row_no`` complete row of the
latest upload holding a complete row for the key, else the lowest
``ledger_row`` complete stored row.  The plans below compute that state in
one keyed deduplication instead of one pass per upload, for every moment at
once when needed; :mod:`doctally.streaming.ledger_stream` runs the same fold
incrementally as a Structured Streaming query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.layout import MERGE_KEY, MERGED_COLUMNS
from doctally.operators.merge import is_complete, merge_rows, tag_batch, tag_ledger
from doctally.plans import inputs
from doctally.sources import layout_rows
from doctally.sources.uploads import normalize_batch_cells, upload_layout

# Moment of the default past ledger (UTC).
AS_OF_MOMENT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def stream_order() -> list:
    """Survivor order of stream candidates: batch rows of the latest upload first."""
    return [
        F.col("priority").asc(),
        F.col("_up_at").desc_nulls_last(),
        F.col("_up_id").desc_nulls_last(),
        F.col("row_no").asc_nulls_first(),
        F.col("ledger_row").asc_nulls_first(),
    ]


class UploadRejected(ValueError):
    """Raised when an upload cannot be folded into the ledger."""


def usable_uploads(sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Uploads that a fold takes in: readable, list layout, with at least one row."""
    with_rows = sheet_rows.select("source_file").distinct()
    listed = sheet_files.where(upload_layout() == F.lit("list"))
    return listed.join(with_rows, "source_file", "left_semi").select("upload_id", "source_file", "uploaded_at")


def stream_candidates(spark: SparkSession, base: str, uploads: DataFrame) -> DataFrame:
    """Complete normalised rows of the given uploads' files, tagged with their upload order.

    ``uploads`` holds ``source_file``, ``_up_at`` and ``_up_id``: the upload
    that ranks the file's rows (its latest one in the window considered), and
    may carry further grouping columns such as a request id.
    """
    rows = normalize_batch_cells(
        layout_rows(inputs.sheet_rows(spark, base), uploads.select("source_file").distinct(), distinct=False)
    ).where(is_complete())
    return tag_batch(rows.join(uploads, "source_file"))


def latest_per_file(uploads: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Each file's latest upload (by time, then id) within each group."""
    order = F.struct(F.col("uploaded_at"), F.col("upload_id"))
    latest = uploads.groupBy(*groups, "source_file").agg(F.max(order).alias("_u"))
    return latest.select(*groups, "source_file", F.col("_u.uploaded_at").alias("_up_at"), F.col("_u.upload_id").alias("_up_id"))


def stored_complete(spark: SparkSession, base: str) -> DataFrame:
    """Complete normalised stored rows, tagged as ledger candidates."""
    stored = inputs.stored(spark, base).where(is_complete())
    return tag_ledger(stored).withColumns({
        "_up_at": F.lit(None).cast("timestamp"), "_up_id": F.lit(None).cast("bigint"),
    })


def fold_state(candidates: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """The folded ledger: one survivor per (groups, key) in stream survivor order."""
    w = Window.partitionBy(*groups, *MERGE_KEY).orderBy(*stream_order())
    ranked = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return ranked.select(*groups, *MERGED_COLUMNS)


def ledger_after_uploads(spark: SparkSession, base: str, before: dt.datetime | None = None) -> DataFrame:
    """The ledger after folding, in order, every usable upload (uploaded before ``before`` if given)."""
    uploads = usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    if before is not None:
        uploads = uploads.where(F.col("uploaded_at") < F.lit(before))
    batch = stream_candidates(spark, base, latest_per_file(uploads))
    return fold_state(batch.unionByName(stored_complete(spark, base)))


def merge_ledger_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final ledger of folding every upload in upload order into the stored ledger."""
    return ledger_after_uploads(spark, base)


def ledger_as_of(spark: SparkSession, base: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """The ledger as it stood at ``moment``: stored rows plus the uploads before it, folded in order."""
    return ledger_after_uploads(spark, base, moment)


def live_workload_counts(spark: SparkSession, base: str) -> DataFrame:
    """Document counts per (received month, staff, department) over the stream's final ledger."""
    final = merge_ledger_stream(spark, base)
    return final.groupBy(
        F.date_format("received_date", "yyyy-MM").alias("received_month"), "staff", "department"
    ).agg(F.count(F.lit(1)).alias("doc_count"))


def _check_upload(spark: SparkSession, base: str, upload_id: int) -> str:
    files = inputs.sheet_files(spark, base).where(F.col("upload_id") == F.lit(upload_id))
    found = files.select("source_file", upload_layout().alias("layout")).take(1)
    if not found:
        raise UploadRejected(f"upload {upload_id} does not exist")
    source_file, layout = found[0]
    if layout == "unreadable":
        raise UploadRejected(f"upload {upload_id} ({source_file}) is unreadable")
    if layout != "list":
        raise UploadRejected(f"upload {upload_id} ({source_file}) has the {layout} layout, not the list layout")
    has_rows = inputs.sheet_rows(spark, base).where(F.col("source_file") == F.lit(source_file)).take(1)
    if not has_rows:
        raise UploadRejected(f"upload {upload_id} ({source_file}) has no rows")
    return source_file


def upload_batch(spark: SparkSession, base: str, upload_id: int) -> DataFrame:
    """Normalised distinct rows of one upload's file; raises :class:`UploadRejected` when it cannot be folded in."""
    source_file = _check_upload(spark, base, upload_id)
    rows = inputs.sheet_rows(spark, base).where(F.col("source_file") == F.lit(source_file))
    return normalize_batch_cells(rows.distinct())


def merge_upload(spark: SparkSession, base: str, upload_id: int) -> DataFrame:
    """The ledger after folding one upload into the stored ledger.

    Raises :class:`UploadRejected` for an unreadable upload, another layout or
    an upload without rows; the stored ledger is then left as it is.
    """
    return merge_rows(upload_batch(spark, base, upload_id), inputs.stored(spark, base))


def latest_upload_id(spark: SparkSession, base: str) -> int:
    """Id of the most recent upload that can be folded in."""
    uploads = usable_uploads(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    top = uploads.orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc()).select("upload_id").take(1)
    if not top:
        raise UploadRejected("no upload can be folded in")
    return int(top[0][0])


def merge_single_upload(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after folding the most recent usable upload, as the desk does when a list arrives."""
    return merge_upload(spark, base, latest_upload_id(spark, base))
