"""Checks of uploads before and around a merge."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.functions import strip_space, utc_day
from doctally.layout import CELL_COLUMNS, MERGE_KEY
from doctally.operators.cells import transform_cells
from doctally.plans import inputs
from doctally.session import stable
from doctally.sources import classify_uploads as classify, layout_rows, list_layout_files
from doctally.sources.uploads import normalize_batch_cells, upload_layout
from doctally.sources.workbook import decode_rows

# Days after receipt beyond which an upload counts as late.
LATE_AFTER_DAYS = 31


def classify_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Each upload's header layout, row count and whether it can be merged."""
    return classify(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))


def workbook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every uploaded sheet as one long all-text table, cells named by the file's header.

    A file with an unreadable upload or a header that repeats a name gives one
    error row instead of data; the other files are unaffected.
    """
    files = inputs.sheet_files(spark, base)
    per_file = files.groupBy("source_file").agg(
        F.max(~F.col("readable")).alias("_unreadable"),
        F.max(F.when(F.col("readable"), F.col("header"))).alias("header"),
    )
    names = F.filter("header", lambda h: h.isNotNull())
    repeated = F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False))
    per_file = per_file.withColumn(
        "error",
        F.when(F.col("_unreadable"), F.lit("unreadable")).when(repeated, F.lit("repeated header")),
    )
    errors = per_file.where(F.col("error").isNotNull()).select(
        "source_file",
        F.lit(None).cast("int").alias("row_no"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("header"),
        F.lit(None).cast("string").alias("value"),
        "error",
    )
    usable = per_file.where(F.col("error").isNull()).select("source_file", "header")
    rows = inputs.sheet_rows(spark, base).join(usable, "source_file").distinct()
    cells = F.arrays_zip(F.col("header").alias("h"), F.array(*CELL_COLUMNS).alias("v"))
    long = rows.select("source_file", "row_no", F.posexplode(cells).alias("_p", "_c"))
    data = long.where(F.col("_c.h").isNotNull()).select(
        "source_file",
        "row_no",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_c.h").alias("header"),
        F.col("_c.v").alias("value"),
        F.lit(None).cast("string").alias("error"),
    )
    return data.unionByName(errors)


def _file_rows(spark: SparkSession, base: str) -> DataFrame:
    files = list_layout_files(inputs.sheet_files(spark, base))
    return normalize_batch_cells(layout_rows(inputs.sheet_rows(spark, base), files))


def upload_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per list-layout file: rows repeating stored documents or other files' rows, and new rows."""
    rows = _file_rows(spark, base)
    key = F.struct(*MERGE_KEY).alias("_key")
    # Work at (key, file) granularity: a key shared by many rows is one row per
    # file here, so counting a key's files in a window stays small.
    per_file_key = rows.groupBy(key, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    with_files = per_file_key.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("_key")))
    stored_keys = inputs.stored(spark, base).select(key).distinct().withColumn("_stored", F.lit(True))
    flagged = with_files.join(stored_keys, "_key", "left")
    in_ledger = F.coalesce(F.col("_stored"), F.lit(False))
    in_other = F.col("_files") > 1
    out = flagged.groupBy("source_file").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(in_ledger, F.col("_n")).otherwise(0)).alias("in_ledger"),
        F.sum(F.when(in_other, F.col("_n")).otherwise(0)).alias("in_other_files"),
        F.sum(F.when(~in_ledger & ~in_other, F.col("_n")).otherwise(0)).alias("new_rows"),
    )
    return out.select("source_file", *[F.col(c).cast("bigint") for c in ("n_rows", "in_ledger", "in_other_files", "new_rows")])


def late_entries(spark: SparkSession, base: str) -> DataFrame:
    """Per list-layout file, how many days its documents were uploaded after receipt."""
    files = inputs.sheet_files(spark, base)
    first_upload = files.where(F.col("readable")).groupBy("source_file").agg(
        F.min(utc_day(F.col("uploaded_at"))).alias("_upload_day")
    )
    # Counted per file and day first, so a large file joins as a few rows.
    by_day = _file_rows(spark, base).groupBy("source_file", "received_date").agg(F.count("received_date").alias("_n"))
    rows = by_day.join(first_upload, "source_file", "left")
    lag = F.datediff("_upload_day", "received_date")

    def rows_with(condition) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0)).cast("bigint")

    return rows.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("dated_rows"),
        rows_with(lag > LATE_AFTER_DAYS).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag"),
        rows_with(lag < 0).alias("future_rows"),
    )


def upload_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per list-layout file, counts of the dirty values a desk should fix.

    Rows are first grouped by file and all nine cells: identical rows share
    every flag, and every copy after the first was typed twice.  The flags are
    then computed once per group and weighted by its size, in a single pass.
    """
    files = list_layout_files(inputs.sheet_files(spark, base))
    raw = layout_rows(inputs.sheet_rows(spark, base), files)
    groups = raw.groupBy("source_file", *CELL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rows = normalize_batch_cells(groups.withColumn("row_no", F.lit(0)), carry=("_n",))

    def weighted(flag):
        return F.sum(F.when(flag, F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    out = rows.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        weighted(F.col("staff").isNull()).alias("blank_staff"),
        weighted(F.col("request_date").isNull() & F.col("request_raw").isNull()).alias("blank_request"),
        weighted(F.col("received_date").isNull() & F.col("received_raw").isNotNull()).alias("bad_received"),
        weighted(F.col("request_date").isNull() & F.col("request_raw").isNotNull()).alias("bad_request"),
        weighted(F.col("patient_id").isNotNull() & ~F.col("patient_id").rlike(r"\A-?[0-9]+\z")).alias("text_ids"),
        weighted(F.col("staff").isNotNull() & (F.col("staff") != strip_space(F.col("staff")))).alias("padded_staff"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("typed_twice"),
    )
    return out


def custom_cell_transform(
    spark: SparkSession, base: str, fn: Callable[[int, Column], Column] | None = None
) -> DataFrame:
    """Sheet cells of list-layout uploads with a caller's function applied by column position.

    The default function is the read-side coercion of the list layout: the
    received and request dates (positions 1 and 8) are rewritten by the date
    rule as ``YYYY/MM/DD`` text and patient IDs (position 2) in canonical form.
    """
    rows = inputs.raw_batch(spark, base)
    return transform_cells(rows, fn or list_read_coercion, CELL_COLUMNS)


def list_read_coercion(position: int, cell: Column) -> Column:
    """Cell coercion applied when a list-layout sheet is read, by 1-based column position."""
    from doctally.functions import canonical_patient_id, date_rule, slash_date_text

    if position in (1, 8):
        parsed, raw = date_rule(cell)
        return F.coalesce(slash_date_text(parsed), raw)
    if position == 2:
        return canonical_patient_id(cell)
    return cell


def upload_layouts(spark: SparkSession, base: str) -> DataFrame:
    """Uploads with their layout, for quarantine listings."""
    return inputs.sheet_files(spark, base).select("upload_id", "source_file", upload_layout().alias("layout"))


def upload_history(spark: SparkSession, base: str) -> DataFrame:
    """Per file: how often it was uploaded, how many uploads were readable, first and last upload, its layouts.

    Re-sent files show up with more than one upload; a file whose uploads
    disagree on the layout is worth a look before the next merge.
    """
    files = inputs.sheet_files(spark, base)
    per_file = files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_if(F.col("readable")).alias("n_readable"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.array_sort(F.collect_set(upload_layout())).alias("layouts"),
    )
    return per_file


_LIST_PATH = r"^([\s\S]+)/([0-9]{4})/(0[1-9]|1[0-2])/[^/]+$"


def missing_lists(spark: SparkSession, base: str) -> DataFrame:
    """Desks and months, between the first and last month of any list, without a usable upload."""
    uploads = classify(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    path = F.col("source_file")
    month = F.concat(F.regexp_extract(path, _LIST_PATH, 2), F.lit("-"), F.regexp_extract(path, _LIST_PATH, 3), F.lit("-01"))
    dated = uploads.where(path.rlike(_LIST_PATH)).select(
        F.regexp_extract(path, _LIST_PATH, 1).alias("desk"), month.try_cast("date").alias("month"), "usable"
    )
    found = stable(dated.groupBy("desk", "month").agg(F.max("usable").alias("usable"), F.count(F.lit(1)).alias("n")))
    span = found.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    months = F.sequence(span["first"], span["last"], F.expr("interval 1 month"))
    calendar = found.select("desk").distinct().select("desk", F.explode(months).alias("month"))
    missing = calendar.join(found, ["desk", "month"], "left").where(~F.coalesce("usable", F.lit(False)))
    return missing.select(
        "desk", F.date_format("month", "yyyy-MM").alias("list_month"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rejected_uploads"),
    )


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Uploads that cannot be folded into the ledger, why, and the later upload of the file that made up for them."""
    layouts = classify(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base))
    uploads = layouts.join(inputs.sheet_files(spark, base).select("upload_id", "uploaded_at"), "upload_id")
    later = Window.partitionBy("source_file").orderBy("uploaded_at", "upload_id").rowsBetween(1, Window.unboundedFollowing)
    resolved = F.first(F.when(F.col("usable"), F.col("upload_id")), ignorenulls=True).over(later)
    reason = F.when(F.col("layout") == F.lit("list"), F.lit("empty")).otherwise(F.col("layout"))
    listed = uploads.withColumn("resolved_by", resolved).where(~F.col("usable"))
    return listed.select("upload_id", "source_file", "uploaded_at", reason.alias("reason"), "resolved_by")


def workbook_decode(spark: SparkSession, base: str) -> DataFrame:
    """The rows of each stored spreadsheet file's active sheet as text cells, with an error row for a bad file."""
    return decode_rows(inputs.workbooks(spark, base))
