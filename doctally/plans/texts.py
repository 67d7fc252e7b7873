"""Audits of the texts desks type: dates, IDs, amounts, remarks and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.functions import (
    canonical_patient_id,
    date_labels as date_label_columns,
    date_rule,
    is_integer_id,
    normalize_date_text,
    numeric_value,
    paren_name,
    parse_slash_date,
    remark_cleaned,
    slash_date_text,
    strip_space,
    utc_day,
)
from doctally.layout import STORED_TEXT_COLUMNS
from doctally.plans import inputs
from doctally.session import stable

# Default period of the period restriction, both days inclusive.
PERIOD_START = "2024-04-01"
PERIOD_END = "2024-06-30"


def _distinct_texts(spark: SparkSession, base: str, cells: list[str], stored: list[str]) -> DataFrame:
    """Distinct non-null texts of the given list-layout cells and stored columns, as ``original``.

    Only distinct values matter, so the sheet rows are not deduplicated first.
    """
    batch = inputs.raw_batch(spark, base, distinct=False)
    ledger = inputs.ledger_rows(spark, base)
    parts = [batch.select(F.col(c).alias("original")) for c in cells]
    parts += [ledger.select(F.col(c).alias("original")) for c in stored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("original").isNotNull()).distinct()


def standardize_text(spark: SparkSession, base: str) -> DataFrame:
    """The stored ledger as plain text: every column a string, null as ``""``, nothing trimmed."""
    ledger = inputs.ledger_rows(spark, base)
    cols = ["ledger_row", *STORED_TEXT_COLUMNS]
    return ledger.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])


def date_text_forms(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct date text of sheets and ledger, its normalised form and the date it reads as."""
    texts = _distinct_texts(spark, base, ["cell_a", "cell_h"], ["received_date", "request_date"])
    normalized = normalize_date_text(F.col("original"))
    return texts.select("original", normalized.alias("normalized"), parse_slash_date(normalized).alias("parsed"))


def date_labels(spark: SparkSession, base: str) -> DataFrame:
    """File and display labels of each distinct stored received-date text, null included."""
    texts = inputs.ledger_rows(spark, base).select(F.col("received_date").alias("original")).distinct()
    file_label, display_label = date_label_columns(F.col("original"))
    return texts.select("original", file_label.alias("file_label"), display_label.alias("display_label"))


def canonical_patient_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw patient ID with its canonical form."""
    texts = _distinct_texts(spark, base, ["cell_b"], ["patient_id"])
    return texts.select(
        "original",
        canonical_patient_id(F.col("original")).alias("canonical"),
        is_integer_id(F.col("original")).alias("is_number"),
    )


def numeric_memo_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct memo read as a number where it is one."""
    texts = _distinct_texts(spark, base, ["cell_i"], ["memo"])
    return texts.select("original", numeric_value(F.col("original")).alias("value"))


def remark_names(spark: SparkSession, base: str) -> DataFrame:
    """The parenthesised name of each distinct remark and the first word of the rest."""
    texts = _distinct_texts(spark, base, ["cell_g"], ["remarks"])
    return texts.select(
        "original", paren_name(F.col("original")).alias("name"), remark_cleaned(F.col("original")).alias("cleaned")
    )


def staff_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Staff names that differ only by surrounding white space, with the rows holding each."""
    batch = inputs.raw_batch(spark, base).select(F.col("cell_d").alias("original"))
    stored = inputs.ledger_rows(spark, base).select(F.col("staff").alias("original"))
    values = batch.unionByName(stored).where(F.col("original").isNotNull() & (F.col("original") != F.lit("")))
    per_value = values.groupBy("original").agg(F.count(F.lit(1)).alias("n_rows"))
    per_value = stable(per_value.withColumn("stripped", strip_space(F.col("original"))))
    shared = per_value.groupBy("stripped").agg(F.count(F.lit(1)).alias("_forms")).where(F.col("_forms") > 1)
    return per_value.join(shared, "stripped").select("stripped", "original", "n_rows")


def upload_dates_text(spark: SparkSession, base: str) -> DataFrame:
    """Each upload's UTC calendar day as the ledger's ``YYYY/MM/DD`` text."""
    files = inputs.sheet_files(spark, base)
    return files.select("upload_id", slash_date_text(utc_day(F.col("uploaded_at"))).alias("upload_day"))


def rows_in_period(spark: SparkSession, base: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Stored rows whose received date, read by the ledger's date rule, lies in the inclusive period."""
    received, _ = date_rule(F.col("received_date"))
    rows = inputs.ledger_rows(spark, base).select("ledger_row", received.alias("received_day"))
    return rows.where(F.col("received_day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
