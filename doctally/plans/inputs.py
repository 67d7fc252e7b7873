"""The normalised inputs shared by the merge, audit and report plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctally.sources import batch_rows, normalize_batch_cells, normalize_ledger_rows, read_table


def sheet_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_files")


def sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_rows")


def ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ledger_rows")


def report_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_requests")


def workbooks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "workbooks")


def handovers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "handovers")


def raw_batch(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Raw cells of every list-layout file uploaded readable, each row once unless ``distinct`` is false."""
    return batch_rows(sheet_files(spark, base), sheet_rows(spark, base), distinct)


def batch(spark: SparkSession, base: str, keep_text: bool = False, distinct: bool = True) -> DataFrame:
    """Normalised batch rows: every list-layout upload, each sheet row once unless ``distinct`` is false.

    Copies of a row are identical, so plans that keep one row per document
    key may skip the distinct step; plans that count rows may not.
    """
    return normalize_batch_cells(raw_batch(spark, base, distinct), keep_text)


def stored(spark: SparkSession, base: str, keep_text: bool = False) -> DataFrame:
    """Normalised stored ledger rows."""
    return normalize_ledger_rows(ledger_rows(spark, base), keep_text)
