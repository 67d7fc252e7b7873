"""Report files named by their observed period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_reports(reports: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write each request's report under its file stem, replacing a report of that name.

    ``labels`` holds ``request_id`` and ``file_stem``.  The reports are one
    Parquet table partitioned by ``report_name``; dynamic partition overwrite
    replaces exactly the names being written and keeps all others.  Returns
    the names written per request.
    """
    named = reports.join(labels.select("request_id", F.col("file_stem").alias("report_name")), "request_id")
    (
        named.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_name")
        .parquet(out_dir)
    )
    return labels.select("request_id", F.col("file_stem").alias("report_name"))


def _csv_line(values: Column) -> Column:
    quoted = F.transform(values, lambda v: F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def write_report_sheets(
    sheets: DataFrame, labels: DataFrame, out_dir: str, cell: Callable[[Column, Column], Column] | None = None
) -> None:
    """Write each request's sheet as a CSV file under ``report_name=.../request_id=...``, replacing the one there.

    ``sheets`` holds ``request_id``, ``sheet_row`` and ``cells``, and ``labels``
    holds ``request_id`` and ``file_stem``.  ``cell(position, text)`` gives the
    text to write for each cell, with positions counted from 1 in its row; a
    null is written as an empty cell.
    """
    names = ["report_name", "request_id"]
    if cell:
        written = F.transform("cells", lambda text, i: F.coalesce(cell(i + 1, text), F.lit("")))
        sheets = sheets.withColumn("cells", written)
    named = sheets.join(labels.select("request_id", F.col("file_stem").alias("report_name")), "request_id")
    (
        named.select(*names, "sheet_row", _csv_line(F.col("cells")).alias("value"))
        .repartition(*names)
        .sortWithinPartitions(*names, "sheet_row")
        .select("value", *names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*names)
        .text(out_dir)
    )
