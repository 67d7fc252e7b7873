"""Folding uploads into the ledger: candidates, required fields, keyed dedup.

A merge unions the normalised batch rows with the normalised stored rows,
drops rows that lack a staff member or a doctor request date, and keeps one
row per document key.  Batch rows beat stored rows, then the lowest
``source_file``, ``row_no`` and ``ledger_row`` win, so the result does not
depend on partitioning or task order and a rerun writes the same ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctally.layout import LEDGER_COLUMNS, MERGE_KEY, MERGED_COLUMNS

# Survivor order of merge candidates: batch first, then file, row and stored row.
SURVIVOR_ORDER = ("priority", "source_file", "row_no", "ledger_row")


def tag_batch(batch: DataFrame) -> DataFrame:
    """Mark normalised batch rows as merge candidates of origin ``'batch'``."""
    return batch.withColumns({
        "origin": F.lit("batch"),
        "priority": F.lit(0),
        "ledger_row": F.lit(None).cast("bigint"),
    })


def tag_ledger(ledger: DataFrame) -> DataFrame:
    """Mark normalised stored rows as merge candidates of origin ``'ledger'``.

    Rows of an earlier merge keep the file and row number that they came from.
    """
    places = {"source_file": "string", "row_no": "int"}
    return ledger.withColumns({
        "origin": F.lit("ledger"),
        "priority": F.lit(1),
        **{c: F.lit(None).cast(kind) for c, kind in places.items() if c not in ledger.columns},
    })


def merge_candidates(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch rows then stored rows, as one candidate table (UNION ALL by name)."""
    return tag_batch(batch).unionByName(tag_ledger(ledger), allowMissingColumns=True)


def has_request() -> Column:
    """The doctor request date is present, readable or not."""
    return F.col("request_date").isNotNull() | F.col("request_raw").isNotNull()


def has_staff() -> Column:
    """A staff member is recorded; white space alone counts as recorded."""
    return F.col("staff").isNotNull()


def is_complete() -> Column:
    """Passes the merge's required-field filter."""
    return has_staff() & has_request()


def incomplete_reason() -> Column:
    """``'staff'``, ``'request_date'`` or ``'both'`` for a row that fails the filter."""
    return (
        F.when(~has_staff() & ~has_request(), F.lit("both"))
        .when(~has_staff(), F.lit("staff"))
        .when(~has_request(), F.lit("request_date"))
    )


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (nulls equal): the first by ``order``, ascending, nulls first.

    ``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before the
    shuffle and a final one after it, so every map task forwards at most one
    row per key.  A key holding a large share of the rows therefore does not
    overload the task that finishes it.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_rows(batch: DataFrame, ledger: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """The merged ledger: required-field filter, then one survivor per key.

    The filter runs before deduplication: staff and request date are not part
    of the key, so deduplicating first could keep an incomplete copy and drop
    the complete one.
    """
    candidates = merge_candidates(batch, ledger).where(is_complete())
    survivors = keep_first_per_key(candidates, key, SURVIVOR_ORDER)
    return survivors.select(*MERGED_COLUMNS)


def ledger_only(ledger: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """The stored ledger cleaned on its own: complete rows, lowest ``ledger_row`` per key."""
    complete = ledger.where(is_complete())
    survivors = keep_first_per_key(complete, key, ("ledger_row",))
    return survivors.select(*LEDGER_COLUMNS, "ledger_row")


def key_summary(candidates: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """One row per document key: batch and stored rows, rows passing each filter, survivor origin.

    A hash aggregation with a map-side partial step; the stage counts and the
    change log both derive from it, so a merge job reads its inputs once for both.
    """
    return candidates.groupBy(*key).agg(
        F.count_if(F.col("origin") == F.lit("batch")).alias("n_batch"),
        F.count_if(F.col("origin") == F.lit("ledger")).alias("n_stored"),
        F.count_if(has_request()).alias("n_request"),
        F.count_if(has_request() & has_staff()).alias("n_complete"),
        F.min(F.when(is_complete(), F.col("priority"))).alias("winner"),
    )


def stage_counts_of(summary: DataFrame) -> DataFrame:
    """One row: batch and stored rows, rows left after each filter and after dedup, rows saved."""
    totals = summary.agg(
        F.sum("n_batch").alias("batch_rows"),
        F.sum("n_stored").alias("stored_rows"),
        F.sum("n_request").alias("after_request_filter"),
        F.sum("n_complete").alias("after_staff_filter"),
        F.count_if(F.col("n_complete") > 0).alias("after_dedup"),
    )

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return totals.select(
        z("batch_rows").alias("batch_rows"),
        z("stored_rows").alias("stored_rows"),
        (z("batch_rows") + z("stored_rows")).alias("after_union"),
        z("after_request_filter").alias("after_request_filter"),
        z("after_staff_filter").alias("after_staff_filter"),
        z("after_dedup").alias("after_dedup"),
        z("after_dedup").alias("saved"),
    )


def stage_counts(candidates: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """One row: batch and stored rows, rows left after each filter and after dedup, rows saved.

    One aggregation per key, then one global sum: the key groups are combined
    map-side, so no row crosses the network more than once.
    """
    return stage_counts_of(key_summary(candidates, key))


def change_log_of(summary: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Per key found in stored rows or in the result: added, replaced, kept or purged."""
    action = (
        F.when(F.col("n_stored") == 0, F.lit("added"))
        .when(F.col("winner").isNull(), F.lit("purged"))
        .when(F.col("winner") == 0, F.lit("replaced"))
        .otherwise(F.lit("kept"))
    )
    logged = summary.where((F.col("n_stored") > 0) | F.col("winner").isNotNull())
    return logged.select(*key, action.alias("action"), F.col("n_stored").cast("bigint"))


def dedup_on_present_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key made of the key columns the frame has; with none of them, the frame as it is."""
    present = [k for k in key if k in df.columns]
    return keep_first_per_key(df, present, order) if present else df


class MissingColumns(ValueError):
    """Raised when a table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Stop with :class:`MissingColumns` when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(f"{what} lacks columns: {', '.join(missing)}")
