"""Uploads, their layouts, and the normalised rows a merge works on.

``sheet_files`` logs every upload of a spreadsheet list and ``sheet_rows``
holds the scanned cells of every sheet row as text.  A file may be uploaded
more than once; its rows then appear once per upload, identical, so rows are
identified by ``(source_file, row_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctally.functions import blank_to_null, parse_slash_date
from doctally.functions.dates import first_token, slash_three_parts
from doctally.functions.ids import canonical_from_compact, compact_id, is_plain_integer
from doctally.layout import CELL_COLUMNS, LIST_LAYOUT, LIST_ROLES, REPORT_LAYOUT, REPORT_ROLES


def _header_is(layout: tuple[str, ...]) -> Column:
    # Array equality is null when a cell is null; such headers match no layout.
    return F.coalesce(F.col("header") == F.array(*[F.lit(h) for h in layout]), F.lit(False))


def upload_layout() -> Column:
    """``'unreadable'``, ``'list'``, ``'report'`` or ``'invalid'`` for a ``sheet_files`` row."""
    return (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(_header_is(LIST_LAYOUT), F.lit("list"))
        .when(_header_is(REPORT_LAYOUT), F.lit("report"))
        .otherwise(F.lit("invalid"))
    )


def classify_uploads(sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per upload: its layout, its number of distinct sheet rows, and whether it can be merged.

    Row counts are aggregated per file before the join, so the join sees one
    row per file whatever the table size.
    """
    distinct_rows = sheet_rows.select("source_file", "row_no").distinct()
    per_file = distinct_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    uploads = sheet_files.select("upload_id", "source_file", upload_layout().alias("layout"))
    joined = uploads.join(per_file, "source_file", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "upload_id",
        "source_file",
        "layout",
        n_rows.alias("n_rows"),
        ((F.col("layout") == F.lit("list")) & (n_rows > 0)).alias("usable"),
    )


def list_layout_files(sheet_files: DataFrame) -> DataFrame:
    """Distinct files that have a readable upload with the list layout."""
    return sheet_files.where(upload_layout() == F.lit("list")).select("source_file").distinct()


def report_layout_files(sheet_files: DataFrame) -> DataFrame:
    """Distinct files that have a readable upload with the report layout."""
    return sheet_files.where(upload_layout() == F.lit("report")).select("source_file").distinct()


def layout_rows(sheet_rows: DataFrame, files: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct ``(source_file, row_no)`` rows of the given files.

    Rows sharing a file and row number are identical copies (a re-sent file
    repeats its rows), so one row is kept for each file and row number.  Cells
    that the caller does not use are then neither read nor shuffled.  The
    semi-join keeps only the files' rows before the shuffle.  With ``distinct`` false the copies are kept, for
    callers that collapse them anyway (a keyed deduplication ranks identical
    copies equally), which saves a shuffle of the whole batch.
    """
    rows = sheet_rows.join(files, "source_file", "left_semi")
    return rows.dropDuplicates(["source_file", "row_no"]) if distinct else rows


def batch_rows(sheet_files: DataFrame, sheet_rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Sheet rows of every file uploaded readable in the list layout, each once unless ``distinct`` is false."""
    return layout_rows(sheet_rows, list_layout_files(sheet_files), distinct)


_DATE_ROLES = ("received", "request")


def _normalize(
    df: DataFrame, ids: list[str], roles: dict[str, str], keep_text: bool, carry: tuple[str, ...]
) -> DataFrame:
    """Normalised ledger columns from ``role -> source column``, in three projections.

    Each stage passes its columns through to the next, so Catalyst keeps the
    stages apart instead of inlining an expensive expression twice: every
    regular expression runs once per value.
    """
    cells = df.select(*ids, *carry, *[F.col(src).alias(f"_{role}") for role, src in roles.items()])
    # Most patient IDs are already canonical integers; they skip the rewriting.
    tokens = cells.select(
        "*",
        first_token(F.col("_received")).alias("_rt"),
        first_token(F.col("_request")).alias("_qt"),
        is_plain_integer(F.col("_patient_id")).alias("_pplain"),
    )
    pid = F.col("_patient_id")
    texts = tokens.select(
        "*",
        slash_three_parts(F.col("_rt")).alias("_rn"),
        slash_three_parts(F.col("_qt")).alias("_qn"),
        F.when(F.col("_pplain"), pid).otherwise(compact_id(pid)).alias("_pc"),
    )
    typed = texts.select(
        "*",
        parse_slash_date(F.col("_rn")).alias("received_date"),
        parse_slash_date(F.col("_qn")).alias("request_date"),
        F.when(F.col("_pplain"), pid).otherwise(canonical_from_compact(pid, F.col("_pc"))).alias("patient_id"),
    )
    others = [r for r in roles if r not in _DATE_ROLES and r != "patient_id"]
    out = [
        *ids,
        "received_date",
        F.when(F.col("received_date").isNull() & (F.col("_rn") != F.lit("")), F.col("_rn")).alias("received_raw"),
        "patient_id",
        *[blank_to_null(F.col(f"_{r}")).alias(r) for r in others],
        "request_date",
        F.when(F.col("request_date").isNull() & (F.col("_qn") != F.lit("")), F.col("_qn")).alias("request_raw"),
    ]
    if keep_text:
        out += [F.col("_received").alias("received_text"), F.col("_request").alias("request_text")]
    return typed.select(*out, *carry)


def normalize_cells(
    rows: DataFrame, roles: tuple[str, ...], keep_text: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Typed ledger columns from raw cells, one ``select``; no row is dropped.

    Dates follow :func:`doctally.functions.date_rule`, patient IDs
    :func:`doctally.functions.canonical_patient_id`, and every other cell keeps
    its text except that ``""`` becomes null.  With ``keep_text`` the cells of
    both dates are kept as typed, for audit queries; ``carry`` names further
    columns passed through unchanged.
    """
    return _normalize(rows, ["source_file", "row_no"], dict(zip(roles, CELL_COLUMNS)), keep_text, carry)


def normalize_batch_cells(rows: DataFrame, keep_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Normalise list-layout sheet rows into ledger columns."""
    return normalize_cells(rows, LIST_ROLES, keep_text, carry)


def normalize_report_cells(rows: DataFrame) -> DataFrame:
    """Normalise report-layout sheet rows; they carry no doctor column."""
    return normalize_cells(rows, REPORT_ROLES)


def normalize_ledger_rows(ledger: DataFrame, keep_text: bool = False) -> DataFrame:
    """Normalise stored ledger rows with the same rules as sheet cells."""
    roles = {
        "received": "received_date",
        "patient_id": "patient_id",
        "document_name": "document_name",
        "staff": "staff",
        "department": "department",
        "doctor": "doctor",
        "remarks": "remarks",
        "request": "request_date",
        "memo": "memo",
    }
    return _normalize(ledger, ["ledger_row"], roles, keep_text, ())


def normalize_handovers(log: DataFrame) -> DataFrame:
    """Entries of the hand-over log with their document's key normalised as in a merge."""
    roles = {"received": "received_date", "request": "_none"}
    roles |= {c: c for c in ("patient_id", "document_name", "department", "doctor")}
    noted = log.withColumn("_none", F.lit(None).cast("string"))
    return _normalize(noted, ["handover_id"], roles, False, ("handed_over_at",)).drop("request_date", "request_raw")


#: What a list must name, each once, for its rows to be read whatever their order.
_NEEDED = {role: name for role, name in zip(LIST_ROLES, LIST_LAYOUT) if role not in ("doctor", "remarks", "memo")}


def named_list_rows(sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Normalised rows of files never uploaded in the list layout, with cells found by the names in the header.

    The header of a file's latest readable upload counts.  Files whose header
    lacks a needed name, or repeats it, are left out.  A row is given as often
    as the table holds it.
    """
    newest = F.max_by("header", F.struct("uploaded_at", "upload_id")).alias("header")
    files = sheet_files.where("readable").groupBy("source_file").agg(
        newest, F.max(upload_layout() == F.lit("list")).alias("listed")
    )
    for name in _NEEDED.values():
        files = files.where(F.size(F.filter("header", lambda h: h == F.lit(name))) == 1)
    rows = sheet_rows.join(files.where("not listed").drop("listed"), "source_file")
    cells = F.array(*CELL_COLUMNS)
    found = {f"_cell_{role}": F.get(cells, F.array_position("header", name).cast("int") - 1) for role, name in _NEEDED.items()}
    return _normalize(rows.withColumns(found), ["source_file", "row_no"], {r: f"_cell_{r}" for r in _NEEDED}, False, ())
