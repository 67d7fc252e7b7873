"""Readers for the upload log, the scanned sheet cells and the stored ledger."""

from doctally.sources.tables import read_table
from doctally.sources.uploads import (
    batch_rows,
    classify_uploads,
    layout_rows,
    list_layout_files,
    normalize_batch_cells,
    normalize_ledger_rows,
    report_layout_files,
)

__all__ = [
    "batch_rows",
    "classify_uploads",
    "layout_rows",
    "list_layout_files",
    "normalize_batch_cells",
    "normalize_ledger_rows",
    "read_table",
    "report_layout_files",
]
