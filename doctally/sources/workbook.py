"""Uploaded workbooks (``.xlsx`` / ``.xlsm``) read straight from storage, in parallel.

Spark's ``binaryFile`` source lists the files and ships their bytes; each file
is decoded on an executor inside ``mapInArrow``.  A workbook is a zip of XML
parts, so the standard library suffices: the active sheet, shared and inline
strings (phonetic runs skipped), numbers, booleans, date-styled numbers in
both date epochs, and sparse rows.  Row 1 is the header; cells A to I of the
following rows become one long all-text table, named by the header, exactly
as :func:`doctally.plans.uploads.workbook_ingest` builds it from scanned cells.
A file that cannot be opened, or whose header repeats a name, gives one error
row and does not stop the other files.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WIDTH = 9
LONG_SCHEMA = "source_file string, row_no int, position int, header string, value string, error string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_M = "{" + _NS["m"] + "}"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))
_DATE_CODE = re.compile(r"[ymdhs]", re.I)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _text(node) -> str:
    # Rich-text runs are joined; phonetic guides (rPh) are not part of the value.
    if node is None:
        return ""
    direct = node.find("m:t", _NS)
    if direct is not None:
        return direct.text or ""
    return "".join((t.text or "") for r in node.findall("m:r", _NS) for t in r.findall("m:t", _NS))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for f in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = _QUOTED.sub("", f.get("formatCode", ""))
        custom[int(f.get("numFmtId"))] = bool(_DATE_CODE.search(code))
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _number_text(raw: str, is_date: bool, date1904: bool) -> str:
    """The day of a date as ``YYYY/MM/DD``; the stored text of other numbers and of dates out of range."""
    if not is_date:
        return raw
    days = math.floor(float(raw))
    # The 1900 system counts a 29 February 1900, so earlier days lie one day later.
    epoch = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 31 if days < 60 else 30)
    try:
        return (epoch + dt.timedelta(days=days)).strftime("%Y/%m/%d")
    except OverflowError:
        return raw


def _active_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    view = book.find("m:bookViews/m:workbookView", _NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = book.findall("m:sheets/m:sheet", _NS)
    rid = sheets[active].get(_REL)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(_PKG_REL) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path, date1904


def sheet_cells(content: bytes | None) -> dict[int, dict[int, str | None]] | None:
    """Cells A to I of the active sheet by row number and column, or None when the file is damaged.

    A row or cell without an address follows the one before it.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheet_path, date1904 = _active_sheet(zf)
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        dates = _date_styles(zf)
        rows: dict[int, dict[int, str | None]] = {}
        r = 0
        for row in ET.fromstring(zf.read(sheet_path)).iterfind("m:sheetData/m:row", _NS):
            r = int(row.get("r") or r + 1)
            cells = rows.setdefault(r, {})
            pos = 0
            for c in row.iterfind("m:c", _NS):
                pos = _column_index(c.get("r", "")) or pos + 1
                if not 1 <= pos <= WIDTH:
                    continue
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    cells[pos] = _text(c.find("m:is", _NS))
                elif v is None or v.text is None:
                    cells[pos] = None
                elif kind == "s":
                    cells[pos] = shared[int(v.text)]
                elif kind == "b":
                    cells[pos] = "true" if v.text.strip() == "1" else "false"
                elif kind in ("str", "e"):
                    cells[pos] = v.text
                else:
                    cells[pos] = _number_text(v.text, int(c.get("s", "0")) in dates, date1904)
        return rows
    except Exception:  # whatever a damaged file breaks must not stop the others
        return None


def decode_workbook(source_file: str, content: bytes) -> list[tuple]:
    """Long-form rows of one workbook's active sheet, or one error row."""
    rows = sheet_cells(content)
    if rows is None:
        return [(source_file, None, None, None, None, "unreadable")]
    header = rows.pop(1, {})
    names = [header.get(p) for p in range(1, WIDTH + 1)]
    present = [n for n in names if n is not None]
    if len(set(present)) < len(present):
        return [(source_file, None, None, None, None, "repeated header")]
    out = []
    for r in sorted(rows):
        for p, name in enumerate(names, 1):
            if name is not None:
                out.append((source_file, r, p, name, rows[r].get(p), None))
    return out


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["source_file", "row_no", "position", "header", "value", "error"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            rows = decode_workbook(path, content)
            cols = list(zip(*rows)) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=fields)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.{xlsx,xlsm}") -> DataFrame:
    """Every workbook under ``folder`` as long-form text cells, with one error row per unusable file.

    Files are spread over tasks by the ``binaryFile`` source and decoded in
    parallel; one file is decoded by one task.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_decode_batches, LONG_SCHEMA)


def decode_rows(workbooks: DataFrame) -> DataFrame:
    """One row per sheet row with a value, from a table of ``workbook_id`` and ``content``.

    A file that cannot be read gives one row with only its id and the error.
    """
    cells = [f"cell_{letter}" for letter in "abcdefghi"]
    names = ["workbook_id", "row_no", *cells, "error"]
    types = [pa.int64(), pa.int32(), *[pa.string()] * (len(cells) + 1)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook_id, content in zip(batch.column(0), batch.column(1)):
                found = sheet_cells(content.as_py())
                if found is None:
                    rows = [(workbook_id.as_py(), None, *[None] * len(cells), "unreadable")]
                else:
                    rows = [
                        (workbook_id.as_py(), r, *[found[r].get(p) for p in range(1, WIDTH + 1)], None)
                        for r in sorted(found) if any(v is not None for v in found[r].values())
                    ]
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "workbook_id bigint, row_no int, " + ", ".join(f"{c} string" for c in [*cells, "error"])
    return workbooks.select("workbook_id", "content").mapInArrow(decode, schema)
