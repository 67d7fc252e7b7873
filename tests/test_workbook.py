"""Workbooks written by the test (invented content) read back as long-form text cells."""

import os
import zipfile

from doctally.layout import LIST_LAYOUT
from doctally.sources.workbook import decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style is not None else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def workbook(path, rows, shared, active=0, date1904=False, extra_sheet=False):
    sheet_xml = f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(
        f'<row r="{r}">{"".join(cells)}</row>' for r, cells in rows
    ) + "</sheetData></worksheet>"
    sst = f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>"
    sheets = '<sheet name="一覧" sheetId="1" r:id="rId1"/>' + ('<sheet name="other" sheetId="2" r:id="rId2"/>' if extra_sheet else "")
    book = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><workbookPr date1904="{1 if date1904 else 0}"/>'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets}</sheets></workbook>'
    )
    rels = f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>' + (
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/>' if extra_sheet else "") + "</Relationships>"
    styles = f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        if extra_sheet:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)


HEADERS = list(LIST_LAYOUT)
SHARED = [f"<si><t>{h}</t></si>" for h in HEADERS] + [
    "<si><t>診断書</t></si>",
    # A name with a phonetic guide, which is not part of the value.
    "<si><r><t>担当</t></r><r><t>A</t></r><rPh sb=\"0\" eb=\"2\"><t>タントウ</t></rPh></si>",
]


def header_row():
    return (1, [cell(f"{chr(65 + i)}1", i, "s") for i in range(9)])


def test_decode_cells(tmp_path):
    path = os.path.join(tmp_path, "a.xlsx")
    rows = [header_row(), (2, [
        cell("A2", 45667, style=1), cell("B2", 123456), cell("C2", 9, "s"), cell("D2", 10, "s"),
        cell("E2", "内科", "inlineStr"), cell("H2", "2025/01/10", "str"), cell("I2", 1, "b"),
    ]), (4, [cell("B4", "1.5")])]
    workbook(path, rows, SHARED)
    out = {(r[1], r[2]): (r[3], r[4]) for r in decode_workbook("a.xlsx", open(path, "rb").read())}
    assert out[(2, 1)] == ("預り日", "2025/01/10")
    assert out[(2, 2)] == ("患者ID", "123456")
    assert out[(2, 3)] == ("文書名", "診断書")
    assert out[(2, 4)] == ("担当者名", "担当A")
    assert out[(2, 5)] == ("診療科", "内科")
    assert out[(2, 6)] == ("医師名", None)
    assert out[(2, 8)] == ("医師依頼日", "2025/01/10")
    assert out[(2, 9)] == ("メモ", "true")
    assert out[(4, 2)] == ("患者ID", "1.5") and (3, 1) not in out


def test_1904_epoch_and_active_sheet(tmp_path):
    path = os.path.join(tmp_path, "b.xlsm")
    workbook(path, [header_row(), (2, [cell("A2", 0, style=1)])], SHARED, date1904=True, extra_sheet=True)
    out = decode_workbook("b.xlsm", open(path, "rb").read())
    assert [r[4] for r in out if r[2] == 1] == ["1904/01/01"]


def test_bad_files_give_error_rows_in_parallel(spark, tmp_path):
    folder = os.path.join(tmp_path, "uploads")
    os.makedirs(folder)
    workbook(os.path.join(folder, "good.xlsx"), [header_row(), (2, [cell("C2", 9, "s")])], SHARED)
    repeated = SHARED[:6] + ["<si><t>医師名</t></si>"] + SHARED[7:]
    workbook(os.path.join(folder, "repeat.xlsx"), [header_row(), (2, [cell("A2", "x", "str")])], repeated)
    # Deliberately corrupt bytes, made up for the test.
    with open(os.path.join(folder, "broken.xlsm"), "wb") as f:
        f.write(b"not a zip archive")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    rows = read_workbooks(spark, folder).collect()
    errors = {os.path.basename(r.source_file): r.error for r in rows if r.error}
    assert errors == {"broken.xlsm": "unreadable", "repeat.xlsx": "repeated header"}
    good = [r for r in rows if r.source_file.endswith("good.xlsx")]
    assert len(good) == 9 and {r.row_no for r in good} == {2}
    assert [r.value for r in good if r.position == 3] == ["診断書"]


def test_active_sheet_is_read(tmp_path):
    path = os.path.join(tmp_path, "c.xlsx")
    workbook(path, [header_row(), (2, [cell("C2", 9, "s")])], SHARED, active=1, extra_sheet=True)
    # The second sheet is active and empty, so nothing is read from the first one.
    assert decode_workbook("c.xlsx", open(path, "rb").read()) == []
    workbook(path, [header_row(), (2, [cell("C2", 9, "s")])], SHARED, active=0, extra_sheet=True)
    assert [r[4] for r in decode_workbook("c.xlsx", open(path, "rb").read()) if r[2] == 3] == ["診断書"]
