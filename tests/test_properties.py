"""Properties: partitioning does not change results, and per-cell hooks equal a brute-force loop."""

import datetime as dt
import re

from doctally.layout import CELL_COLUMNS
from doctally.plans import inputs, merge, uploads
from tests.frames import data_dir, normalize_rows


def test_partition_count_does_not_change_the_merge(spark):
    base = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalize_rows(merge.merge_ledger(spark, base).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def py_date_text(v):
    # The date rule written out in plain Python, for comparison.
    if v is None or v == "":
        return None
    t = v
    if " " in t:
        parts = re.split(f"[{WS}]+", t.strip(WS))
        t = parts[0] if parts and parts[0] else ""
    if t.count("-") == 2:
        t = t.replace("-", "/")
    if t == "":
        return None
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", t)
    if m and m.group(1) != "0000":
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))).strftime("%Y/%m/%d")
        except ValueError:
            pass
    return t


def py_canonical(v):
    if v is None or v == "":
        return None
    t = "".join(ch for ch in v.translate(str.maketrans("０１２３４５６７８９", "0123456789")) if ch not in WS)
    if re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", t):
        return str(int(t.replace("_", "")))
    return v


def test_cell_transform_equals_brute_force(spark):
    base = data_dir("sf0.001")
    got = {(r.source_file, r.row_no): tuple(r[c] for c in CELL_COLUMNS) for r in uploads.custom_cell_transform(spark, base).collect()}
    raw = inputs.raw_batch(spark, base).collect()
    assert len(got) == len(raw)
    for r in raw:
        cells = [r[c] for c in CELL_COLUMNS]
        expected = (
            py_date_text(cells[0]), py_canonical(cells[1]), *cells[2:7], py_date_text(cells[7]), cells[8],
        )
        assert got[(r.source_file, r.row_no)] == expected


def test_caller_supplied_function_by_position(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    out = uploads.custom_cell_transform(spark, base, lambda pos, c: F.concat(F.lit(f"{pos}:"), c))
    row = out.where(F.col("cell_c").isNotNull()).first()
    assert row.cell_c.startswith("3:") and (row.cell_a is None or row.cell_a.startswith("1:"))
