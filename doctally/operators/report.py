"""The workload matrix: zero-filled, roster-ordered counts with three kinds of totals.

Counts are first reduced to one row per (period, staff, department), so
everything here works on small aggregated tables whatever the ledger size.

Totals deliberately count different rows:

* a cell counts rows of that staff member and department;
* the row total (the ``合計`` column) sums that row's listed cells;
* the total row counts a department's rows whatever the staff, null included;
* the grand total counts rows with any non-null staff, whatever the department.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctally.layout import NAME_LABEL, TOTAL_LABEL

REPORT_COLUMNS = ("row_pos", "staff", "col_pos", "department", "doc_count")


def roster_positions(rosters: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Staff items ``(keys, row_pos, staff)`` and department items ``(keys, col_pos, department)``.

    ``rosters`` holds ``staff_items`` and ``dept_items`` arrays per period key.
    """
    staff = rosters.select(*keys, F.posexplode("staff_items").alias("_p", "staff")).select(
        *keys, (F.col("_p") + 1).cast("int").alias("row_pos"), "staff"
    )
    depts = rosters.select(*keys, F.posexplode("dept_items").alias("_p", "department")).select(
        *keys, (F.col("_p") + 1).cast("int").alias("col_pos"), "department"
    )
    return staff, depts


def _grouping_id(grouped: Sequence[str], columns: Sequence[str]) -> int:
    # grouping_id() sets bit (n - 1 - i) for every column i that is rolled up.
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def report_matrix(pairs: DataFrame, rosters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long-form report per period key.

    ``pairs`` holds ``(keys, staff, department, n)`` over the period's rows,
    null staff and department included as their own groups.  ``rosters`` holds
    one row per period key with ``staff_items`` and ``dept_items``.  The result
    has one row per listed staff member plus the total row (``row_pos`` n+1)
    and per listed department (``col_pos``), with ``doc_count`` 0 where nothing
    counts.

    The counts are read once: one grouping-sets aggregation gives the cells
    (per staff and department), the total row (per department) and the grand
    total (per period, staffed rows only).  The grid of output positions comes
    from the rosters and is joined with those counts once; row totals are a
    window over each staff row's cells.
    """
    keys = list(keys)
    columns = [*keys, "staff", "department"]
    cell_level = _grouping_id(columns, columns)
    dept_level = _grouping_id([*keys, "department"], columns)
    period_level = _grouping_id(keys, columns)
    levels = pairs.groupingSets([columns, [*keys, "department"], keys], *columns).agg(
        F.sum("n").alias("_n"),
        F.sum(F.when(F.col("staff").isNotNull(), F.col("n"))).alias("_staffed"),
        F.grouping_id().alias("_level"),
    )

    staff, depts = roster_positions(rosters, keys)
    listed = depts.where(F.col("department") != F.lit(TOTAL_LABEL))
    total_col = depts.where(F.col("department") == F.lit(TOTAL_LABEL))
    n_staff = rosters.select(*keys, (F.size("staff_items") + 1).cast("int").alias("row_pos"))
    total_label = F.lit(TOTAL_LABEL).alias("staff")

    def lookup(df: DataFrame, kind: str, level: int, by_staff: bool, by_dept: bool) -> DataFrame:
        return df.select(
            *keys, "row_pos", "staff", "col_pos", "department",
            F.lit(kind).alias("_kind"), F.lit(level).alias("_lk_level"),
            (F.col("staff") if by_staff else F.lit(None).cast("string")).alias("_lk_staff"),
            (F.col("department") if by_dept else F.lit(None).cast("string")).alias("_lk_dept"),
        )

    grid = (
        lookup(staff.join(listed, keys), "cell", cell_level, True, True)
        .unionByName(lookup(staff.join(total_col, keys), "row_total", -1, False, False))
        .unionByName(lookup(listed.join(n_staff, keys).select(*keys, "row_pos", total_label, "col_pos", "department"),
                            "column_total", dept_level, False, True))
        .unionByName(lookup(total_col.join(n_staff, keys).select(*keys, "row_pos", total_label, "col_pos", "department"),
                            "grand_total", period_level, False, False))
    )
    match = [grid[k] == levels[k] for k in keys] + [
        grid["_lk_level"] == levels["_level"],
        grid["_lk_staff"].eqNullSafe(levels["staff"]),
        grid["_lk_dept"].eqNullSafe(levels["department"]),
    ]
    found = grid.join(levels, match, "left").select(
        *[grid[k] for k in keys], grid["row_pos"], grid["staff"], grid["col_pos"], grid["department"],
        grid["_kind"], F.coalesce(F.when(grid["_kind"] == "grand_total", levels["_staffed"]).otherwise(levels["_n"]),
                                  F.lit(0)).alias("_value"),
    )
    row_cells = F.sum(F.when(F.col("_kind") == "cell", F.col("_value")).otherwise(0)).over(
        Window.partitionBy(*keys, "row_pos")
    )
    doc_count = F.when(F.col("_kind") == "row_total", row_cells).otherwise(F.col("_value"))
    return found.select(*keys, "row_pos", "staff", "col_pos", "department", doc_count.cast("bigint").alias("doc_count"))


def pivot_report(report: DataFrame, departments: Sequence[str], label: str = NAME_LABEL) -> DataFrame:
    """Wide form of one period's long report: one row per staff position, one column per department.

    ``departments`` are the period's department items in roster order (small,
    from the request); the label column is headed ``label`` ("name").  Cells
    are zero-filled already, so the pivot sums exactly one value per cell.
    """
    wide = report.groupBy("row_pos", "staff").pivot("department", list(departments)).agg(F.sum("doc_count"))
    return wide.orderBy("row_pos").select(F.col("staff").alias(label), *[F.col(f"`{d}`") for d in departments])


def report_sheets(report: DataFrame, rosters: DataFrame, titles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sheets as people read them: ``(keys, sheet_row, cells)``, the cells of each row from column A on.

    Row 1 holds the title, row 2 the headings, then come the listed staff
    members and the total row with their counts.  ``report`` is the long form,
    ``rosters`` as in :func:`report_matrix`, and ``titles`` holds ``title`` per
    key.  A sheet without departments has no headings, and its rows only names.
    """
    keys = list(keys)
    in_order = F.array_sort(F.collect_list(F.struct("col_pos", F.col("doc_count").cast("string").alias("text"))))
    counts = report.groupBy(*keys, "row_pos").agg(in_order.alias("counts"))
    names = F.concat("staff_items", F.array(F.lit(TOTAL_LABEL)))
    lines = rosters.select(*keys, F.posexplode(names).alias("row_pos", "name")).withColumn("row_pos", F.col("row_pos") + 1)
    texts = F.coalesce(F.col("counts.text"), F.array().cast("array<string>"))
    lines = lines.join(counts, [*keys, "row_pos"], "left").select(*keys, F.col("row_pos") + 2, F.concat(F.array("name"), texts))
    headings = F.when(F.size("dept_items") > 0, F.concat(F.array(F.lit(NAME_LABEL)), "dept_items"))
    headings = rosters.select(*keys, F.lit(2), F.coalesce(headings, F.array().cast("array<string>")))
    top = titles.select(*keys, F.lit(1), F.array("title"))
    return top.union(headings).union(lines).toDF(*keys, "sheet_row", "cells")
