"""Physical plans: column pruning at the scan, map-side pruning in dedup, no Python in the hot path."""

from doctally.plans import inputs, merge, stats, texts
from doctally.plans.requests import daily_pairs, stored_report_rows
from tests.frames import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan):
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_merge_dedup_prunes_map_side_and_stays_in_the_jvm(spark):
    plan = plan_text(merge.merge_ledger(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_report_counts_read_only_the_columns_they_count(spark):
    # The report aggregates the ledger into daily counts first; that scan is the only one over the ledger.
    daily = daily_pairs(stored_report_rows(inputs.ledger_rows(spark, data_dir("sf0.001"))))
    plan = plan_text(daily)
    (scan,) = scans(plan)
    assert "ReadSchema: struct<received_date:string,staff:string,department:string>" in scan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_stored_counts_read_two_columns(spark):
    plan = plan_text(stats.count_by_staff_department(spark, data_dir("sf0.001")))
    (scan,) = scans(plan)
    assert "ReadSchema: struct<staff:string,department:string>" in scan


def test_period_restriction_reads_two_columns(spark):
    plan = plan_text(texts.rows_in_period(spark, data_dir("sf0.001")))
    (scan,) = scans(plan)
    assert "ReadSchema: struct<ledger_row:bigint,received_date:string>" in scan
