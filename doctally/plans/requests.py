"""Report requests: validation, roster lists and the rows of each requested period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.functions import blank_to_null, parse_dash_date, parse_slash_date, roster_array
from doctally.functions.dates import first_token, slash_three_parts
from doctally.layout import TOTAL_LABEL
from doctally.plans import inputs
from doctally.session import stable


def _has_repeat(items: Column) -> Column:
    return F.size(F.array_distinct(items)) < F.size(items)


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds, roster arrays and a status.

    Status is the first that applies: ``'bad_bound'`` when a present bound is
    not a real ``yyyy-m-d`` date, ``'start_after_end'``, ``'repeated_item'``
    when a roster names an item twice, else ``'ok'``.
    """
    start_text = blank_to_null(F.col("start_date"))
    end_text = blank_to_null(F.col("end_date"))
    start_day = parse_dash_date(start_text)
    end_day = parse_dash_date(end_text)
    staff_items = roster_array(F.col("ordered_names"))
    dept_items = roster_array(F.col("clinical_departments"))
    bad = (start_text.isNotNull() & start_day.isNull()) | (end_text.isNotNull() & end_day.isNull())
    status = (
        F.when(bad, F.lit("bad_bound"))
        .when(start_day.isNotNull() & end_day.isNotNull() & (start_day > end_day), F.lit("start_after_end"))
        .when(_has_repeat(staff_items) | _has_repeat(dept_items), F.lit("repeated_item"))
        .otherwise(F.lit("ok"))
    )
    return requests.select(
        "request_id",
        status.alias("status"),
        start_day.alias("start_day"),
        end_day.alias("end_day"),
        (start_text.isNotNull() & end_text.isNotNull()).alias("filtered"),
        staff_items.alias("staff_items"),
        dept_items.alias("dept_items"),
        "requested_at",
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests whose status is ``'ok'``."""
    return checked_requests(requests).where(F.col("status") == F.lit("ok"))


def validate_report_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each report request checked before it runs: bounds, order and roster repeats."""
    c = checked_requests(inputs.report_requests(spark, base))
    return c.select(
        "request_id", "status", "start_day", "end_day", "filtered",
        F.size("staff_items").cast("int").alias("n_staff"),
        F.size("dept_items").cast("int").alias("n_departments"),
        F.array_contains("dept_items", TOTAL_LABEL).alias("has_total_column"),
    )


def roster_items(spark: SparkSession, base: str) -> DataFrame:
    """Each request's staff and department lists as ordered items."""
    c = checked_requests(inputs.report_requests(spark, base))
    lists = c.select(
        "request_id",
        F.explode(F.array(
            F.struct(F.lit("staff").alias("list"), F.col("staff_items").alias("items")),
            F.struct(F.lit("department").alias("list"), F.col("dept_items").alias("items")),
        )).alias("l"),
    )
    return lists.select(
        "request_id", F.col("l.list").alias("list"), F.posexplode("l.items").alias("_p", "item")
    ).select("request_id", "list", (F.col("_p") + 1).cast("int").alias("pos"), "item")


def stored_report_rows(ledger_rows: DataFrame) -> DataFrame:
    """Stored rows as the report reads them: typed received date, ``""`` names as null."""
    tokens = ledger_rows.select(
        first_token(F.col("received_date")).alias("_rt"),
        blank_to_null(F.col("staff")).alias("staff"),
        blank_to_null(F.col("department")).alias("department"),
    )
    texts = tokens.select(slash_three_parts(F.col("_rt")).alias("_rn"), "staff", "department")
    return texts.select(parse_slash_date(F.col("_rn")).alias("received_date"), "staff", "department")


def daily_pairs(rows: DataFrame) -> DataFrame:
    """Row counts per (received_date, staff, department); map-side combined before the shuffle."""
    return rows.groupBy("received_date", "staff", "department").agg(F.count(F.lit(1)).alias("n"))


def attach_periods(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows with a ``received_date``, each repeated once per request whose period holds it.

    The requests are report settings, a handful of rows; their periods reach
    every task as one scalar subquery, like a broadcast.  Each row is paired
    with every period and the pairs outside it are dropped at once, in the
    same generated code, so nothing is shuffled or materialised in between;
    every request with a bound missing holds every row, null dates included.
    This is a single pass, without a join or a second scan of the rows.
    """
    periods = requests.select(
        F.collect_list(F.struct("request_id", "filtered", "start_day", "end_day")).alias("_periods")
    ).scalar()
    paired = rows.select("*", F.explode(periods).alias("_period"))
    p = F.col("_period")
    holding = ~p["filtered"] | F.col("received_date").between(p["start_day"], p["end_day"])
    return paired.where(holding).withColumn("request_id", p["request_id"]).drop("_period")


def request_daily(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily counts attached to every request whose period holds them."""
    return attach_periods(daily, requests)


def request_pairs(per_request_daily: DataFrame) -> DataFrame:
    """Counts per (request_id, staff, department) over each request's period."""
    return per_request_daily.groupBy("request_id", "staff", "department").agg(F.sum("n").alias("n"))


def request_pairs_of(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Counts per (request, staff, department), materialised once.

    The rows are reduced to daily counts in one pass and checkpointed; the
    per-request counts derived from them are checkpointed as well, because the
    report reads them in several branches.  Both tables are small (days,
    staff and departments), whatever the size of the ledger.
    """
    daily = stable(daily_pairs(rows))
    return stable(request_pairs(request_daily(daily, accepted)))
