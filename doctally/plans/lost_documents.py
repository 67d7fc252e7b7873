"""Documents that reports miss or date wrongly, and how long finished ones took."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.functions import safe_date, utc_day, without_space
from doctally.functions.text import fullwidth_digits_to_ascii
from doctally.layout import MERGE_KEY
from doctally.operators.merge import is_complete, keep_first_per_key
from doctally.plans import inputs
from doctally.plans.merge import candidates, merge_ledger
from doctally.session import stable
from doctally.sources.uploads import named_list_rows, normalize_handovers

_DOCUMENT = ("patient_id", "document_name", "department", "doctor")
#: A document's key without the doctor, which some sheets don't name.
_KEY_WITHOUT_DOCTOR = MERGE_KEY[:-1]
#: The parts of a key that may be the only difference, with their columns.
_PARTS = {
    "received_date": ("received_date", "received_raw"),
    "document_name": ("document_name",),
    "department": ("department",),
    "doctor": ("doctor",),
}


class DateForm(NamedTuple):
    """A way to write dates: a pattern with groups for year, month and day, and the year before year 1."""

    pattern: str
    year_zero: int = 0


_YEAR, _ERA_YEAR, _PART = "([0-9]{4})", "(元|0?[1-9]|[1-9][0-9])", "([0-9]{1,2})"
#: Dotted, written-out and compact dates, and years of the Reiwa era (year 1, also written 元, is 2019).
DATE_FORMS = (
    DateForm(rf"{_YEAR}\.{_PART}\.{_PART}"),
    DateForm(f"{_YEAR}年{_PART}月{_PART}日"),
    DateForm("([0-9]{4})([0-9]{2})([0-9]{2})"),
    DateForm(f"令和{_ERA_YEAR}年{_PART}月{_PART}日", 2018),
    DateForm(rf"R{_ERA_YEAR}\.{_PART}\.{_PART}", 2018),
)


def read_date(text: Column, forms: Sequence[DateForm] = DATE_FORMS) -> Column:
    """The date that the whole text names in the first of ``forms`` that gives one, else null.

    White space is ignored and full-width digits count as digits.
    """
    plain = fullwidth_digits_to_ascii(without_space(text))

    def named(form: DateForm) -> Column:
        whole = rf"\A{form.pattern}\z"
        year, month, day = (F.regexp_extract(plain, whole, i) for i in (1, 2, 3))
        number = F.when(year == "元", F.lit(1)).otherwise(year.try_cast("int")) + form.year_zero
        written = F.concat_ws("-", F.lpad(number.cast("string"), 4, "0"), month, day)
        return F.when(plain.rlike(whole) & (number > 0), safe_date(written))

    return F.coalesce(*map(named, forms))


def recovered_dates(spark: SparkSession, base: str, forms: Sequence[DateForm] = DATE_FORMS) -> DataFrame:
    """Merged documents whose received date is no slash date, with the date read in other forms.

    Period reports leave these documents out.  ``repeats`` marks those that
    the ledger also holds under a readable, or equally recovered, date: they
    would be counted twice once their date is corrected.
    """
    merged = merge_ledger(spark, base).select("received_date", "received_raw", *_DOCUMENT)
    dated = merged.withColumn("recovered_date", F.when(F.col("received_raw").isNotNull(), read_date(F.col("received_raw"), forms)))
    day = F.coalesce("received_date", "recovered_date")
    # Texts without a date stay apart, so that they don't gather in one group.
    same = Window.partitionBy(day, F.when(day.isNull(), F.col("received_raw")), *_DOCUMENT)
    counted = dated.withColumn("copies", F.count(F.lit(1)).over(same)).where(F.col("received_raw").isNotNull())
    repeats = F.col("recovered_date").isNotNull() & (F.col("copies") > 1)
    return counted.select("received_raw", *_DOCUMENT, "recovered_date", repeats.alias("repeats"))


def stranded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Complete documents of lists rejected for their header that the merged ledger lacks.

    The columns of such a list are found by name.  Documents are compared
    without the doctor, whom not every layout names.
    """
    rows = named_list_rows(inputs.sheet_files(spark, base), inputs.sheet_rows(spark, base)).where(is_complete())
    first = keep_first_per_key(rows, _KEY_WITHOUT_DOCTOR, ("source_file", "row_no"))
    key = F.struct(*_KEY_WITHOUT_DOCTOR).alias("key")
    known = candidates(spark, base, distinct=False).where(is_complete()).select(key).distinct()
    return first.withColumn("key", key).join(known, "key", "left_anti").select(
        *_KEY_WITHOUT_DOCTOR, "staff", "request_date", "request_raw", "source_file", "row_no"
    )


def staff_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Per staff member: documents, how many were handed over, and the median and 90th percentile of days that took.

    The first hand-over on or after the received day counts.  Days are counted
    per staff member before they are ranked, so a busy one is a few rows.
    """
    key = F.struct("received_date", *_DOCUMENT).alias("key")
    documents = merge_ledger(spark, base).where("received_date is not null").select(key, "received_date", "staff")
    log = normalize_handovers(inputs.handovers(spark, base)).withColumn("day", utc_day(F.col("handed_over_at")))
    first = log.where("day >= received_date").groupBy(key).agg(F.min("day").alias("day"))
    taken = documents.join(first, "key", "left").select("staff", F.datediff("day", "received_date").alias("days"))
    counts = taken.groupBy("staff", "days").agg(F.count(F.lit(1)).alias("n"), F.count("days").alias("done"))
    per_staff = Window.partitionBy("staff")
    ranked = counts.withColumns({
        "total": F.sum("done").over(per_staff),
        "reached": F.sum("done").over(per_staff.orderBy("days")),
    })

    def days_for(tenths: int) -> Column:
        return F.min(F.when(F.col("reached") * 10 >= F.col("total") * tenths, F.col("days")))

    return ranked.groupBy("staff").agg(
        F.sum("n").alias("documents"), F.sum("done").alias("handed_over"),
        days_for(5).alias("median_days"), days_for(9).alias("p90_days"),
    )


def uncounted_handovers(spark: SparkSession, base: str) -> DataFrame:
    """Hand-over entries whose document the merged ledger lacks, with what keeps it out.

    ``incomplete``: the document is known, but lacks a staff member or request
    date.  ``field``: the ledger has a document of the patient that differs in
    one field only; ``fields`` names each field for which there is one.

    Documents are joined on each set of all fields but one, so no two
    documents of a patient are compared.
    """
    key = F.struct(*MERGE_KEY).alias("key")
    known = candidates(spark, base, distinct=False).groupBy(*MERGE_KEY).agg(F.max(is_complete()).alias("complete"))
    known = stable(known)
    log = normalize_handovers(inputs.handovers(spark, base)).select("handover_id", *MERGE_KEY)
    entries = log.withColumn("key", key).join(known.select(key, "complete"), "key", "left")
    missing = stable(entries.where(~F.coalesce("complete", F.lit(False))).drop("key"))

    def all_but_one(df: DataFrame, *keep: str) -> DataFrame:
        return df.where("patient_id is not null").select(*keep, F.explode(F.array(*(
            F.struct(F.lit(part).alias("part"), *(
                (F.lit(None).cast(df.schema[c].dataType) if c in columns else F.col(c)).alias(c) for c in MERGE_KEY
            ))
            for part, columns in _PARTS.items()
        ))).alias("rest"))

    near = all_but_one(missing.where("complete is null"), "handover_id")
    near = near.join(all_but_one(known.where("complete")).distinct(), "rest", "left_semi")
    near = near.groupBy("handover_id").agg(F.collect_set("rest.part").alias("found"))
    fields = F.filter(F.array(*map(F.lit, _PARTS)), lambda part: F.array_contains("found", part))
    cause = F.when(F.col("complete").isNotNull(), "incomplete").when(F.col("found").isNotNull(), "field").otherwise("unknown")
    return missing.join(near, "handover_id", "left").select(
        "handover_id", cause.alias("cause"), F.coalesce(fields, F.array().cast("array<string>")).alias("fields")
    )
