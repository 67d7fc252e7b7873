"""Date text rules of the ledger.

Desks type dates as ``2024/05/01``, ``2024-05-01``, ``2024-05-01 09:30:00``,
``2024/5/1`` or as junk.  The ledger keeps a real ``DateType`` when the text
reads as a date and the normalised text otherwise, so that nothing typed is
lost and equal documents compare equal whatever the separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctally.functions.text import is_blank_text

# A year of four digits (not 0000), then month and day of one or two digits, slash-separated.
_SLASH_DATE = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
# The same with hyphens, as report bounds are written.
_DASH_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Exactly three parts when split on '-'.
_THREE_DASH_PARTS = r"\A([^-]*)-([^-]*)-([^-]*)\z"


def first_token(c: Column) -> Column:
    """The first white-space-separated token when the text holds an ASCII space, else the text."""
    return F.when(c.contains(" "), F.regexp_extract(c, r"(?U)\S+", 0)).otherwise(c)


def slash_three_parts(t: Column) -> Column:
    """A text of exactly three ``-`` parts rejoined with ``/``; anything else unchanged."""
    return F.when(t.contains("-"), F.regexp_replace(t, _THREE_DASH_PARTS, "$1/$2/$3")).otherwise(t)


def normalize_date_text(c: Column) -> Column:
    """First white-space token when the text holds an ASCII space, hyphens to slashes.

    A text with an ASCII space keeps only its first white-space-separated token
    (``""`` when there is none).  A token of exactly three ``-`` parts is
    rejoined with ``/``.  Everything else is returned unchanged, null included.
    """
    return F.regexp_replace(first_token(c), _THREE_DASH_PARTS, "$1/$2/$3")


def _guarded_date(text: Column, shape: str, pattern: str) -> Column:
    # The shape check rejects what the lenient parser would accept (three-digit
    # months, five-digit years); year 0 does not exist in the calendar used.
    # Only well-shaped text reaches the parser, which is slow on failures.
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_slash_date(text: Column) -> Column:
    """The date named by ``yyyy/m/d`` text, or null when it is malformed or does not exist."""
    return _guarded_date(text, _SLASH_DATE, "yyyy/M/d")


def parse_dash_date(text: Column) -> Column:
    """The date named by ``yyyy-m-d`` text, or null when it is malformed or does not exist."""
    return _guarded_date(text, _DASH_DATE, "yyyy-M-d")


def date_rule(c: Column) -> tuple[Column, Column]:
    """Split a date cell into ``(date, raw)``.

    Null, ``""`` and texts whose normalised form is empty give two nulls.  A
    readable date gives the date and a null raw text; anything else gives a null
    date and keeps the normalised text as raw, so junk dates stay visible and
    still satisfy a required-field check.
    """
    norm = F.nullif(normalize_date_text(c), F.lit(""))
    parsed = parse_slash_date(norm)
    raw = F.when(parsed.isNull(), norm)
    return parsed, raw


def date_labels(c: Column) -> tuple[Column, Column]:
    """File label ``YYYYMMDD`` and display label ``YYYY年MM月DD日`` of a date text.

    Null, empty or white-space-only text gives two empty labels.  Text that does
    not read as a date gives itself as display label and itself without ``/``
    as file label.
    """
    parsed = parse_slash_date(normalize_date_text(c))
    blank = c.isNull() | is_blank_text(c)
    file_label = (
        F.when(blank, F.lit(""))
        .when(parsed.isNotNull(), F.date_format(parsed, "yyyyMMdd"))
        .otherwise(F.regexp_replace(c, "/", ""))
    )
    display_label = (
        F.when(blank, F.lit(""))
        .when(parsed.isNotNull(), F.date_format(parsed, "yyyy年MM月dd日"))
        .otherwise(c)
    )
    return file_label, display_label


def slash_date_text(d: Column) -> Column:
    """Render a date as the ledger's ``YYYY/MM/DD`` text."""
    return F.date_format(d, "yyyy/MM/dd")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def safe_date(text: Column, pattern: str = "yyyy-M-d") -> Column:
    """The date that ``text`` names in the Spark datetime ``pattern``, or null when it does not parse."""
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
