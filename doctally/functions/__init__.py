"""Column expressions: every helper takes and returns a Spark ``Column``.

They compile to JVM expressions, so they run inside whole-stage codegen and
never ship rows to Python.
"""

from doctally.functions.dates import (
    date_labels,
    date_rule,
    normalize_date_text,
    parse_dash_date,
    parse_slash_date,
    safe_date,
    slash_date_text,
    utc_day,
)
from doctally.functions.ids import canonical_patient_id, is_integer_id
from doctally.functions.numbers import numeric_value
from doctally.functions.remarks import paren_name, remark_cleaned
from doctally.functions.rosters import roster_array
from doctally.functions.text import blank_to_null, fullwidth_digits_to_ascii, strip_space, without_space

__all__ = [
    "blank_to_null",
    "canonical_patient_id",
    "date_labels",
    "date_rule",
    "fullwidth_digits_to_ascii",
    "is_integer_id",
    "normalize_date_text",
    "numeric_value",
    "paren_name",
    "parse_dash_date",
    "parse_slash_date",
    "remark_cleaned",
    "roster_array",
    "safe_date",
    "slash_date_text",
    "strip_space",
    "utc_day",
    "without_space",
]
