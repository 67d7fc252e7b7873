"""Numbers typed as text, such as fee amounts in memos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctally.functions.text import fullwidth_digits_to_ascii, strip_space

_DIGITS = r"[0-9](?:_?[0-9])*"
# Optional sign; digits with an optional fraction, or a fraction alone; optional exponent.
_DECIMAL = rf"\A[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"
_SPECIAL = r"(?i)\A[+-]?(?:inf|infinity|nan)\z"


def numeric_value(c: Column) -> Column:
    """The text as a double when it is a decimal or special number, else null.

    Full-width digits are read as ASCII and surrounding white space is ignored.
    ``'5,500'``, ``'1d'`` and ``''`` are not numbers; ``'1e3'`` is 1000.0.
    """
    t = strip_space(fullwidth_digits_to_ascii(c))
    lowered = F.lower(t)
    special = (
        F.when(lowered.rlike(r"\A[+-]?nan\z"), F.lit(float("nan")))
        .when(lowered.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(_DECIMAL), F.regexp_replace(t, "_", "").try_cast("double"))
        .when(t.rlike(_SPECIAL), special)
    )
