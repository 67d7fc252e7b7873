"""Canonical patient IDs.

Patient numbers arrive zero-padded, full-width, space-padded or with digit
group underscores.  All forms of one number must agree, so integer-like text is
rewritten as plain decimal digits; other IDs (``T-000123``) are kept as typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctally.functions.text import fullwidth_digits_to_ascii

# Optional sign, digits, single underscores only between digits.
_INTEGER_TEXT = r"\A[+-]?[0-9]+(_[0-9]+)*\z"
# Already canonical: ASCII digits without a leading zero (or a lone zero).
_PLAIN_INTEGER = r"\A(?:[1-9][0-9]*|0)\z"


def _compact(c: Column) -> Column:
    return F.regexp_replace(fullwidth_digits_to_ascii(c), r"(?U)\s+", "")


def is_integer_id(c: Column) -> Column:
    """True when the ID reads as an integer after width folding and space removal."""
    return F.coalesce(_compact(c).rlike(_INTEGER_TEXT), F.lit(False))


def is_plain_integer(c: Column) -> Column:
    """True for IDs already in canonical integer form, the common case."""
    return c.rlike(_PLAIN_INTEGER)


def compact_id(c: Column) -> Column:
    """The ID with full-width digits folded to ASCII and all Unicode white space removed."""
    return _compact(c)


def canonical_from_compact(c: Column, t: Column) -> Column:
    """Canonical ID of ``c`` given ``t = compact_id(c)``, for plans that compute ``t`` once."""
    digits = F.regexp_replace(F.regexp_replace(t, r"[+_-]", ""), r"\A0+(?=[0-9])", "")
    negative = t.startswith("-") & (digits != F.lit("0"))
    number = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).when(t.rlike(_INTEGER_TEXT), number).otherwise(c)


def canonical_patient_id(c: Column) -> Column:
    """Integer-like IDs as plain decimal text of any length; others unchanged; ``""`` to null.

    ``'007'`` gives ``'7'``, ``'１２３'`` gives ``'123'``, ``'+5'`` gives ``'5'``,
    ``'-0'`` gives ``'0'`` and ``'1_000'`` gives ``'1000'``.  No cast is used, so
    IDs longer than any numeric type stay exact.
    """
    t = _compact(c)
    digits = F.regexp_replace(F.regexp_replace(t, r"[+_-]", ""), r"\A0+(?=[0-9])", "")
    negative = t.startswith("-") & (digits != F.lit("0"))
    number = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).when(t.rlike(_INTEGER_TEXT), number).otherwise(c)
