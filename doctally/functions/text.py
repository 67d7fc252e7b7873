"""Plain text helpers shared by the other expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits and their ASCII counterparts, in order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Unicode white space at either end of a text (ideographic space included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def blank_to_null(c: Column) -> Column:
    """Null for the empty string, the value otherwise; white space is a value."""
    return F.when(c != F.lit(""), c)


def strip_space(c: Column) -> Column:
    """Remove Unicode white space from both ends, keeping inner spaces."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def without_space(c: Column) -> Column:
    """Remove all Unicode white space, inner spaces included."""
    return F.regexp_replace(c, r"(?U)\s+", "")


def fullwidth_digits_to_ascii(c: Column) -> Column:
    """Translate the full-width digits ０ to ９ into ASCII digits."""
    return F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS)


def is_blank_text(c: Column) -> Column:
    """True when the text is empty or holds only Unicode white space."""
    return c.rlike(r"(?U)^\s*$")
