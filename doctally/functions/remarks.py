"""Names written in parentheses inside remarks, such as ``代理受取(山田)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctally.functions.text import strip_space

# An ASCII '(' and the nearest following ')' with no line break between.
_PAIR = r"\(([^)\n]*)\)"


def paren_name(c: Column) -> Column:
    """Text inside the leftmost parenthesis pair, or null when there is no pair."""
    return F.when(c.rlike(_PAIR), F.regexp_extract(c, _PAIR, 1))


def remark_cleaned(c: Column) -> Column:
    """First word of the remark once every pair is removed; the whole text when there is no pair."""
    rest = strip_space(F.regexp_replace(c, _PAIR, ""))
    return F.when(c.rlike(_PAIR), F.regexp_extract(rest, r"(?U)\S+", 0)).otherwise(c)
