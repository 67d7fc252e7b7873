"""Comma lists of staff and departments, as report requests store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctally.functions.text import strip_space


def roster_array(c: Column) -> Column:
    """Ordered items of a comma list, each stripped of Unicode white space.

    ``""`` gives no items; empty pieces and repeats are kept.  Null stays null.
    """
    pieces = F.split(c, ",")
    items = F.transform(pieces, strip_space)
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(items)
