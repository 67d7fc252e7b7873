"""Per-cell hooks applied to whole tables by column position."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def transform_cells(
    df: DataFrame, fn: Callable[[int, Column], Column], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` by ``fn(position, column)``, positions counted from 1.

    All columns are rewritten in one ``select``, so Catalyst fuses them into
    one projection.  ``fn`` returns a Column; it may wrap a ``pandas_udf`` for
    logic that built-in functions cannot express.
    """
    wanted = {name: i + 1 for i, name in enumerate(columns)}
    out = [fn(wanted[c], F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    return df.select(*out)


def standardize(df: DataFrame) -> DataFrame:
    """Every column as a string, null as ``""``; nothing trimmed.

    A frame without columns stays a frame without columns.
    """
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
