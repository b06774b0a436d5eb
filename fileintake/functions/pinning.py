"""Keeping expensive computed columns from being recomputed by pushed-down filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pinned_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add ``cols`` through a one-row generator.

    A later filter on these columns cannot be pushed below the generator.
    Pushed below a projection, the filter would have the column definitions
    substituted into it, so every nested reference to an expensive staged
    column (a trimmed field, a pattern match) would run again inside the
    filter.
    """
    row = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(row)))
