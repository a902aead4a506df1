"""Row filters shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_values(df: DataFrame, column: str, include: Sequence[str] | None = None,
                  exclude: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose ``column`` is in ``include`` and not in ``exclude``.

    Values are compared exactly; a NULL value fails both tests.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if include is not None:
        cond = cond & c.isin(*include)
    if exclude:
        cond = cond & ~c.isin(*exclude)
    return df.where(cond)


def filter_period(df: DataFrame, year: int, month: int | None = None, from_day: int | None = None) -> DataFrame:
    """Keep a year, one month of it, or that month from ``from_day`` to its end."""
    cond = F.col("year") == F.lit(year)
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
        if from_day is not None:
            cond = cond & (F.col("day") >= F.lit(from_day))
    return df.where(cond)


def drop_singletons(counts: DataFrame, column: str = "n") -> DataFrame:
    """Drop groups whose count is exactly one; groups with a count of zero stay."""
    return counts.where(F.col(column) != F.lit(1))
