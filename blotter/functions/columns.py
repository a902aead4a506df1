"""Scalar column expressions.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never call back into Python. They are written
to be safe with ANSI mode on: malformed text gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A date written month/day/year with one- or two-digit month and day.
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is an empty string."""
    return F.nullif(_col(c), F.lit(""))


def date_part(date_text: Column | str, index: int) -> Column:
    """Part ``index`` (0-based) of a '/'-separated date as an integer.

    There is no calendar check: ``02/30/2015`` gives 2, 30 and 2015. A missing
    part or one that is not an integer gives NULL.
    """
    return F.get(F.split(_col(date_text), "/"), F.lit(index)).try_cast("int")


def split_date_parts(date_text: Column | str) -> tuple[Column, Column, Column]:
    """(month, day, year) integer parts of a month/day/year date, without a calendar check."""
    return date_part(date_text, 0), date_part(date_text, 1), date_part(date_text, 2)


def parse_report_date(date_text: Column | str) -> Column:
    """A month/day/year date with optional zero padding; NULL unless it is real."""
    c = _col(date_text)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def hour_of_day(time_text: Column | str) -> Column:
    """The first two characters of the time as an integer, else NULL.

    ``'9:05'`` gives NULL and ``'24:00'`` gives 24, as the reports count them.
    """
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def to_number(text: Column | str) -> Column:
    """Text as a double, or NULL when it is not a decimal number."""
    c = _col(text)
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))


def month_label(month: Column | str) -> Column:
    """``Jan`` .. ``Dec`` for 1..12; any other month becomes its decimal text."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.coalesce(F.get(names, F.try_subtract(m, F.lit(1))), m.cast("string"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate, NULL when it is undefined.

    ``corr`` raises on a constant column with ANSI mode on; this form gives
    NULL for fewer than two rows or a constant measure instead.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))


def truncate_prediction(prediction: Column | str) -> Column:
    """A model prediction truncated toward zero, with no clamping."""
    return _col(prediction).cast("bigint")


def on_map(x: str = "x", y: str = "y") -> Column:
    """Whether longitude and latitude name a place on the map; false where one is missing."""
    return F.coalesce(F.col(x).between(-180, 180) & (F.col(y) > -90) & (F.col(y) < 90), F.lit(False))
