"""Raw offence rows to the typed, cleaned table every analysis reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    blank_to_null,
    hour_of_day,
    parse_report_date,
    to_number,
)
from blotter.schema import RAW_COLUMNS, UNRESOLVED


def _blanked(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The raw columns with empty strings as NULL, each computed once."""
    cols = [F.col(n) if n == "incident_num" else blank_to_null(F.col(n)).alias(n) for n in RAW_COLUMNS]
    return raw.select(*[F.col(k) for k in keep], *cols)


def _swap(c, pairs):
    """Replace every occurrence of each single character by another (literal, no regex)."""
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def clean_reports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw offence rows; one output row per input row, repeats kept.

    Empty strings become NULL. Delimiters are replaced so that the text is safe
    in comma-delimited staging tables: '/' and ',' in categories become '-',
    '/' in addresses becomes '-', and ',' in descriptions and resolutions
    becomes ';'. Case and spaces are kept. The date is split into integer
    month, day and year parts without a calendar check, and parsed into a real
    date where it is one. ``keep`` names extra input columns to carry in front.

    The work runs in stages (blanks, then the date split, then the typed
    columns) so that each value is computed once per row; Spark keeps stages
    apart when merging them would repeat a costly expression.
    """
    k = [F.col(c) for c in keep]
    parts = _blanked(raw, keep).withColumn("_date", F.split(F.col("report_date"), "/"))

    def part(i: int):
        return F.get(F.col("_date"), F.lit(i)).try_cast("int")

    return sanitize_delimiters(parts.select(
        *k,
        F.col("incident_num").cast("bigint").alias("incident_id"),
        F.col("category"),
        F.col("descript").alias("description"),
        F.col("day_of_week"),
        parse_report_date(F.col("report_date")).alias("incident_date"),
        F.col("report_time").alias("time_of_day"),
        hour_of_day(F.col("report_time")).alias("hour"),
        F.col("pd_district").alias("district"),
        F.col("resolution"),
        F.col("address"),
        to_number(F.col("x")).alias("x"),
        to_number(F.col("y")).alias("y"),
        F.col("location"),
        F.col("pd_id").alias("offence_id"),
        part(0).alias("month"),
        part(1).alias("day"),
        part(2).alias("year"),
    ))


def sanitize_delimiters(df: DataFrame) -> DataFrame:
    """Make text columns of a cleaned table safe for comma-delimited files.

    Category: '/' and ',' become '-'. Address: '/' becomes '-'. Resolution
    and description: ',' becomes ';'. Every occurrence is replaced.
    """
    return df.withColumns({
        "category": _swap(F.col("category"), [("/", "-"), (",", "-")]),
        "address": _swap(F.col("address"), [("/", "-")]),
        "resolution": _swap(F.col("resolution"), [(",", ";")]),
        "description": _swap(F.col("description"), [(",", ";")]),
    })


def relabel_unresolved(df: DataFrame, old: str = UNRESOLVED, new: str = "NO RESOLUTION",
                       column: str = "resolution") -> DataFrame:
    """Replace a whole resolution value; substrings and other cases are left alone."""
    c = F.col(column)
    return df.withColumn(column, F.when(c == F.lit(old), F.lit(new)).otherwise(c))


def clean_for_export(raw: DataFrame) -> DataFrame:
    """The second cleaning, for the mapping tool.

    Empty strings become NULL, the whole value NONE becomes NO RESOLUTION, '/'
    becomes '-' in address and category (commas stay), and the date is parsed
    once, with year, month and day taken from the parsed date.
    """
    staged = _blanked(raw).withColumn("_date", parse_report_date(F.col("report_date")))
    return relabel_unresolved(staged.select(
        F.col("incident_num").cast("bigint").alias("incident_id"),
        _swap(F.col("category"), [("/", "-")]).alias("category"),
        F.col("descript").alias("description"),
        F.col("day_of_week"),
        F.col("_date").alias("incident_date"),
        F.col("report_time").alias("time_of_day"),
        F.col("pd_district").alias("district"),
        F.col("resolution"),
        _swap(F.col("address"), [("/", "-")]).alias("address"),
        to_number(F.col("x")).alias("x"),
        to_number(F.col("y")).alias("y"),
        F.col("location"),
        F.col("pd_id").alias("offence_id"),
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        F.dayofmonth("_date").alias("day"),
    ))
