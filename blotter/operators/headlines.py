"""Dashboard headlines for a reporting period.

A period is (year, month, from_day): the year, that month of it, and the
"week" running from ``from_day`` to the month's end. Every headline is one
pass over the year's rows with conditional counts, instead of one scan and a
join per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _flags(year: int, month: int, from_day: int):
    in_year = F.col("year") == F.lit(year)
    in_month = in_year & (F.col("month") == F.lit(month))
    in_week = in_month & (F.col("day") >= F.lit(from_day))
    return in_year, in_month, in_week


def _period_counts(df: DataFrame, year: int, month: int, from_day: int, *keys: str) -> DataFrame:
    _, in_month, in_week = _flags(year, month, from_day)
    cat = F.col("category").isNotNull()
    return (df.where(F.col("year") == F.lit(year))
              .groupBy(*keys)
              .agg(F.count_if(in_week & cat).alias("week_n"),
                   F.count_if(in_month & cat).alias("month_n"),
                   F.count("category").alias("year_n"),
                   F.count_if(in_week).alias("_week_rows")))


def period_totals(df: DataFrame, year: int = 2016, month: int = 11, from_day: int = 3) -> DataFrame:
    """One row of week, month and year totals, or none when the week has no rows."""
    return (_period_counts(df, year, month, from_day)
            .where(F.col("_week_rows") > 0)
            .select("week_n", "month_n", "year_n"))


def district_period_counts(df: DataFrame, year: int = 2016, month: int = 11,
                           from_day: int = 3) -> DataFrame:
    """District league table for the period, zeros kept, NULL district included."""
    return (_period_counts(df, year, month, from_day, "district")
            .select("district", "week_n", "month_n", "year_n"))


def headline_district(df: DataFrame, year: int = 2016, month: int = 11, from_day: int = 3) -> DataFrame:
    """The week's leading district with its month and year counts; ties by name."""
    return (_period_counts(df, year, month, from_day, "district")
            .where(F.col("district").isNotNull() & (F.col("_week_rows") > 0))
            .orderBy(F.desc("week_n"), F.desc("month_n"), F.desc("year_n"), F.asc("district"))
            .limit(1)
            .select("district", "week_n", "month_n", "year_n"))


def category_period_leaders(df: DataFrame, year: int = 2016, month: int = 11,
                            from_day: int = 3) -> DataFrame:
    """The leading category of the week, the month and the year, each on its own."""
    _, in_month, in_week = _flags(year, month, from_day)
    counts = (df.where((F.col("year") == F.lit(year)) & F.col("category").isNotNull())
                .groupBy("category")
                .agg(F.count_if(in_week).alias("week"),
                     F.count_if(in_month).alias("month"),
                     F.count(F.lit(1)).alias("year")))
    long = (counts.unpivot("category", ["week", "month", "year"], "period", "n")
                  .where(F.col("n") > 0))
    w = Window.partitionBy("period").orderBy(F.desc("n"), F.asc("category"))
    return (long.withColumn("_r", F.row_number().over(w))
                .where(F.col("_r") == 1)
                .select("period", "category", "n"))


def headline_category(leaders: DataFrame) -> DataFrame:
    """One row when the same category leads all three periods, otherwise none."""
    p = F.col("period")
    return (leaders.agg(F.count(F.lit(1)).alias("_periods"),
                        F.min("category").alias("category"),
                        F.max("category").alias("_last"),
                        F.max(F.when(p == "week", F.col("n"))).alias("week_n"),
                        F.max(F.when(p == "month", F.col("n"))).alias("month_n"),
                        F.max(F.when(p == "year", F.col("n"))).alias("year_n"))
                   .where((F.col("_periods") == 3) & (F.col("category") == F.col("_last")))
                   .select("category", "week_n", "month_n", "year_n"))
