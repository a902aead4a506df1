"""Counts, rates, class shares and correlations over the cleaned table.

Counts named ``n`` count rows whose category is not NULL unless the docstring
says otherwise, so a NULL-category group keeps its key and reports 0. Every
grouping keeps NULL keys as their own group. All aggregates here are
decomposable, so Spark combines them map-side before the shuffle; a key that
holds a large share of rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import month_label, pearson
from blotter.operators.filters import drop_singletons, filter_values
from blotter.schema import UNRESOLVED


def _n() -> F.Column:
    return F.count("category").alias("n")


def counts_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with a non-NULL category per group of ``keys``, as ``n``."""
    return df.groupBy(*keys).agg(_n())


def monthly_category_counts(df: DataFrame) -> DataFrame:
    """(month, category, n) with all years pooled."""
    return counts_by(df, "month", "category")


def monthly_category_report(df: DataFrame) -> DataFrame:
    """(month_name, category, n), ordered by month number, then category."""
    return (monthly_category_counts(df)
            .orderBy("month", "category")
            .select(month_label("month").alias("month_name"), "category", "n"))


def monthly_counts(df: DataFrame) -> DataFrame:
    """(month, n) with all years pooled."""
    return counts_by(df, "month")


def hourly_counts(df: DataFrame) -> DataFrame:
    """(hour, n) over the whole history."""
    return counts_by(df, "hour")


def yearly_category_counts(df: DataFrame) -> DataFrame:
    """(year, category, n)."""
    return counts_by(df, "year", "category")


def weekday_hour_counts(df: DataFrame) -> DataFrame:
    """(day_of_week, hour, n); the weekday is taken as delivered."""
    return counts_by(df, "day_of_week", "hour")


def category_counts(df: DataFrame) -> DataFrame:
    """(category, n) counting every row, so the counts sum to the row count."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def district_resolution_counts(df: DataFrame) -> DataFrame:
    """(district, resolution, n) counting every row."""
    return df.groupBy("district", "resolution").agg(F.count(F.lit(1)).alias("n"))


def incident_weights(df: DataFrame) -> DataFrame:
    """Map weight: rows per (incident_id, district, year, x, y)."""
    return (df.groupBy("incident_id", "district", "year", "x", "y")
              .agg(F.count(F.lit(1)).alias("weight")))


def resolution_points(df: DataFrame) -> DataFrame:
    """Distinct (incident_id, district, year, resolution, x, y) map points."""
    return df.select("incident_id", "district", "year", "resolution", "x", "y").distinct()


def district_addresses(df: DataFrame) -> DataFrame:
    """Distinct (district, address) pairs."""
    return df.select("district", "address").distinct()


def address_counts(df: DataFrame) -> DataFrame:
    """(district, address, n)."""
    return counts_by(df, "district", "address")


def repeat_address_totals(df: DataFrame,
                          districts: Sequence[str] = ("NORTHERN", "SOUTHERN", "CENTRAL"),
                          keep_singletons: bool = False) -> DataFrame:
    """Per listed district: addresses whose count is not 1, and their offence total."""
    counts = address_counts(filter_values(df, "district", include=districts))
    if not keep_singletons:
        counts = drop_singletons(counts)
    return (counts.groupBy("district")
                  .agg(F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("n")))


def address_correlation(df: DataFrame,
                        districts: Sequence[str] = ("NORTHERN", "SOUTHERN", "CENTRAL")) -> DataFrame:
    """Pearson r of repeat addresses against their offence totals, one row."""
    return repeat_address_totals(df, districts).agg(pearson("addresses", "n").alias("r"))


def _resolved(unresolved: Sequence[str]) -> F.Column:
    res = F.col("resolution")
    return F.count_if(res.isNotNull() & ~res.isin(*unresolved))


def resolution_rate(df: DataFrame, unresolved: Sequence[str] = (UNRESOLVED,),
                    min_resolved: int = 2) -> DataFrame:
    """Per district: resolved, total and pct = resolved / total * 100, highest first.

    Both counts skip NULL resolutions; only the exact unresolved values count
    as unresolved. Districts with fewer than ``min_resolved`` resolved rows
    are left out.
    """
    return (df.where(F.col("district").isNotNull())
              .groupBy("district")
              .agg(_resolved(unresolved).alias("resolved"), F.count("resolution").alias("total"))
              .where(F.col("resolved") >= min_resolved)
              .select("district", "resolved", "total",
                      (F.col("resolved") / F.col("total") * 100).alias("pct"))
              .orderBy(F.desc("pct"), "district"))


def resolution_correlation(df: DataFrame, unresolved: Sequence[str] = (UNRESOLVED,)) -> DataFrame:
    """Pearson r of resolved against total over the districts of ``resolution_rate``."""
    return resolution_rate(df, unresolved).agg(pearson("resolved", "total").alias("r"))


def monthly_resolution_rate(df: DataFrame, unresolved: Sequence[str] = (UNRESOLVED,)) -> DataFrame:
    """Per (year, month, district): resolved, total and pct, for trend charts."""
    return (df.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                     & F.col("district").isNotNull())
              .groupBy("year", "month", "district")
              .agg(_resolved(unresolved).alias("resolved"), F.count("resolution").alias("total"))
              .where(F.col("total") >= 1)
              .select("year", "month", "district", "resolved", "total",
                      (F.col("resolved") / F.col("total") * 100).alias("pct")))


def class_flags(classes: DataFrame) -> DataFrame:
    """One row per listed category with ``is_blue`` and ``is_white`` flags."""
    name = F.col("class_name")
    return (classes.groupBy("category")
                   .agg(F.max(name == F.lit("blue")).alias("is_blue"),
                        F.max(name == F.lit("white")).alias("is_white")))


def class_counts(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Per (year, district): total, blue and white offence counts.

    A category can be in both classes and unlisted categories are in neither,
    so blue + white can exceed total. Rows are first reduced to counts per
    (year, district, category), which is small, and only those counts meet the
    class table.
    """
    per_category = df.groupBy("year", "district", "category").agg(_n())
    flagged = per_category.join(class_flags(classes), "category", "left")
    return (flagged.groupBy("year", "district")
                   .agg(F.sum("n").alias("total"),
                        F.coalesce(F.sum(F.when(F.col("is_blue"), F.col("n"))), F.lit(0)).alias("blue"),
                        F.coalesce(F.sum(F.when(F.col("is_white"), F.col("n"))), F.lit(0)).alias("white")))


def class_shares(df: DataFrame, classes: DataFrame) -> DataFrame:
    """white_pct and blue_pct per (year, district) where both classes occur, by year."""
    counts = class_counts(df, classes)
    return (counts.where(F.col("year").isNotNull() & F.col("district").isNotNull()
                         & (F.col("blue") >= 1) & (F.col("white") >= 1))
                  .select("year", "district",
                          (F.col("white") / F.col("total") * 100).alias("white_pct"),
                          (F.col("blue") / F.col("total") * 100).alias("blue_pct"))
                  .orderBy("year", "district"))


def class_yearly_peaks(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Per year, the largest single-district white and blue counts (may differ in district)."""
    counts = class_counts(df, classes)
    return (counts.where(F.col("year").isNotNull())
                  .groupBy("year")
                  .agg(F.max("white").alias("white_peak"), F.max("blue").alias("blue_peak"))
                  .where((F.col("white_peak") >= 1) & (F.col("blue_peak") >= 1)))


def district_year_trend(df: DataFrame) -> DataFrame:
    """Per (district, year): offences n, the previous year's n and the change from it.

    The previous year is the district's preceding year present in the data;
    a district's first year has NULL change. The window runs over one
    district's years, so its size is bounded by the calendar.
    """
    from pyspark.sql import Window

    counts = (df.where(F.col("district").isNotNull() & F.col("year").isNotNull())
                .groupBy("district", "year").agg(_n()))
    prev = F.lag("n").over(Window.partitionBy("district").orderBy("year"))
    return (counts.withColumn("prev_n", prev)
                  .select("district", "year", "n", "prev_n",
                          (F.col("n") - F.col("prev_n")).alias("change"),
                          F.try_divide((F.col("n") - F.col("prev_n")) * 100, F.col("prev_n").cast("double"))
                          .alias("pct_change")))


def chronic_addresses(df: DataFrame, min_days: int = 10) -> DataFrame:
    """Addresses with offences on at least ``min_days`` distinct days, busiest first.

    Tells places with steady offending apart from places with one large
    incident. The distinct-day count aggregates (address, day) pairs first, so
    a hot address costs at most one row per day and task.
    """
    per_day = (df.where(F.col("district").isNotNull() & F.col("address").isNotNull()
                        & F.col("incident_date").isNotNull())
                 .groupBy("district", "address", "incident_date")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_day.groupBy("district", "address")
                   .agg(F.count(F.lit(1)).alias("days"), F.sum("_rows").alias("n"))
                   .where(F.col("days") >= min_days)
                   .orderBy(F.desc("days"), F.desc("n"), "district", "address"))


def district_weekday_hour_grid(df: DataFrame) -> DataFrame:
    """(district, day_of_week, hour, n, share): each district's offences by weekday and hour.

    share is the cell's part of the district's offences, so districts of very
    different size can be compared on one scale. Rows with a NULL district,
    weekday or hour, or an hour outside 0..23, are left out. The district
    total is a window over the grid cells, at most 168 per district.
    """
    from pyspark.sql import Window

    cells = (df.where(F.col("district").isNotNull() & F.col("day_of_week").isNotNull()
                      & F.col("hour").between(0, 23))
               .groupBy("district", "day_of_week", "hour").agg(_n()))
    total = F.sum("n").over(Window.partitionBy("district"))
    return cells.select("district", "day_of_week", "hour", "n",
                        F.try_divide(F.col("n"), total.cast("double")).alias("share"))


def resolution_outcome_mix(df: DataFrame) -> DataFrame:
    """(year, category, resolution, n, share): how outcomes split within each category and year.

    Rows with a NULL year, category or resolution are left out. share is the
    outcome's part of the (year, category) rows; the window runs over the
    outcomes of one pair, so its size is bounded by the number of outcomes.
    """
    from pyspark.sql import Window

    counts = (df.where(F.col("year").isNotNull() & F.col("category").isNotNull()
                       & F.col("resolution").isNotNull())
                .groupBy("year", "category", "resolution").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("year", "category"))
    return counts.select("year", "category", "resolution", "n",
                         F.try_divide(F.col("n"), total.cast("double")).alias("share"))


def incident_size_profile(df: DataFrame) -> DataFrame:
    """Per (district, year, offences): incidents with so many offence rows there, and their share.

    Rows without an incident are left out. The window runs over the distinct
    sizes of one district and year.
    """
    from pyspark.sql import Window

    sizes = (df.where(F.col("incident_id").isNotNull()).groupBy("district", "year", "incident_id")
               .agg(F.count(F.lit(1)).alias("offences")))
    profile = sizes.groupBy("district", "year", "offences").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("district", "year"))
    return profile.withColumn("pct", F.col("incidents") / total * 100)


def unusual_district_days(daily: DataFrame, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Days whose count lies over ``limit`` standard deviations above the ``days`` days before.

    ``daily`` holds (district, incident_date, n). Days without a row count as
    zero: they add nothing to the sums below, and are never high themselves.
    """
    from pyspark.sql import Window

    district = Window.partitionBy("district")
    before = district.orderBy(F.unix_date("incident_date")).rangeBetween(-days, -1)
    total, squares = F.coalesce(F.sum("n").over(before), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))
    return (daily.where(F.col("district").isNotNull())
            .withColumn("age", F.date_diff("incident_date", F.min("incident_date").over(district)))
            .withColumn("expected", total / days)
            .withColumn("spread", F.sqrt(days * squares - total * total) / days)
            .where((F.col("age") >= days) & (F.col("spread") > 0))
            .withColumn("score", (F.col("n") - F.col("expected")) / F.col("spread"))
            .where(F.col("score") > limit)
            .select("district", "incident_date", "n", "expected", "score"))
