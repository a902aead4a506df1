"""Per-group top-k reports that keep ties.

Ranking uses ``dense_rank`` over the group, filtered to ``<= k``. Spark plans
that filter as a partial window group limit before the shuffle, so each task
sends only its top ranks per group onward, which keeps a hot group cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import month_label
from blotter.operators.filters import drop_singletons, filter_values
from blotter.operators.summaries import address_counts, counts_by, weekday_hour_counts
from blotter.schema import CATCH_ALL_CATEGORY


def top_k_per_group(counts: DataFrame, by: Sequence[str], measure: str = "n", k: int = 3) -> DataFrame:
    """Rows whose ``measure`` is among the k highest distinct values of their group.

    Ties are all kept, so a group can give more than k rows. NULL group keys
    form one group.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(measure))
    return (counts.withColumn("_rank", F.dense_rank().over(w))
                  .where(F.col("_rank") <= k)
                  .drop("_rank"))


def district_category_counts(df: DataFrame) -> DataFrame:
    return counts_by(df, "district", "category")


def hour_category_counts(df: DataFrame) -> DataFrame:
    return counts_by(df, "hour", "category")


def rank_district_categories(counts: DataFrame, k: int = 3, keep_singletons: bool = False) -> DataFrame:
    """Top k categories per district from (district, category, n) counts.

    Groups of exactly one offence are dropped before ranking unless
    ``keep_singletons``; groups with n = 0 stay.
    """
    if not keep_singletons:
        counts = drop_singletons(counts)
    return top_k_per_group(counts, ["district"], "n", k).select("district", "category", "n")


def top_categories_by_district(df: DataFrame, k: int = 3, keep_singletons: bool = False) -> DataFrame:
    return rank_district_categories(district_category_counts(df), k, keep_singletons)


def rank_hour_categories(counts: DataFrame, k: int = 3) -> DataFrame:
    return top_k_per_group(counts, ["hour"], "n", k).select("hour", "category", "n")


def top_categories_by_hour(df: DataFrame, k: int = 3) -> DataFrame:
    return rank_hour_categories(hour_category_counts(df), k)


def rank_month_categories(counts: DataFrame, k: int = 3) -> DataFrame:
    """Top k categories per month from (month, category, n), labelled by month name."""
    return (top_k_per_group(counts, ["month"], "n", k)
            .select(month_label("month").alias("month_name"), "category", "n"))


def top_categories_by_month(df: DataFrame, k: int = 3) -> DataFrame:
    return rank_month_categories(counts_by(df, "month", "category"), k)


def peak_hour_by_weekday(df: DataFrame) -> DataFrame:
    """The busiest hour or hours of each weekday; a NULL hour stays a candidate."""
    counts = weekday_hour_counts(df).where(F.col("day_of_week").isNotNull())
    return top_k_per_group(counts, ["day_of_week"], "n", 1).select("day_of_week", "hour", "n")


def dominant_category(df: DataFrame, exclude: Sequence[str] = (CATCH_ALL_CATEGORY,)) -> DataFrame:
    """The commonest category or categories per (hour, district), ordered by hour."""
    kept = filter_values(df, "category", exclude=exclude).where(
        F.col("hour").isNotNull() & F.col("district").isNotNull())
    counts = kept.groupBy("hour", "district", "category").agg(F.count(F.lit(1)).alias("n"))
    return (top_k_per_group(counts, ["hour", "district"], "n", 1)
            .select("hour", "district", "category", "n")
            .orderBy("hour", "district", "category"))


def top_addresses_by_district(df: DataFrame, k: int = 3) -> DataFrame:
    """Addresses with the k highest distinct counts per district, ties kept."""
    counts = address_counts(df).where(F.col("district").isNotNull() & F.col("address").isNotNull())
    return top_k_per_group(counts, ["district"], "n", k).select("district", "address", "n")
