"""Approximate summaries for questions where an exact pass costs too much at scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge map-side, so a hot key costs one
sketch per task. Heavy hitters take two passes: a frequent-items sketch
(Karp-Schenker-Papadimitriou, at most ``1/support`` counters per task) picks a
bounded candidate set, and an exact count runs only over rows whose value is
a candidate. The shuffle of the second pass is at most one row per candidate
and task, however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.forecast import daily_district_counts


def approx_distinct_by(df: DataFrame, key: str, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``column`` values per ``key``, leaving out NULLs of either."""
    return (df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .groupBy(key)
              .agg(F.approx_count_distinct(column, rsd).alias(alias)))


def approx_distinct_addresses_by_district(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    return approx_distinct_by(df, "district", "address", "addresses", rsd)


def approx_distinct_incidents_by_year(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    return approx_distinct_by(df, "year", "incident_id", "incidents", rsd)


def approx_daily_count_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: the number of days with rows, and the median and 90th percentile count."""
    daily = daily_district_counts(df).where(F.col("district").isNotNull())
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (daily.groupBy("district")
                 .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
                 .select("district", "days",
                         F.col("_q")[0].cast("bigint").alias("median_n"),
                         F.col("_q")[1].cast("bigint").alias("p90_n")))


def heavy_hitters(df: DataFrame, column: str, min_share: float,
                  candidate_share: float | None = None) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows: value, n_est, share.

    Candidates come from a frequent-items sketch with a support below
    ``min_share``, so every value at the threshold is among them. The sketch
    keeps at most ``1/support`` values, which bounds the broadcast candidate
    list; a second pass counts rows per candidate, with all other rows in one
    NULL group, so the counts are exact and the row total comes from the same
    aggregation.
    """
    support = candidate_share if candidate_share is not None else 0.8 * min_share
    candidates = (df.freqItems([column], support)
                    .select(F.explode(f"{column}_freqItems").alias(column))
                    .where(F.col(column).isNotNull())
                    .distinct()
                    .withColumn("_candidate", F.lit(True)))
    tagged = df.select(column).join(F.broadcast(candidates), column, "left")
    counts = (tagged.groupBy(F.when(F.col("_candidate"), F.col(column)).alias(column))
                    .agg(F.count(F.lit(1)).alias("n_est")))
    total = F.sum("n_est").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
                  .where(F.col(column).isNotNull()
                         & (F.col("n_est") >= F.lit(min_share * (1 - 1e-12)) * F.col("_total")))
                  .select(column, "n_est", (F.col("n_est") / F.col("_total")).alias("share")))


def approx_category_heavy_hitters(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Categories with at least ``min_share`` of all rows: category, n_est, share."""
    return heavy_hitters(df, "category", min_share)


def approx_hot_addresses(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Addresses holding at least ``min_share`` of all rows: address, n_est."""
    return heavy_hitters(df, "address", min_share).select("address", "n_est")
