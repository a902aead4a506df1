"""Sketch-based jobs: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import sketches
from blotter.plans.common import cleaned_reports


def approx_distinct_addresses_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct addresses per district."""
    return sketches.approx_distinct_addresses_by_district(cleaned_reports(spark, source_dir))


def approx_distinct_incidents_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct incidents per year."""
    return sketches.approx_distinct_incidents_by_year(cleaned_reports(spark, source_dir))


def approx_daily_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of daily counts per district."""
    return sketches.approx_daily_count_quantiles(cleaned_reports(spark, source_dir))


def approx_category_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories holding at least one percent of all rows."""
    return sketches.approx_category_heavy_hitters(cleaned_reports(spark, source_dir))


def approx_hot_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses holding an outsized share of rows (at least half a percent)."""
    return sketches.approx_hot_addresses(cleaned_reports(spark, source_dir))
