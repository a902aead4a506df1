"""The nightly run: clean the offences once and make every report from the stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import association, summaries
from blotter.plans import forecasting, mining, reports
from blotter.plans.common import cleaned_reports, offence_classes
from blotter.plans.offence_table import store_offences
from blotter.sources.lineage import computed_once

REPORTS = (
    reports.monthly_category_report,
    reports.top_categories_by_month,
    reports.top_categories_by_hour,
    reports.top_categories_by_district,
    reports.peak_hour_by_weekday,
    reports.dominant_category_by_hour_district,
    reports.district_resolution_counts,
    reports.resolution_rate_by_district,
    reports.collar_class_shares,
    reports.collar_yearly_peaks,
    mining.vehicle_theft_companions,
    mining.larceny_theft_companions,
    mining.category_pair_incidents,
    mining.top_category_dependencies,
    reports.period_totals,
    reports.headline_district,
    reports.headline_category,
)


def report_measures(name: str, report: DataFrame) -> DataFrame:
    """(report, labels, measure, value): one row for each number in each row of ``report``."""
    labels = [c for c, kind in report.dtypes if kind == "string" or c in ("hour", "year")]
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in report.columns if c not in labels]
    texts = F.array(*[F.col(c).cast("string") for c in labels]).cast("array<string>")
    return (report.select(F.lit(name).alias("report"), texts.alias("labels"), F.explode(F.array(*measures)).alias("m"))
            .select("report", "labels", "m.*"))


def shared_steps(spark: SparkSession, source_dir: str, stored_table: str) -> list[DataFrame]:
    """What more than one report or forecast works out from the stored table, as each of them writes it."""
    rows = cleaned_reports(spark, source_dir, stored_table)
    return [
        summaries.monthly_category_counts(rows),
        summaries.class_counts(rows, offence_classes(spark, source_dir)),
        association.incident_categories(rows),
        forecasting.forecast_grid(spark, source_dir, stored_table=stored_table),
    ]


def nightly_report_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned offences, write all reports and map layers, train the count model and publish its forecasts.

    The table is stored by year, so that reports on a period read that year
    alone. Returns the numbers of all reports in one table.
    """
    stored = store_offences(cleaned_reports(spark, source_dir), source_dir, out_dir, by_year=True)
    with computed_once(*shared_steps(spark, source_dir, stored)):
        made = [report_measures(report.__name__, report(spark, source_dir, out_dir, stored_table=stored)) for report in REPORTS]
        for job in (reports.incident_weights, reports.resolution_points, forecasting.train_count_model,
                    forecasting.forecast_district_counts, forecasting.alarming_district_forecast):
            job(spark, source_dir, out_dir, stored_table=stored)
    return reduce(DataFrame.unionByName, made)
