"""Forecast jobs: label series, model training and evaluation, scoring and lookups.

The training job saves the fitted pipeline under the output root, keyed by
the source folder; the scoring jobs load that saved model rather than refit
it, and train it first only when no model has been saved for that source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import forecast, resolution
from blotter.plans.common import cleaned_reports, json_dashboard
from blotter.plans.context import new_output, newest_output, state_dir
from blotter.plans.ingest import CLEANED_REPORTS_SQL
from blotter.sources import read_table
from blotter.sources.lineage import checkpoint
from blotter.sources.tables import mark_finished

FIRST_VALIDATION_YEAR = 2014
FORECAST_START = dt.date(2017, 1, 1)
FORECAST_DAYS = 30
BACKTEST_YEARS = range(2010, 2017)


def daily_district_counts(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """Offences per district and day, the label series of the forecast."""
    return forecast.daily_district_counts(cleaned_reports(spark, source_dir, stored_table))


def daily_counts_split(spark: SparkSession, source_dir: str,
                       first_validation_year: int = FIRST_VALIDATION_YEAR,
                       stored_table: str | None = None) -> DataFrame:
    """The daily series with each district-day marked 'train' or 'validation'."""
    return forecast.split_by_year(daily_district_counts(spark, source_dir, stored_table), first_validation_year)


def _split_rows(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    # The model makes many passes over its input; a reliable checkpoint keeps
    # them off the raw table and survives the loss of an executor.
    return checkpoint(daily_counts_split(spark, source_dir, stored_table=stored_table))


COUNT_MODEL = "models/count_model"


def _train(spark: SparkSession, source_dir: str, out_dir: str | None, stored_table: str | None = None):
    rows = _split_rows(spark, source_dir, stored_table)
    model = forecast.fit_count_model(rows.where(F.col("split") == F.lit("train")))
    if model is not None:
        path = new_output(spark, COUNT_MODEL, source_dir, out_dir)
        forecast.save_model(model, path)
        mark_finished(spark, path)
    return model, rows


def load_count_model(spark: SparkSession, source_dir: str, out_dir: str | None = None):
    """The saved count model of this source, trained and saved first if there is none.

    New rows in the table do not change it: ``train_count_model`` fits it anew.
    None if the source has no training rows.
    """
    saved = newest_output(spark, COUNT_MODEL, source_dir, out_dir)
    return forecast.load_model(saved) if saved else _train(spark, source_dir, out_dir)[0]


def train_count_model(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      stored_table: str | None = None) -> DataFrame:
    """Fit the count model on years before 2014, save it, and report accuracy per split."""
    model, rows = _train(spark, source_dir, out_dir, stored_table)
    return forecast.tolerance_accuracy(forecast.score(model, rows))


def district_level_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy per split of the district-mean forecast, the baseline for the model."""
    return forecast.district_level_accuracy(daily_counts_split(spark, source_dir))


def forecast_grid(spark: SparkSession, source_dir: str, start: dt.date = FORECAST_START,
                  days: int = FORECAST_DAYS, stored_table: str | None = None) -> DataFrame:
    """Every district with each day of the forecast window."""
    return forecast.forecast_grid(cleaned_reports(spark, source_dir, stored_table), start, days)


def forecast_district_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             stored_table: str | None = None) -> DataFrame:
    """Whole-number daily forecasts per district from the saved model; appended for the page."""
    model = load_count_model(spark, source_dir, out_dir)
    res = forecast.forecast_counts(model, forecast_grid(spark, source_dir, stored_table=stored_table))
    return json_dashboard(res, state_dir(spark, "forecast_page/district_counts", source_dir, out_dir))


def alarming_district_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               stored_table: str | None = None) -> DataFrame:
    """The district with the highest forecast on each day; appended for the page."""
    model = load_count_model(spark, source_dir, out_dir)
    res = forecast.alarming_district(model, forecast_grid(spark, source_dir, stored_table=stored_table))
    return json_dashboard(res, state_dir(spark, "forecast_page/alarming_district", source_dir, out_dir))


def forecast_lookup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the forecast page's requests in bulk from the saved model's forecasts."""
    requests = read_table(spark, source_dir, "forecast_requests")
    model = load_count_model(spark, source_dir, out_dir)
    grid = forecast_grid(spark, source_dir)
    return forecast.lookup_forecasts(requests, forecast.forecast_counts(model, grid),
                                     forecast.alarming_district(model, grid))


def resolution_likelihood(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          stored_table: str | None = None) -> DataFrame:
    """How likely each offence is to be resolved, by a model of the years before 2014, which is saved."""
    rows = resolution.resolution_rows(cleaned_reports(spark, source_dir, stored_table), FIRST_VALIDATION_YEAR)
    model, share = resolution.fit_resolution_model(rows)
    if model is not None:
        path = new_output(spark, "models/resolution", source_dir, out_dir)
        model.save(path)
        mark_finished(spark, path)
    return resolution.resolution_likelihood(rows, model, share)


def district_level_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district-day of the window forecast as the district's mean training count."""
    return forecast.district_level_forecast(daily_counts_split(spark, source_dir),
                                            forecast_grid(spark, source_dir))


def forecast_accuracy_by_district(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the saved count model per split and district."""
    model = load_count_model(spark, source_dir, out_dir)
    scored = forecast.score(model, _split_rows(spark, source_dir))
    return forecast.tolerance_accuracy(scored, ("split", "district"))


def rolling_year_backtest(spark: SparkSession, source_dir: str, years=BACKTEST_YEARS) -> DataFrame:
    """Refit the model on all years before y and score year y, for each y."""
    from concurrent.futures import ThreadPoolExecutor

    daily = checkpoint(daily_district_counts(spark, source_dir).withColumn("_year", F.year("incident_date")))

    def backtest(y: int) -> DataFrame:
        model = forecast.fit_count_model(daily.where(F.col("_year") < F.lit(y)))
        scored = forecast.score(model, daily.where(F.col("_year") == F.lit(y)))
        return (scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(forecast.within(3)).alias("hits"))
                      .select(F.lit(y).alias("year"), "n", "hits"))

    # The yearly fits are independent; submitting them from a few threads lets
    # their small Spark jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(backtest, list(years)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("year", "n", "hits", (F.try_divide("hits", "n") * 100).alias("pct"))


# Expected-result SQL (DuckDB) for the label series and the district-mean baseline.
_DAILY = CLEANED_REPORTS_SQL + """
, daily AS (
  SELECT district, incident_date, count(*) AS n,
         CASE WHEN year(incident_date) < 2014 THEN 'train' ELSE 'validation' END AS split
  FROM cleaned WHERE incident_date IS NOT NULL GROUP BY district, incident_date
)
"""
DAILY_DISTRICT_COUNTS_SQL = _DAILY + "SELECT district, incident_date, n FROM daily"
DAILY_COUNTS_SPLIT_SQL = _DAILY + "SELECT * FROM daily"
DISTRICT_LEVEL_ACCURACY_SQL = _DAILY + """
, means AS (SELECT district, avg(n) AS m FROM daily WHERE split = 'train' GROUP BY district)
SELECT split, count(*) AS n, count_if(abs(d.n - trunc(m.m)) <= 3) AS hits,
       count_if(abs(d.n - trunc(m.m)) <= 3) / count(*) * 100 AS pct
FROM daily d LEFT JOIN means m ON d.district IS NOT DISTINCT FROM m.district
GROUP BY split
"""
FORECAST_GRID_SQL = CLEANED_REPORTS_SQL + """
SELECT district, CAST(d AS DATE) AS forecast_date
FROM (SELECT DISTINCT district FROM cleaned WHERE district IS NOT NULL),
     range(DATE '2017-01-01', DATE '2017-01-31', INTERVAL 1 DAY) t(d)
"""
DISTRICT_LEVEL_FORECAST_SQL = _DAILY + """
, means AS (SELECT district, avg(n) AS m FROM daily WHERE split = 'train' GROUP BY district)
, grid AS (
  SELECT district, CAST(d AS DATE) AS forecast_date
  FROM (SELECT DISTINCT district FROM cleaned WHERE district IS NOT NULL),
       range(DATE '2017-01-01', DATE '2017-01-31', INTERVAL 1 DAY) t(d)
)
SELECT g.district, g.forecast_date, CAST(trunc(m.m) AS BIGINT) AS predicted
FROM grid g LEFT JOIN means m ON g.district = m.district
"""
