"""The two-stage count model on a planted series, its persistence and its accuracy measure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.operators import forecast
from blotter.plans import forecasting
from tests.conftest import data_dir

DISTRICTS = [f"D{d}" for d in range(10)]
START = dt.date(2000, 1, 1)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up series: ten districts over 400 days with label 20 + 5 d + t % 3.
    rows = [(DISTRICTS[d], START + dt.timedelta(days=t), 20 + 5 * d + t % 3, "train")
            for d in range(10) for t in range(400)]
    return spark.createDataFrame(rows, "district string, incident_date date, n bigint, split string")


@pytest.fixture(scope="module")
def model(planted):
    return forecast.fit_count_model(planted)


def test_unseen_dates_get_district_means(spark, model):
    grid = spark.createDataFrame([(d, dt.date(2003, 1, 1)) for d in DISTRICTS],
                                 "district string, forecast_date date")
    scored = {r.district: r.prediction for r in forecast.score(model, grid, "forecast_date", None).collect()}
    for d, name in enumerate(DISTRICTS):
        assert abs(scored[name] - (20.9975 + 5 * d)) < 0.05
    alarming = forecast.alarming_district(model, grid).collect()
    assert [r.district for r in alarming] == ["D9"]


def test_saved_model_scores_the_same(spark, model, planted, out_dir):
    model.write().overwrite().save(f"{out_dir}/model")
    again = PipelineModel.load(f"{out_dir}/model")
    a = forecast.score(model, planted).select("district", "incident_date", "prediction")
    b = forecast.score(again, planted).select("district", "incident_date", "prediction")
    assert a.exceptAll(b).count() == 0


def test_tolerance_bounds(spark):
    # Truncated predictions 13 and 7 miss the label by exactly 3; 14 and 6 miss by 4.
    rows = [("s", 10, 13.9), ("s", 10, 7.0), ("s", 10, 14.0), ("s", 10, 6.99)]
    df = spark.createDataFrame(rows, "split string, n bigint, prediction double")
    r = forecast.tolerance_accuracy(df).first()
    assert (r.n, r.hits, r.pct) == (4, 2, 50.0)


def test_model_jobs_on_tables(spark, out_dir):
    source = data_dir("sf0.01")
    accuracy = {r.split: r for r in forecasting.train_count_model(spark, source, out_dir).collect()}
    baseline = {r.split: r for r in forecasting.district_level_accuracy(spark, source).collect()}
    assert accuracy["validation"].n == baseline["validation"].n
    assert accuracy["validation"].pct >= baseline["validation"].pct - 5
    by_district = forecasting.forecast_accuracy_by_district(spark, source, out_dir)
    sums = {r.split: r.hits for r in by_district.groupBy("split").agg(F.sum("hits").alias("hits")).collect()}
    assert sums == {k: v.hits for k, v in accuracy.items()}

    counts = forecasting.forecast_district_counts(spark, source, out_dir)
    means = {r.district: r.m for r in forecasting.daily_counts_split(spark, source)
             .where("split = 'train'").groupBy("district").agg(F.avg("n").alias("m")).collect()}
    rows = counts.collect()
    assert len(rows) == 30 * len({r.district for r in rows})
    assert all(abs(r.predicted - means[r.district]) <= 2 for r in rows)

    alarming = forecasting.alarming_district_forecast(spark, source, out_dir).collect()
    top = max(((d, m) for d, m in means.items() if d is not None), key=lambda kv: (kv[1], [-b for b in kv[0].encode()]))[0]
    assert len(alarming) == 30 and {r.district for r in alarming} == {top}


def test_lookup_answers_every_request(spark, out_dir):
    source = data_dir("odd")
    requests = spark.read.parquet(f"{source}/forecast_requests.parquet")
    answers = forecasting.forecast_lookup(spark, source, out_dir)
    assert answers.count() == requests.count()
    assert answers.select("request_id").distinct().count() == requests.count()
    counts = {(r.district, r.forecast_date): r.predicted
              for r in forecasting.forecast_district_counts(spark, source, out_dir).collect()}
    req = {r.request_id: r for r in requests.collect()}
    for a in answers.collect():
        r = req[a.request_id]
        if a.kind == "count":
            assert a.alarming_district is None
            assert a.predicted == counts.get((r.district, a.forecast_date))
        else:
            assert a.predicted is None


def test_backtest_beats_district_means(spark):
    source = data_dir("sf0.01")
    rows = {r.year: r for r in forecasting.rolling_year_backtest(spark, source).collect()}
    assert sorted(rows) == list(range(2010, 2017))
    daily = forecasting.daily_district_counts(spark, source).withColumn("y", F.year("incident_date"))
    for y, r in rows.items():
        scored = daily.where(F.col("y") == y)
        assert r.n == scored.count()
        means = (daily.where(F.col("y") < y).groupBy("district").agg(F.avg("n").alias("m")))
        base = (scored.join(means, scored.district.eqNullSafe(means.district), "left")
                .where(F.abs(F.col("n") - F.col("m").cast("bigint")) <= 3).count())
        assert r.pct >= base / r.n * 100 - 5
