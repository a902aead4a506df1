"""Jobs over tables that grow, are empty, or hold long fields and line breaks."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from blotter.plans import forecasting, ingest, mining, reports
from blotter.schema import RAW_COLUMNS
from blotter.sources import stage_counts
from blotter.sources.csv_lines import parse_report_lines, read_incident_csv
from blotter.streaming import jobs
from tests.conftest import data_dir


def offences(spark, rows):
    """Raw offence rows made up for the test: (incident, category, date, time, district)."""
    full = [(i, c, "text", "Monday", d, t, p, "NONE", "A ST", "1.5", "2", "(2, 1.5)", f"{i}-{n}")
            for n, (i, c, d, t, p) in enumerate(rows)]
    return spark.createDataFrame(full, "incident_num bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[1:]))


def test_fields_of_any_length_parse(spark):
    long = '"' + "a,\"\"" * 250_000 + '"'
    line = ",".join(["7", "ARSON", long] + ["x"] * 10)
    lines = spark.createDataFrame([("f", 2, line)], "file_name string, line_no bigint, line string")
    row = parse_report_lines(lines).first()
    assert row.good and row.fields[2] == 'a,"' * 250_000


def test_bad_csv_records_are_kept_apart(spark, out_dir):
    path = f"{out_dir}/export.csv"
    good = ",".join(["7"] + ["x"] * 12)
    with open(path, "w") as file:
        file.write("\n".join([",".join("abcdefghijklm"), good, "8,short", good + ",extra", "word" + good[1:]]))
    records = read_incident_csv(spark, path).collect()
    assert len(records) == 4 and sum(r.bad_record is None for r in records) == 1


def test_staged_text_comes_back_unchanged(spark, out_dir):
    values = ['a\nb', 'a\rb', 'say "x"', 'back\\slash', ' edge ', 'plain']
    counts = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "category string, n bigint")
    staged = stage_counts(counts, "staged_text", f"{out_dir}/staged")
    assert sorted(map(tuple, staged.collect())) == sorted((v, i) for i, v in enumerate(values))


def test_results_follow_the_table_and_sources_stay_apart(spark, out_dir):
    row = (1, "ARSON", "11/05/2016", "10:15", "PARK")
    for name in "ab":
        offences(spark, [row]).write.parquet(f"{out_dir}/{name}/offence_reports.parquet")
    first = reports.monthly_category_report(spark, f"{out_dir}/a", out_dir)
    reports.monthly_category_report(spark, f"{out_dir}/b", out_dir)
    assert first.count() == 1
    assert reports.period_totals(spark, f"{out_dir}/a", out_dir).first().year_n == 1
    offences(spark, [row] * 2).write.mode("append").parquet(f"{out_dir}/a/offence_reports.parquet")
    assert reports.period_totals(spark, f"{out_dir}/a", out_dir).first().year_n == 3


def test_scoring_uses_the_saved_model_after_an_append(spark, out_dir, monkeypatch):
    source = f"{out_dir}/a"
    offences(spark, [(i, "ARSON", f"01/0{i}/2012", "10:15", "PARK") for i in range(1, 5)]).write.parquet(
        f"{source}/offence_reports.parquet")
    forecasting.train_count_model(spark, source, out_dir)
    offences(spark, [(9, "ARSON", "01/09/2012", "10:15", "PARK")]).write.mode("append").parquet(
        f"{source}/offence_reports.parquet")
    monkeypatch.setattr(forecasting, "_train", None)
    assert forecasting.forecast_district_counts(spark, f"file://{source}", out_dir).count() == 30


@pytest.fixture
def empty_source(spark, out_dir):
    offences(spark, [(1, "A", "", "", "")]).where("false").write.parquet(f"{out_dir}/none/offence_reports.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/forecast_requests.parquet").write.parquet(
        f"{out_dir}/none/forecast_requests.parquet")
    return f"{out_dir}/none"


def test_empty_tables_give_results(spark, out_dir, empty_source):
    assert forecasting.train_count_model(spark, empty_source, out_dir).count() == 0
    assert forecasting.forecast_district_counts(spark, empty_source, out_dir).count() == 0
    assert forecasting.alarming_district_forecast(spark, empty_source, out_dir).count() == 0
    assert forecasting.forecast_accuracy_by_district(spark, empty_source, out_dir).count() == 0
    asked = spark.read.parquet(f"{empty_source}/forecast_requests.parquet").count()
    assert forecasting.forecast_lookup(spark, empty_source, out_dir).count() == asked
    assert [r.pct for r in forecasting.rolling_year_backtest(spark, empty_source, [2010]).collect()] == [None]
    assert mining.frequent_category_sets(spark, empty_source).count() == 0


def test_period_jobs_read_one_year_of_a_stored_table(spark, out_dir):
    source = data_dir("sf0.001")
    ingest.write_reports_by_year(spark, source, out_dir)
    [stored] = glob.glob(f"{out_dir}/offence_table_by_year/*/*")
    counts = reports.district_period_counts(spark, source, stored_table=stored)
    assert "PartitionFilters: [isnotnull(year" in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, counts.collect())) == sorted(map(str, reports.district_period_counts(spark, source).collect()))


def test_hours_start_on_the_hour_in_any_zone(spark, out_dir):
    offences(spark, [(1, "ARSON", "11/05/2016", "10:15", "PARK")]).write.parquet(f"{out_dir}/a/offence_reports.parquet")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        [row] = jobs.stream_hourly_district_windows(spark, f"{out_dir}/a", out_dir).select(
            F.date_format("window_start", "HH:mm").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.at == "10:00"
