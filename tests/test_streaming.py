"""Streaming jobs, fed in several files and restarted midway, end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators import association, forecast, headlines, ranking, summaries
from blotter.operators.cleaning import clean_reports
from blotter.schema import RAW_SCHEMA
from blotter.sources.csv_lines import ingest_lines
from blotter.streaming import jobs
from tests.conftest import data_dir

PARTS = 4


def split_table(source: str, table: str, target: str, parts: int = PARTS) -> list[str]:
    """Cut a table into files in arrival (row) order; return the file paths."""
    data = pq.read_table(f"{source}/{table}.parquet")
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arriving():
    """A source folder whose first half is present now and second half arrives later."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, live = os.path.join(base, "staging"), os.path.join(base, "live")
    for table in ("offence_reports", "report_lines"):
        paths = split_table(data_dir("sf0.001"), table, staging)
        os.makedirs(os.path.join(live, f"{table}.parquet"), exist_ok=True)
        for p in paths[: PARTS // 2]:
            os.rename(p, os.path.join(live, f"{table}.parquet", os.path.basename(p)))
    return staging, live


def deliver_rest(staging: str, live: str) -> None:
    for table in ("offence_reports", "report_lines"):
        folder = os.path.join(staging, f"{table}.parquet")
        for name in sorted(os.listdir(folder)):
            os.rename(os.path.join(folder, name), os.path.join(live, f"{table}.parquet", name))


def same_rows(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def results(spark, arriving):
    staging, live = arriving
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["stream_clean_offence_reports", "stream_dedupe_offence_reports", "stream_daily_district_counts",
             "stream_period_totals", "stream_top_categories_by_district", "stream_incident_weights",
             "stream_category_pair_incidents", "stream_hourly_district_windows", "stream_ingest_report_csv"]
    for name in names:  # first run: half of the files, one file per micro-batch
        getattr(jobs, name)(spark, live, out, max_files_per_trigger=1).count()
    deliver_rest(staging, live)
    # Second run resumes from the checkpoints and sees only the new files.
    got = {name: getattr(jobs, name)(spark, live, out, max_files_per_trigger=1) for name in names}
    got["quarantine"] = jobs.read_stream_quarantine(spark, live, out)
    raw = spark.read.parquet(os.path.join(live, "offence_reports.parquet"))
    lines = spark.read.parquet(os.path.join(live, "report_lines.parquet"))
    return got, clean_reports(raw), lines


def test_clean_stream_equals_batch(results):
    got, cleaned, _ = results
    same_rows(got["stream_clean_offence_reports"], cleaned)


def test_dedupe_stream_keeps_one_row_per_record(results):
    got, cleaned, _ = results
    once = got["stream_dedupe_offence_reports"]
    assert once.count() == cleaned.select("offence_id").distinct().count()
    assert once.select("offence_id").distinct().count() == once.count()
    same_rows(once, cleaned.distinct())


def test_running_counts_equal_batch(results):
    got, cleaned, _ = results
    same_rows(got["stream_daily_district_counts"], forecast.daily_district_counts(cleaned))
    same_rows(got["stream_period_totals"], headlines.period_totals(cleaned))
    same_rows(got["stream_top_categories_by_district"], ranking.top_categories_by_district(cleaned))
    same_rows(got["stream_incident_weights"], summaries.incident_weights(cleaned))


def test_pair_stream_counts_each_incident_once(results):
    got, cleaned, _ = results
    same_rows(got["stream_category_pair_incidents"], association.category_pairs(cleaned))


def test_hourly_windows_keep_late_rows(results):
    got, cleaned, _ = results
    d = F.col("incident_date")
    want = (cleaned.where(d.isNotNull() & F.col("hour").isNotNull() & F.col("district").isNotNull()
                          & F.col("hour").between(0, 23))
            .groupBy("district", F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.col("hour"),
                                                  F.lit(0), F.lit(0)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))
    same_rows(got["stream_hourly_district_windows"], want)


def test_ingest_stream_equals_batch(spark, results):
    got, _, lines = results
    cleaned, bad = ingest_lines(lines)
    same_rows(got["stream_ingest_report_csv"], cleaned)
    assert bad.count() > 0
    same_rows(got["quarantine"], bad)


def test_late_cutoff_drops_only_late_rows(spark, arriving):
    _, live = arriving
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    windows = jobs.stream_windows_late_cutoff(spark, live, out, max_files_per_trigger=1)
    everything = jobs.stream_hourly_district_windows(spark, live, out)
    assert windows.count() > 0
    joined = windows.alias("w").join(everything.alias("a"), ["district", "window_start"])
    assert joined.count() == windows.count()
    assert joined.where(F.col("w.n") > F.col("a.n")).count() == 0


def test_rows_later_than_the_cutoff_are_dropped(spark):
    from blotter.schema import RAW_SCHEMA

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(base, "offence_reports.parquet")
    os.makedirs(folder)

    def record(i, date, time):
        # Made-up offence rows; only the date, time and district matter here.
        return (i, "ASSAULT", None, "Monday", date, time, "PARK", "NONE", "A ST", None, None, None, str(i))

    batches = [
        [record(1, "03/01/2016", "10:15"), record(2, "03/01/2016", "10:40")],
        [record(3, "03/05/2016", "08:00")],  # moves the watermark to 03/04 08:00
        [record(4, "03/05/2016", "09:00")],  # this batch closes and writes the 03/01 10:00 window
        [record(5, "03/01/2016", "10:50")],  # arrives after its window closed
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(base, f"stage{i}"))
        part = [f for f in os.listdir(os.path.join(base, f"stage{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(base, f"stage{i}", part), os.path.join(folder, f"part-{i:05d}.parquet"))

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = {r.window_start.isoformat(): r.n
           for r in jobs.stream_windows_late_cutoff(spark, base, out, max_files_per_trigger=1).collect()}
    assert cut.get("2016-03-01T10:00:00") == 2
    kept = {r.window_start.isoformat(): r.n
            for r in jobs.stream_hourly_district_windows(spark, base, out, max_files_per_trigger=1).collect()}
    assert kept["2016-03-01T10:00:00"] == 3 and kept["2016-03-05T08:00:00"] == 1


def test_running_query_serves_current_results(spark, arriving):
    _, live = arriving
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = jobs.start_daily_district_counts(spark, live, out, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        current = jobs.read_daily_district_counts(spark, live, out)
        raw = spark.read.parquet(os.path.join(live, "offence_reports.parquet"))
        same_rows(current, forecast.daily_district_counts(clean_reports(raw)))
        assert query.isActive
    finally:
        query.stop()


def test_compaction_keeps_results_and_skips_folded_batches(spark, arriving):
    _, live = arriving
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(live, "offence_reports.parquet"))
    want = forecast.daily_district_counts(clean_reports(raw))
    jobs.stream_daily_district_counts(spark, live, out, max_files_per_trigger=1)
    upto = jobs.compact(spark, "daily_district_counts", live, out)
    assert upto is not None and upto >= 1
    got = jobs.read_daily_district_counts(spark, live, out)
    same_rows(got, want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"(batch#" in plan and f"> {upto})" in plan
    assert jobs.compact(spark, "daily_district_counts", live, out) == upto
    same_rows(jobs.read_daily_district_counts(spark, live, out), want)


def test_pair_counts_after_repeated_rows_and_a_repeated_batch(spark, out_dir):
    # Rows made up for the test: (incident, category) in four deliveries.
    deliveries = [[(1, "A"), (1, "B"), (2, "B"), (2, "B")], [(1, "B"), (2, "A"), (None, "A"), (3, None)], [(1, "C"), (1, "D"), (3, "A")], [(1, "A")]]
    folder = f"{out_dir}/offence_reports.parquet"
    read = lambda: {(r.category_a, r.category_b): r.incidents for r in jobs.read_category_pair_incidents(spark, out_dir, out_dir).collect()}
    want = [{"AB": 1}, {"AB": 2}, {"AB": 2, "AC": 1, "AD": 1, "BC": 1, "BD": 1, "CD": 1}]
    for rows, pairs in zip(deliveries, [*want, want[-1]]):
        (spark.createDataFrame(rows, "incident_num bigint, category string")
         .select("*", *[F.lit(None).cast("string").alias(f.name) for f in RAW_SCHEMA if f.name not in ("incident_num", "category")])
         .coalesce(1).write.mode("append").parquet(folder))
        jobs.stream_category_pair_incidents(spark, out_dir, out_dir)
        assert read() == {tuple(pair): n for pair, n in pairs.items()}
    assert jobs.compact(spark, "category_pair_counts", out_dir, out_dir) == 3
    root = os.path.dirname(next(os.path.dirname(path) for path, _, _ in os.walk(out_dir) if path.endswith("/checkpoint/commits")))
    for name in ("3", ".3.crc"):  # As if the application had ended before the last batch was marked as done.
        if os.path.exists(f"{root}/checkpoint/commits/{name}"):
            os.remove(f"{root}/checkpoint/commits/{name}")
    jobs.stream_category_pair_incidents(spark, out_dir, out_dir)
    assert read() == {tuple(pair): n for pair, n in want[-1].items()}
