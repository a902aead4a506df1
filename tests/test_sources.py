"""Readers and writers keep quotes, commas, spaces and NULLs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_reports
from blotter.plans.common import csv_report
from blotter.sources import append_json_report, stage_counts, write_partitioned_by_year
from blotter.sources.csv_lines import ingest_lines, read_incident_csv, read_inferred_csv
from blotter.sources.settings import SHUFFLE_BYTES, bounded_tasks, byte_count, setting
from tests.golden import GOLDEN_CSV, golden_lines


def test_csv_report_round_trip(spark, out_dir):
    # Made-up values with delimiters, quotes, edge spaces and NULLs.
    rows = [("A, B", 'say "hi"', 1.5, None), (" lead", "trail ", None, 3), (None, "", 0.0, 0),
            ("two\nlines", "x", 2.0, 1)]
    df = spark.createDataFrame(rows, "a string, b string, c double, d bigint")
    back = csv_report(df, f"{out_dir}/report")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert len([f for f in os.listdir(f"{out_dir}/report") if f.endswith(".csv")]) == 1


def test_no_task_of_a_report_reads_a_large_share_of_a_stored_year(spark, out_dir):
    # Made-up numbers that do not compress: 80 MB in one file.
    rows = spark.range(10_000_000, numPartitions=1).select(F.xxhash64("id").alias("n"), F.lit(2015).alias("year"))
    write_partitioned_by_year(rows, f"{out_dir}/years")
    tasks = spark.read.parquet(f"{out_dir}/years").where("n is not null").groupBy(F.spark_partition_id().alias("task")).count()
    read = [r["count"] for r in csv_report(tasks, f"{out_dir}/report").collect()]
    assert sum(read) == 10_000_000 and max(read) <= 5_000_000


def test_report_tasks_keep_lower_limits_of_the_session(spark):
    files, shuffles = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(files), spark.conf.get(shuffles)
    with setting(spark, files, "1m"):
        with bounded_tasks(spark):
            assert (spark.conf.get(files), spark.conf.get(shuffles)) == (str(1 << 20), str(SHUFFLE_BYTES))
        assert spark.conf.get(files) == "1m"
    assert (spark.conf.get(files), spark.conf.get(shuffles)) == before
    assert [byte_count(size) for size in ("16k", "64MB", "7b", "7")] == [16 << 10, 64 << 20, 7, 7]


def test_json_dashboard_appends(spark, out_dir):
    df = spark.createDataFrame([(1, "x")], "n bigint, s string")
    append_json_report(df, f"{out_dir}/dash")
    append_json_report(df, f"{out_dir}/dash")
    files = [f for f in os.listdir(f"{out_dir}/dash") if f.endswith(".json")]
    assert len(files) == 2
    with open(os.path.join(f"{out_dir}/dash", files[0])) as fh:
        assert json.loads(fh.readline()) == {"n": 1, "s": "x"}


def test_staged_counts_of_two_runs_stay_apart(spark, out_dir):
    first = stage_counts(spark.createDataFrame([("A ", 1)], "category string, n bigint"), "staged_probe", f"{out_dir}/staged")
    second = stage_counts(spark.createDataFrame([("B,C", 2), (None, 0)], "category string, n bigint"), "staged_probe", f"{out_dir}/again")
    assert sorted(map(tuple, second.collect()), key=str) == [("B,C", 2), (None, 0)]
    assert [tuple(r) for r in first.collect()] == [("A ", 1)]


def test_export_files_read_with_declared_schema(spark, out_dir):
    path = f"{out_dir}/export.csv"
    with open(path, "w") as fh:
        fh.write(GOLDEN_CSV)
    raw = read_incident_csv(spark, path)
    assert raw.schema["incident_num"].dataType.simpleString() == "bigint"
    from_file = clean_reports(raw)
    from_lines = ingest_lines(golden_lines(spark))[0].drop("file_name", "line_no")
    assert from_file.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_file).count() == 0
    inferred = read_inferred_csv(spark, path)
    assert dict(inferred.dtypes)["IncidntNum"] == "int"


def test_partitioned_table_keeps_null_years(spark, out_dir):
    df = spark.createDataFrame([(1, 2016), (2, None), (3, 2015)], "id bigint, year int")
    write_partitioned_by_year(df, f"{out_dir}/by_year")
    back = spark.read.parquet(f"{out_dir}/by_year")
    assert sorted((r.id, r.year) for r in back.collect()) == [(1, 2016), (2, None), (3, 2015)]
    assert back.where(F.col("year").isNull()).count() == 1


def test_ad_hoc_sql_runs_over_the_cleaned_table(spark):
    from blotter.plans import ingest
    from blotter.plans.ingest import CLEANED_REPORTS_SQL
    from tests.compare import duck, normalised
    from tests.conftest import data_dir

    source = data_dir("odd")
    got = ingest.ad_hoc_sql_over_reports(spark, source)
    want = duck(source).sql(CLEANED_REPORTS_SQL + """
        SELECT district, year, count(*), count(DISTINCT incident_id) FROM cleaned
        WHERE district IS NOT NULL GROUP BY district, year""").fetchall()
    assert normalised(got.collect()) == normalised(want)
    mine = ingest.ad_hoc_sql_over_reports(spark, source, "SELECT count(*) AS n FROM offence_reports")
    assert mine.first().n == spark.read.parquet(f"{source}/offence_reports.parquet").count()
    other = spark.createDataFrame([(1,)], "a int")
    assert ingest.query_reports(other, "SELECT * FROM offence_reports").columns == ["a"]
