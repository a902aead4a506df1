"""The stored offence table: its name, its loads and what failed loads leave. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest, reports
from blotter.plans.context import superseded_outputs
from blotter.plans.offence_table import current_offence_table, load_outcomes, offence_table, store_offences
from blotter.schema import CLEAN_COLUMNS, RAW_SCHEMA
from tests.compare import normalised
from tests.conftest import data_dir

HEADER = "a,b,c,d,e,f,g,h,i,j,k,l,m"


@pytest.fixture
def source(spark, out_dir):
    """Offences 1 to 4, of which 2 comes again in an export file, with outcomes for 1, 2 and an unknown one."""
    reports = [(int(i), "FRAUD", None, "Friday", "01/02/2015", "10:00", "PARK", "NONE", "A ST", "1", "2", None, i) for i in "12334"]
    spark.createDataFrame(reports, RAW_SCHEMA).write.parquet(f"{out_dir}/in/offence_reports.parquet")
    lines = [HEADER, "2,ASSAULT,,,,,,NONE,,,,,2", "5,ARSON,,,,,,NONE,,,,,5", "6,lost,,,,,,NONE,,,,,", "broken"]
    spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string").write.parquet(
        f"{out_dir}/in/report_lines.parquet")
    at = [dt.datetime(2015, 1, day) for day in (3, 4)]
    updates = [(1, at[0], "1", "ARREST, BOOKED"), (3, at[1], "1", "NONE"), (2, at[1], "1", "CITED"), (4, None, "1", "late"), (5, at[1], "1", ""),
               (6, at[0], "2", "CITED, FREE"), (7, at[0], "9", "X"), (8, at[0], None, "X"), (9, at[0], "3", None)]
    spark.createDataFrame(updates, "update_id bigint, recorded_at timestamp, pd_id string, resolution string").write.parquet(
        f"{out_dir}/in/resolution_updates.parquet")
    return f"{out_dir}/in"


def test_three_loads(spark, source, out_dir):
    table = current_offence_table(spark, source, out_dir)
    rows = {r.offence_id: (r.category, r.resolution, r.last_load) for r in table.collect()}
    assert rows == {"1": ("FRAUD", "NONE", "outcome"), "2": ("ASSAULT", "CITED; FREE", "outcome"), "3": ("FRAUD", "NONE", "history"),
                    "4": ("FRAUD", "NONE", "history"), "5": ("ARSON", "NONE", "export")}
    before = table.collect()
    assert normalised(spark.table(load_outcomes(spark, source, out_dir)).collect()) == normalised(before)
    assert len(superseded_outputs(spark, "offence_table", source, out_dir)) == 3


def test_later_loads_leave_the_offences_where_they_are(spark, source, out_dir):
    table = current_offence_table(spark, source, out_dir)
    plan = table.groupBy("offence_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    # Another application knows the folders only.
    before = normalised(table.collect())
    version = next(t.name for t in spark.catalog.listTables() if t.name in spark.sql(f"SHOW CREATE TABLE {offence_table(spark, source, out_dir)}").first()[0]
                   and t.name.startswith("offence_table_version"))
    spark.sql(f"DROP TABLE {version}")
    assert normalised(spark.table(offence_table(spark, source, out_dir)).collect()) == before
    assert normalised(spark.table(load_outcomes(spark, source, out_dir)).collect()) == before


def test_a_failed_load_changes_nothing(spark, source, out_dir):
    name = store_offences(ingest.cleaned_reports(spark, source), source, out_dir)
    reader = spark.table(name)
    broken = reader.withColumn("category", F.when(F.col("offence_id") == "4", F.raise_error(F.lit("made up"))).otherwise(F.lit("new")))
    with pytest.raises(Exception, match="made up"):
        store_offences(broken, source, out_dir)
    assert {r.category for r in spark.table(offence_table(spark, source, out_dir)).collect()} == {"FRAUD"}
    assert store_offences(reader.limit(1), source, out_dir) == name
    assert (reader.count(), spark.table(name).count()) == (5, 1)


def test_a_second_merge_starts_from_the_first(spark, source, out_dir):
    assert offence_table(spark, source, out_dir) is None
    first = ingest.merge_export_files(spark, source, out_dir)
    name = offence_table(spark, source, out_dir)
    assert normalised(spark.table(name).collect()) == normalised(first.collect())
    extra = spark.table(name).withColumn("offence_id", F.concat("offence_id", F.lit("0")))
    store_offences(spark.table(name).union(extra), source, out_dir)
    assert ingest.merge_export_files(spark, source, out_dir, stored_table=name).count() == 10


def test_reports_read_the_table_by_its_name(spark, source, out_dir):
    name = store_offences(ingest.cleaned_reports(spark, source), source, out_dir, by_year=True)
    assert tuple(spark.table(name).columns) == CLEAN_COLUMNS
    assert [tuple(r) for r in reports.category_counts(spark, source, stored_table=name).collect()] == [("FRAUD", 5)]
    store_offences(ingest.cleaned_reports(spark, source).where("false"), source, out_dir, by_year=True)
    assert reports.category_counts(spark, source, stored_table=name).count() == 0


def test_current_table_of_whole_tables(spark, out_dir):
    source = data_dir("odd")
    merged = ingest.merge_export_files(spark, source, out_dir).toPandas().set_index("offence_id")
    updates = spark.read.parquet(f"{source}/resolution_updates.parquet").toPandas()
    usable = updates[updates.recorded_at.notna() & updates.resolution.notna() & (updates.resolution != "")]
    latest = usable.sort_values(["recorded_at", "update_id"]).groupby("pd_id").resolution.last().str.replace(",", ";")
    got = current_offence_table(spark, source, out_dir).toPandas().set_index("offence_id")
    assert got.index.is_unique and set(got.index) == set(merged.index) and (got.last_load == "outcome").sum() > 100
    for id, row in got.iterrows():
        known = id in latest.index
        assert row.last_load == ("outcome" if known else {"store": "history", "export": "export"}[merged.source[id]])
        assert row.resolution == latest[id] if known else row.resolution == merged.resolution[id] or row.resolution is merged.resolution[id]
