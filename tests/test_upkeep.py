"""Jobs that load, merge and harmonise the offence table, and the nightly run over it."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

from pyspark.sql import functions as F

from blotter.operators import association
from blotter.operators.merging import apply_spellings, merge_offences, spelling_variants
from blotter.operators.resolution import fit_resolution_model, resolution_likelihood, resolution_rows
from blotter.plans import forecasting, ingest, mining, nightly, reports
from blotter.plans.common import cleaned_reports
from blotter.plans.offence_table import offence_table
from blotter.schema import CLEAN_SCHEMA
from blotter.sources.lineage import checkpoint
from tests.compare import normalised
from tests.conftest import data_dir


def cleaned(spark, rows, extra=""):
    """Cleaned rows made up for the test, from dictionaries of the columns that matter."""
    names = CLEAN_SCHEMA.names + extra.split()[::2]
    schema = CLEAN_SCHEMA.simpleString()[len("struct<"):-1] + (f",{extra.replace(' ', ':', 1)}" if extra else "")
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_the_last_arrived_row_of_an_offence_counts(spark):
    store = cleaned(spark, [{"offence_id": "1", "category": "A"}, {"offence_id": "2", "category": "B"},
                            {"offence_id": "2", "category": "B"}, {"category": "C"}, {"category": "C"}])
    arrived = cleaned(spark, [{"offence_id": "2", "category": "old"}, {"offence_id": "2"}, {"offence_id": "3", "category": "D"},
                              {"category": "lost"}]).withColumn("file_name", F.lit("f"))
    arrived = arrived.withColumn("line_no", F.when(F.col("category").isNull(), 9).otherwise(3))
    merged = merge_offences(store, arrived)
    got = {(r.offence_id, r.category, r.source) for r in merged.collect()}
    assert got == {("1", "A", "store"), ("2", None, "export"), ("3", "D", "export"), (None, "C", "store")}
    again = merge_offences(merged.drop("source"), arrived)
    assert {(r.offence_id, r.category) for r in again.collect()} == {g[:2] for g in got} and merged.count() == 4


def test_merging_sorts_nothing_before_the_shuffle(spark):
    rows = cleaned(spark, [{"offence_id": "1"}]).withColumns({"file_name": F.lit("f"), "line_no": F.lit(2)})
    plan = merge_offences(rows.drop("file_name", "line_no"), rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange", 1)[1]


def test_merged_rows_become_the_stored_table(spark, out_dir):
    source = data_dir("odd")
    merged = ingest.merge_export_files(spark, source, out_dir)
    old = ingest.cleaned_reports(spark, source)
    new = ingest.ingest_report_csv(spark, source, out_dir)
    ids = old.select("offence_id").union(new.select("offence_id").where("offence_id is not null")).distinct()
    assert merged.count() == ids.count()
    assert merged.where("source = 'export'").count() == new.where("offence_id is not null").select("offence_id").distinct().count()


def test_every_record_of_a_folder_is_loaded_or_set_aside(spark, out_dir):
    header, good = ",".join("abcdefghijklm"), ",".join(["7"] + ["x"] * 12)
    folder = f"{out_dir}/in put+/deep"
    os.makedirs(folder)
    long = "7," + "x" * 300_000 + ",x" * 11
    for name, lines in (("a b.csv", [header, good, good + "\r", "", "\r", "short,\r", header]), ("c.csv", ["", long]), ("d.csv", [])):
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.writelines(line + "\n" for line in lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        loaded = ingest.load_export_files(spark, f"{out_dir}/in put+", out_dir)
        rows = sorted((r.file_name, r.incident_id, r.bad_record) for r in loaded.orderBy("bad_record").collect() if r.incident_id)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [("deep/a b.csv", 7, None), ("deep/a b.csv", 7, None), ("deep/c.csv", 7, None)]
    assert {r.bad_record for r in loaded.collect()} == {None, "short,", header}
    assert loaded.count() == 5 == loaded.select("file_name").count()


def test_harmonised_table_keeps_every_row(spark, out_dir):
    rows = cleaned(spark, [{"category": c, "district": d} for c, d in [
        ("Theft-Car", "PARK"), ("THEFT CAR ", None), ("THEFT CAR ", "--"), ("THEFT, CAFÉ", "park"), ("THEFT CAFE", " ")]])
    fixed = apply_spellings(rows, spelling_variants(rows))
    assert sorted((r.category, r.district) for r in fixed.fillna("none").collect()) == [
        ("THEFT CAFE", " "), ("THEFT CAR ", "--"), ("THEFT CAR ", "PARK"), ("THEFT CAR ", "none"), ("THEFT, CAFÉ", "PARK")]


def test_resolution_likelihood_ranks_validation_years(spark, out_dir):
    rows = forecasting.resolution_likelihood(spark, data_dir("sf0.01"), out_dir).toPandas()
    train, later = rows[rows.split == "train"], rows[rows.split == "validation"]
    assert abs(train.probability.mean() - train.resolved.mean()) < 0.01
    ranks, hits = later.probability.rank(), later.resolved.sum()
    area = (ranks[later.resolved].sum() - hits * (hits + 1) / 2) / (hits * (len(later) - hits))
    assert area > 0.6


def test_resolution_likelihood_without_both_outcomes(spark, out_dir):
    rows = resolution_rows(cleaned(spark, [{"offence_id": "1", "year": 2010, "resolution": "NONE"}, {"offence_id": "2", "year": 2015, "resolution": "X"}]))
    assert {r.probability for r in resolution_likelihood(rows, *fit_resolution_model(rows)).collect()} == {0.0}
    none = rows.where("split = 'validation'")
    assert [r.probability for r in resolution_likelihood(none, *fit_resolution_model(none)).collect()] == [None]


def test_nightly_run_gives_the_reports_of_the_single_jobs(spark, out_dir):
    source = data_dir("sf0.001")
    got = nightly.nightly_report_run(spark, source, out_dir)
    for job in (reports.top_categories_by_hour, reports.collar_class_shares, mining.category_pair_incidents, reports.period_totals):
        name = job.__name__
        want = nightly.report_measures(name, job(spark, source, f"{out_dir}/single"))
        assert normalised(got.where(F.col("report") == name).collect()) == normalised(want.collect()) != []
    assert got.select("report", "labels", "measure").distinct().count() == got.count()


def test_nightly_run_computes_shared_steps_once(spark, out_dir, monkeypatch):
    sources = {}

    def noting(write):
        def note(result, path, **options):
            leaves = result._jdf.queryExecution().optimizedPlan().collectLeaves()
            sources[path.removeprefix(f"{out_dir}/").removeprefix("dashboard/").split("/")[0]] = {
                leaves.apply(i).nodeName() for i in range(leaves.size())}
            return write(result, path, **options)
        return note

    for plans in (mining, reports):
        for write in ("csv_report", "json_dashboard"):
            monkeypatch.setattr(plans, write, noting(getattr(plans, write)))
    nightly.nightly_report_run(spark, data_dir("sf0.001"), out_dir)
    kept = {name for name, leaves in sources.items() if leaves == {"InMemoryRelation"}}
    assert kept == {"monthly_category_report", "collar_class_shares", "collar_yearly_peaks", "vehicle_theft_companions",
                    "larceny_theft_companions", "top_category_dependencies"}
    rows = cleaned_reports(spark, data_dir("sf0.001"), offence_table(spark, data_dir("sf0.001"), out_dir))
    assert "InMemoryRelation" not in association.incident_categories(rows)._jdf.queryExecution().optimizedPlan().toString()


def test_rows_without_incident_accompany_nothing(spark):
    rows = cleaned(spark, [{"incident_id": i, "category": c} for i, c in [
        (1, "VEHICLE THEFT"), (1, "A"), (1, "A"), (1, None), (None, "VEHICLE THEFT"), (None, "A"), (None, "A"), (None, "B"), (None, "B")]])
    assert [tuple(r) for r in association.companion_totals(rows).collect()] == [("A", 2)]
    # Rows without an incident still count as rows of their category.
    assert {tuple(r) for r in association.category_dependencies(rows).collect()} == {
        ("VEHICLE THEFT", "A", 1 / 2), ("A", "VEHICLE THEFT", 1 / 4)}
