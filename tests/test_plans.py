"""Physical plans: pruned scans, no Python evaluation, partial limits and single scans."""

from __future__ import annotations

import pytest

from blotter.operators import association, headlines, ranking, summaries
from blotter.operators.filters import drop_singletons, filter_period, filter_values
from blotter.plans.common import cleaned_reports, offence_classes
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cleaned(spark):
    # Results cached by earlier jobs would replace scans in these plans.
    spark.catalog.clearCache()
    return cleaned_reports(spark, data_dir("sf0.01"))


def test_scans_read_only_needed_columns(cleaned):
    p = plan(ranking.top_categories_by_district(cleaned))
    assert "ReadSchema: struct<category:string,pd_district:string>" in p


def test_no_python_evaluation_in_batch_operators(spark, cleaned):
    classes = offence_classes(spark, data_dir("sf0.01"))
    for df in (ranking.top_categories_by_district(cleaned), association.category_dependencies(cleaned),
               association.companion_totals_all_anchors(cleaned), summaries.class_counts(cleaned, classes),
               headlines.category_period_leaders(cleaned)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_top_k_limits_before_the_shuffle(cleaned):
    p = plan(ranking.top_addresses_by_district(cleaned))
    assert "WindowGroupLimit" in p


def test_conditional_aggregates_scan_once(spark, cleaned):
    for df in (headlines.district_period_counts(cleaned), summaries.resolution_rate(cleaned),
               headlines.period_totals(cleaned)):
        assert plan(df).count("FileScan parquet") == 1
    classes = offence_classes(spark, data_dir("sf0.01"))
    p = plan(summaries.class_counts(cleaned, classes))
    assert p.count("offence_reports.parquet") == 1 and p.count("offence_classes.parquet") == 1


def test_incident_ids_filtered_at_the_scan(cleaned):
    assert "PushedFilters: [IsNotNull(incident_num)]" in plan(association.multi_offence_incidents(cleaned))


def test_filters(spark):
    df = spark.createDataFrame([("A", 2016, 11, 3, 1), ("B", 2016, 11, 2, 0), (None, 2016, 10, 5, 2),
                                ("C", 2015, 11, 9, 5)],
                               "district string, year int, month int, day int, n bigint")
    assert [r.district for r in filter_values(df, "district", include=["A", "B"], exclude=["B"]).collect()] == ["A"]
    assert filter_values(df, "district", exclude=["A"]).count() == 2
    assert filter_period(df, 2016).count() == 3
    assert filter_period(df, 2016, 11).count() == 2
    assert filter_period(df, 2016, 11, 3).count() == 1
    assert sorted(r.n for r in drop_singletons(df).collect()) == [0, 2, 5]


def test_period_headlines_prune_the_stored_table(spark, out_dir):
    from blotter.plans import ingest

    stored = ingest.write_reports_by_year(spark, data_dir("sf0.01"), out_dir)
    p = plan(headlines.period_totals(stored))
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p and "= 2016)" in p
    assert headlines.period_totals(stored).collect() == headlines.period_totals(
        cleaned_reports(spark, data_dir("sf0.01"))).collect()
