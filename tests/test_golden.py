"""Hand-checked results on the 13-row golden table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import association, headlines, ranking, summaries
from blotter.sources.csv_lines import ingest_lines
from tests.golden import golden_classes, golden_lines

LT = "LARCENY-THEFT"


@pytest.fixture(scope="module")
def golden(spark):
    cleaned, bad = ingest_lines(golden_lines(spark))
    assert bad.count() == 0
    return cleaned.drop("file_name", "line_no").cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, "" if x is None else x) for x in t))


def test_cleaning_rules(golden):
    assert golden.count() == 13
    values = {c for r in golden.select("category", "resolution", "address").collect() for c in r}
    assert {LT, "NOISE- NIGHT", "ARREST; BOOKED", "A ST - B ST"} <= values
    noise = golden.where("incident_id = 6").first()
    assert noise.district is None and noise.description is None and noise.x is None
    first = golden.where("offence_id = '101'").first()
    assert (first.month, first.day, first.year, first.hour) == (11, 3, 2016, 18)
    assert first.description == "THEFT; PETTY"


def test_monthly_category_counts_pool_years(golden):
    counts = summaries.monthly_category_counts(golden)
    assert counts.count() == 9
    jan = {(r.category, r.n) for r in counts.where("month = 1").collect()}
    assert jan == {(LT, 1), ("NOISE- NIGHT", 1)}


def test_district_resolution_counts_keep_null_group(golden):
    res = rows(summaries.district_resolution_counts(golden))
    assert len(res) == 9 and (None, "NONE", 1) in res


def test_incident_weights(golden):
    weights = {r.incident_id: r.weight for r in summaries.incident_weights(golden).collect()}
    assert weights == {1: 3, 2: 2, 3: 3, 4: 3, 5: 1, 6: 1}
    assert summaries.resolution_points(golden).count() == 9


def test_resolution_rate(golden):
    res = {r.district: round(r.pct, 2) for r in summaries.resolution_rate(golden).collect()}
    assert res == {"NORTHERN": 66.67, "SOUTHERN": 60.0}


def test_repeat_address_totals(golden):
    res = rows(summaries.repeat_address_totals(golden))
    assert res == [("CENTRAL", 1, 3), ("NORTHERN", 1, 3), ("SOUTHERN", 2, 5)]


def test_class_shares_and_peaks(spark, golden):
    classes = golden_classes(spark)
    shares = {(r.year, r.district): (round(r.white_pct, 2), round(r.blue_pct, 2))
              for r in summaries.class_shares(golden, classes).collect()}
    assert shares == {(2016, "NORTHERN"): (66.67, 100.0), (2016, "SOUTHERN"): (20.0, 80.0)}
    peaks = {r.year: (r.white_peak, r.blue_peak) for r in summaries.class_yearly_peaks(golden, classes).collect()}
    assert peaks[2016] == (2, 4)


def test_rankings_keep_ties(golden):
    by_hour = ranking.top_categories_by_hour(golden)
    assert by_hour.count() == 10 and by_hour.where("hour = 9").count() == 4
    by_district = rows(ranking.top_categories_by_district(golden))
    assert by_district == [("CENTRAL", "OTHER OFFENSES", 2), ("NORTHERN", "KIDNAPPING", 2),
                           ("SOUTHERN", "ASSAULT", 2), ("SOUTHERN", LT, 2)]
    peaks = rows(ranking.peak_hour_by_weekday(golden))
    assert peaks == [("Friday", 0, 1), ("Thursday", 9, 3), ("Thursday", 18, 3),
                     ("Tuesday", 23, 3), ("Wednesday", 0, 1)]
    dominant = ranking.dominant_category(golden)
    assert dominant.count() == 6
    assert {r.category for r in dominant.where("hour = 9 AND district = 'SOUTHERN'").collect()} == {"FRAUD", LT}
    assert [r.category for r in dominant.where("hour = 23 AND district = 'CENTRAL'").collect()] == [LT]


def test_period_headlines(golden):
    assert rows(headlines.period_totals(golden)) == [(3, 5, 9)]
    assert rows(headlines.headline_district(golden)) == [("SOUTHERN", 3, 5, 5)]
    leaders = {r.period: (r.category, r.n) for r in headlines.category_period_leaders(golden).collect()}
    assert leaders == {"week": ("ASSAULT", 2), "month": ("ASSAULT", 2), "year": (LT, 3)}
    assert headlines.headline_category(headlines.category_period_leaders(golden)).count() == 0


def test_empty_week_gives_no_totals_row(golden):
    assert headlines.period_totals(golden, 2016, 12, 1).count() == 0
    assert headlines.headline_district(golden, 2016, 12, 1).count() == 0


def test_companions(golden):
    assert rows(association.companion_totals(golden, "VEHICLE THEFT")) == [("KIDNAPPING", 2)]
    assert rows(association.companion_totals(golden, LT)) == [("ASSAULT", 2)]
    assert rows(association.companion_totals(golden, LT, min_repeats=1)) == [("ASSAULT", 2), ("FRAUD", 1)]


def test_pairs_and_dependencies(golden):
    pairs = rows(association.category_pairs(golden))
    assert pairs == [("ASSAULT", LT, 1), ("FRAUD", LT, 1), ("KIDNAPPING", "VEHICLE THEFT", 1),
                     (LT, "OTHER OFFENSES", 1)]
    deps = {(r.category, r.depends_on): r.dependency for r in association.category_dependencies(golden).collect()}
    assert deps[("FRAUD", LT)] == 1.0 and deps[("VEHICLE THEFT", "KIDNAPPING")] == 1.0
    assert deps[("ASSAULT", LT)] == 0.5 and deps[("KIDNAPPING", "VEHICLE THEFT")] == 0.5
    assert deps[("OTHER OFFENSES", LT)] == 0.5
    assert deps[(LT, "ASSAULT")] == deps[(LT, "FRAUD")] == deps[(LT, "OTHER OFFENSES")] == 0.25
    top = [(r.category, r.depends_on) for r in association.top_dependencies(golden).collect()]
    assert top == [("FRAUD", LT), ("VEHICLE THEFT", "KIDNAPPING"), ("ASSAULT", LT),
                   ("KIDNAPPING", "VEHICLE THEFT"), ("OTHER OFFENSES", LT)]


def test_baskets_keep_repeats(golden):
    baskets = {r.incident_id: r.categories for r in association.incident_baskets(golden).collect()}
    assert baskets[1] == ["ASSAULT", "ASSAULT", LT]
    assert baskets[6] == ["NOISE- NIGHT"]


def test_column_helpers(spark):
    from blotter.functions import month_label, split_date_parts
    from blotter.operators.cleaning import relabel_unresolved, sanitize_delimiters

    df = spark.createDataFrame([("11/3/2016", 13, "A/B, C", "X / Y", "NONE", "a, b")],
                               "d string, m int, category string, address string, resolution string, "
                               "description string")
    month, day, year = split_date_parts("d")
    row = df.select(month, day, year, month_label("m").alias("label")).first()
    assert tuple(row) == (11, 3, 2016, "13")
    clean = sanitize_delimiters(df).first()
    assert (clean.category, clean.address, clean.description) == ("A-B- C", "X - Y", "a; b")
    assert relabel_unresolved(df).first().resolution == "NO RESOLUTION"
    assert relabel_unresolved(df.withColumn("resolution", F.lit("none"))).first().resolution == "none"
