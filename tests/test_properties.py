"""Invariants that hold on any input, checked on generated offence tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators import association, headlines, ranking, summaries
from blotter.operators.cleaning import clean_reports
from blotter.schema import RAW_SCHEMA

# Made-up value pools, with the dirt the real tables carry: blanks, case
# variants, trailing spaces, delimiters, bad dates and times.
CATEGORIES = ["LARCENY/THEFT", "ASSAULT", "VEHICLE THEFT", "OTHER OFFENSES", "FRAUD",
              "Larceny/Theft", "ASSAULT ", "SEX OFFENSES, FORCIBLE", "", None]
DISTRICTS = ["SOUTHERN", "MISSION", "PARK", "southern", "", None]
RESOLUTIONS = ["NONE", "ARREST, BOOKED", "none", "", None]
DATES = ["11/03/2016", "11/1/2016", "10/30/2016", "02/30/2015", "2016-11-05", "01/01/2014", "", None]
TIMES = ["18:05", "9:05", "24:00", "00:01", "", None]
ADDRESSES = ["A ST / B ST", "800 Block of CIVIC HALL WY", "C ST ", "", None]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(CATEGORIES),
    st.sampled_from(["x, y", None]),
    st.sampled_from(["Monday", "Thursday", None]),
    st.sampled_from(DATES),
    st.sampled_from(TIMES),
    st.sampled_from(DISTRICTS),
    st.sampled_from(RESOLUTIONS),
    st.sampled_from(ADDRESSES),
    st.sampled_from(["-122.4", "", "abc", None]),
    st.sampled_from(["37.7", "90", None]),
    st.none(),
    st.text(alphabet="0123456789", min_size=1, max_size=3),
)

PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def cleaned(spark, rows):
    return clean_reports(spark.createDataFrame(rows, RAW_SCHEMA))


@PROPERTY
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_counts_sum_to_rows(spark, rows):
    df = cleaned(spark, rows)
    assert summaries.incident_weights(df).groupBy().sum("weight").first()[0] == len(rows)
    assert summaries.category_counts(df).groupBy().sum("n").first()[0] == len(rows)
    assert summaries.district_resolution_counts(df).groupBy().sum("n").first()[0] == len(rows)


@PROPERTY
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_dependencies_mirror_pairs(spark, rows):
    df = cleaned(spark, rows)
    pairs = association.category_pairs(df).collect()
    deps = association.category_dependencies(df).collect()
    assert len(deps) == 2 * len(pairs)
    assert all(0 < r.dependency <= 1 for r in deps)
    assert all(p.category_a < p.category_b for p in pairs)


@PROPERTY
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_period_counts_nest(spark, rows):
    df = cleaned(spark, rows)
    for r in headlines.district_period_counts(df).collect():
        assert r.week_n <= r.month_n <= r.year_n
    for r in headlines.period_totals(df).collect():
        assert r.week_n <= r.month_n <= r.year_n


@PROPERTY
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    one = cleaned(spark, rows).coalesce(1)
    many = cleaned(spark, list(reversed(rows))).repartition(parts)
    for op in (ranking.top_categories_by_district, association.incident_baskets,
               association.companion_totals_all_anchors, summaries.resolution_rate):
        a, b = op(one), op(many)
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_dates_parse_only_when_real(spark):
    rows = [(1, "A", None, None, d, None, None, None, None, None, None, None, "1") for d in DATES]
    got = [r.incident_date for r in cleaned(spark, rows).collect()]
    assert got == [dt.date(2016, 11, 3), dt.date(2016, 11, 1), dt.date(2016, 10, 30), None, None,
                   dt.date(2014, 1, 1), None, None]


# Made-up field text mixing the characters that need quoting.
field_text = st.one_of(st.none(), st.text(alphabet='ab ,"/é', max_size=6))


@PROPERTY
@given(records=st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                                  st.lists(field_text, min_size=12, max_size=12)),
                        min_size=1, max_size=15))
def test_csv_lines_round_trip(spark, records):
    import csv
    import io

    from blotter.sources.csv_lines import parse_report_lines

    lines = [("f", 1, "header")]
    expected = {}
    for i, (num, rest) in enumerate(records, start=2):
        values = [None if num is None else str(num)] + rest
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(["" if v is None else v for v in values])
        lines.append(("f", i, buf.getvalue()))
        expected[i] = [None if v in (None, "", "null") else v for v in values]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_report_lines(df).collect()}
    for i, fields in expected.items():
        assert parsed[i].good, lines[i - 1]
        assert list(parsed[i].fields) == fields
