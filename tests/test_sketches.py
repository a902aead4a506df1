"""Approximate jobs stay within their stated error of exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from blotter.plans import estimates
from blotter.plans.ingest import CLEANED_REPORTS_SQL
from tests.compare import duck
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def exact(source, sql):
    return duck(source).sql(CLEANED_REPORTS_SQL + sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_addresses_within_five_percent(spark, scale):
    source = data_dir(scale)
    want = dict(exact(source, "SELECT district, count(DISTINCT address) FROM cleaned "
                              "WHERE district IS NOT NULL AND address IS NOT NULL GROUP BY district"))
    got = {r.district: r.addresses for r in estimates.approx_distinct_addresses_by_district(spark, source).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_incidents_within_five_percent(spark, scale):
    source = data_dir(scale)
    want = dict(exact(source, "SELECT year, count(DISTINCT incident_id) FROM cleaned "
                              "WHERE year IS NOT NULL AND incident_id IS NOT NULL GROUP BY year"))
    got = {r.year: r.incidents for r in estimates.approx_distinct_incidents_by_year(spark, source).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_quantiles_within_one_percent_of_rank(spark, scale):
    source = data_dir(scale)
    series = {}
    for district, n in exact(source, "SELECT district, count(*) FROM cleaned WHERE incident_date IS NOT NULL "
                                     "AND district IS NOT NULL GROUP BY district, incident_date"):
        series.setdefault(district, []).append(n)
    got = {r.district: r for r in estimates.approx_daily_count_quantiles(spark, source).collect()}
    assert got.keys() == series.keys()
    for district, values in series.items():
        values.sort()
        days = len(values)
        row = got[district]
        assert row.days == days
        for q, v in ((0.5, row.median_n), (0.9, row.p90_n)):
            target = q * days
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * days, 1), (district, q)


@pytest.mark.parametrize("scale", SCALES)
def test_category_heavy_hitters(spark, scale):
    source = data_dir(scale)
    total = exact(source, "SELECT count(*) FROM cleaned")[0][0]
    counts = dict(exact(source, "SELECT category, count(*) FROM cleaned WHERE category IS NOT NULL GROUP BY 1"))
    got = {r.category: r for r in estimates.approx_category_heavy_hitters(spark, source).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= got.keys()
    for c, r in got.items():
        assert counts[c] >= 0.009 * total
        assert abs(r.n_est - counts[c]) <= 0.001 * total
        assert math.isclose(r.share, r.n_est / total)


@pytest.mark.parametrize("scale", SCALES)
def test_hot_addresses(spark, scale):
    source = data_dir(scale)
    total = exact(source, "SELECT count(*) FROM cleaned")[0][0]
    counts = dict(exact(source, "SELECT address, count(*) FROM cleaned WHERE address IS NOT NULL GROUP BY 1"))
    got = {r.address: r.n_est for r in estimates.approx_hot_addresses(spark, source).collect()}
    assert {a for a, n in counts.items() if n >= 0.005 * total} <= got.keys()
    assert all(counts[a] >= 0.004 * total and abs(n - counts[a]) <= 0.001 * total for a, n in got.items())
