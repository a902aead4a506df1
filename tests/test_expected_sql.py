"""Each job with expected-result SQL returns the same rows and types as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from blotter.plans import forecasting, ingest, mining, reports
from tests.compare import assert_same
from tests.conftest import data_dir

MODULES = (reports, mining, forecasting, ingest)
SHARED = {"CLEANED_REPORTS"}


def _jobs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name[:-4] not in SHARED and not name.startswith(("_", "DEFAULT")):
                job = name[:-4].lower()
                yield pytest.param(module, job, getattr(module, name), id=job)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", list(_jobs()))
def test_job_matches_expected_sql(spark, module, job, sql, scale):
    source = data_dir(scale)
    df = getattr(module, job)(spark, source)
    assert_same(df, source, sql)
