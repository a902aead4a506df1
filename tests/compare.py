"""Helpers to compare Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("offence_reports", "offence_classes", "report_lines", "forecast_requests", "resolution_updates")

_SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def expected_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    rel = con.sql(sql)
    # DuckDB widens some integer aggregates to HUGEINT; Spark's are 64-bit.
    types = ["BIGINT" if str(t) == "HUGEINT" else str(t) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, types, expected = expected_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [_SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema]
    assert spark_types == types, (spark_types, types)
    got = normalised(df.collect())
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first mismatches: {diff}")
