"""CSV-line ingest against a plain character-by-character parser, and the stored tables."""

from __future__ import annotations

import csv
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.sources import write_partitioned_by_year
from blotter.sources.csv_lines import parse_report_lines
from tests.conftest import data_dir

NULL = object()


def parse_line(text: str):
    """Fields of one CSV line, or None when the line is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None  # quote left open
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(text[i])
                i += 1
            fields.append("".join(value) or None)
            if i < n and text[i] != ",":
                return None  # text after a closing quote
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            raw = text[i:j]
            fields.append(None if raw in ("", "null") else raw)
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def expected(lines):
    good, bad = {}, set()
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        fields = parse_line(text)
        ok = fields is not None and len(fields) == 13
        if ok and fields[0] is not None:
            f0 = fields[0]
            digits = f0[1:] if f0[:1] in "+-" else f0
            ok = digits.isdigit() and digits.isascii() and -2**63 <= int(f0) < 2**63
        if ok:
            good[(file_name, line_no)] = fields
        else:
            bad.add((file_name, line_no))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_classified_like_plain_parser(spark, scale):
    path = f"{data_dir(scale)}/report_lines.parquet"
    lines = pq.read_table(path).to_pylist()
    good, bad = expected((r["file_name"], r["line_no"], r["line"]) for r in lines)
    parsed = parse_report_lines(spark.read.parquet(path)).collect()
    got_good = {(r.file_name, r.line_no): list(r.fields) for r in parsed if r.good}
    got_bad = {(r.file_name, r.line_no) for r in parsed if not r.good}
    assert got_bad == bad
    assert got_good.keys() == good.keys()
    for key, fields in good.items():
        assert got_good[key] == fields, key


def test_handmade_lines(spark):
    # Made-up export lines: the first is a header, then one good line per quoting rule and some bad ones.
    ok = '7,A,"x, ""q""",Mon,01/02/2016,10:00,PARK,NONE,"A ST / B ST",-1.5,2.5,"(2.5, -1.5)",70001'
    lines = [
        ("f", 1, "header"),
        ("f", 2, ok),
        ("f", 3, ok + "\r"),
        ("f", 4, ""),
        ("f", 5, "\r"),
        ("f", 6, ok + ",extra"),
        ("f", 7, ok.replace('"x, ""q"""', '"x, q')),
        ("f", 8, ok.replace('"(2.5, -1.5)"', '"(2.5, -1.5)"z')),
        ("f", 9, "abc" + ok[1:]),
        ("f", 10, "null" + ok[1:]),
        ("f", 11, "99999999999999999999" + ok[1:]),
        ("f", 12, ",,,,,,,,,,,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_report_lines(df).collect()}
    assert set(parsed) == {2, 3, 6, 7, 8, 9, 10, 11, 12}
    assert {k for k, r in parsed.items() if r.good} == {2, 3, 10, 12}
    assert parsed[2].fields[2] == 'x, "q"' and parsed[2].fields[8] == "A ST / B ST"
    assert parsed[10].fields[0] is None
    assert parsed[12].fields == [None] * 13


def test_ingest_and_quarantine_cover_every_data_line(spark, out_dir):
    source = data_dir("odd")
    table = ingest.ingest_report_csv(spark, source, out_dir)
    quarantine = ingest.quarantine_report_lines(spark, source, out_dir)
    lines = spark.read.parquet(f"{source}/report_lines.parquet")
    data_lines = lines.where("line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''").count()
    assert table.count() + quarantine.count() == data_lines
    keys = table.select("file_name", "line_no").union(quarantine.select("file_name", "line_no"))
    assert keys.distinct().count() == data_lines
    assert table.columns[:3] == ["file_name", "line_no", "incident_id"]


def test_stored_tables_round_trip(spark, out_dir):
    source = data_dir("odd")
    cleaned = ingest.clean_offence_reports(spark, source, out_dir)
    by_year = ingest.write_reports_by_year(spark, source, out_dir)
    assert by_year.columns == cleaned.columns
    assert by_year.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(by_year).count() == 0
    assert by_year.where("year IS NULL").count() == cleaned.where("year IS NULL").count() > 0


def test_more_years_than_open_files(spark, out_dir):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.range(300, numPartitions=2).withColumn("year", F.expr("cast(nullif(id % 50, 7) as int)"))
    write_partitioned_by_year(rows, f"{out_dir}/years")
    stored = spark.read.parquet(f"{out_dir}/years")
    assert stored.exceptAll(rows).count() == 0 and stored.count() == 300 and spark.conf.get(key) == before


def test_year_filter_prunes_partitions(spark, out_dir):
    source = data_dir("sf0.01")
    by_year = ingest.write_reports_by_year(spark, source, out_dir)
    plan = by_year.where("year = 2016")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_export_index_is_dense_in_offence_id_order(spark, out_dir):
    source = data_dir("odd")
    export = ingest.export_reports_for_mapping(spark, source, out_dir, single_file=False).collect()
    assert sorted(r.row_index for r in export) == list(range(len(export)))
    ordered = [r.offence_id for r in sorted(export, key=lambda r: r.row_index)]
    keys = [(o is not None, (o or "").encode("utf-8")) for o in ordered]
    assert keys == sorted(keys)
    parts = sorted(glob.glob(f"{out_dir}/mapping_export/*/*/part-*.csv"))
    written = [spark.read.option("header", True).option("multiLine", True).csv(part) for part in parts]
    assert all(part.columns[0] == "row_index" for part in written)
    assert [int(r.row_index) for part in written for r in part.select("row_index").collect()] == list(range(len(export)))


def test_mapping_export_is_one_file_in_index_order(spark, out_dir):
    source = data_dir("sf0.001")
    rows = ingest.export_reports_for_mapping(spark, source, out_dir)
    path, = glob.glob(f"{out_dir}/mapping_export/*/run-*/offences.csv")
    with open(path, newline="") as file:
        header, *lines = csv.reader(file)
    assert header == rows.columns and [int(line[0]) for line in lines] == list(range(rows.count()))
    assert len(glob.glob(f"{out_dir}/mapping_export/*/run-*/parts/part-*")) > 1
    ids = {r.row_index: r.offence_id for r in rows.collect()}
    assert all(line[13] == (ids[int(line[0])] or "") for line in lines)
