"""Shared steps of the jobs: loading and cleaning the tables, finishing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean_reports
from blotter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from blotter.sources import append_json_report, read_table, write_csv_report
from blotter.sources.lineage import checkpoint
from blotter.sources.settings import bounded_tasks


def raw_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "offence_reports")


def cleaned_reports(spark: SparkSession, source_dir: str, stored_table: str | None = None) -> DataFrame:
    """The cleaned offence rows; projections and filters applied later reach the scan.

    They are cleaned from the raw table, or read from ``stored_table``, which
    holds them already: a folder or a table's name. If it is partitioned by
    year, a job over one year reads that year alone.
    """
    if stored_table and "/" in stored_table:
        return spark.read.schema(CLEAN_SCHEMA).parquet(stored_table)
    if stored_table:
        return spark.table(stored_table).select(*CLEAN_COLUMNS)
    return clean_reports(raw_reports(spark, source_dir))


def offence_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "offence_classes")


def csv_report(result: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write ``result`` as CSV with a header and return it as stored.

    Using the returned DataFrame does not run the analysis a second time: it
    reads the file just written or, for a report of many part files, the
    checkpoint that they were written from, which splits across tasks.
    """
    with bounded_tasks(result.sparkSession):
        if not single_file:
            kept = checkpoint(result)
            write_csv_report(kept, path, single_file=False)
            return kept
        write_csv_report(result, path)
    # The writer leaves NULL unquoted and empty and writes an empty string as
    # "". A null marker that never occurs in text keeps the two apart on read.
    # Quoted values may span lines, so the file is parsed whole.
    return (result.sparkSession.read.schema(result.schema)
            .option("header", True).option("escape", '"')
            .option("nullValue", "\u0000")
            .option("multiLine", True)
            .csv(path))


def json_dashboard(result: DataFrame, path: str) -> DataFrame:
    """Append ``result`` as JSON records to a dashboard folder and return it.

    Dashboard results are a handful of rows; they are checkpointed, so the
    returned DataFrame does not repeat the scan and a later run reads the tables anew.
    """
    with bounded_tasks(result.sparkSession):
        kept = checkpoint(result)
    append_json_report(kept, path)
    return kept
