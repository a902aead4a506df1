"""Readers and writers: Parquet tables, CSV export lines, reports and staging tables."""

from blotter.sources.sinks import (
    append_json_report,
    join_files,
    stage_counts,
    write_buckets,
    write_csv_report,
    write_parquet_table,
    write_partitioned_by_year,
)
from blotter.sources.tables import read_table, table_path

__all__ = [
    "append_json_report",
    "join_files",
    "read_table",
    "stage_counts",
    "table_path",
    "write_buckets",
    "write_csv_report",
    "write_parquet_table",
    "write_partitioned_by_year",
]
