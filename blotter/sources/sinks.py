"""Report writers and the comma-delimited staging tables."""

from __future__ import annotations

import hashlib
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.settings import FILE_BYTES, setting

COPY_BYTES = 16 << 20
OPEN_FILES = 32


def write_csv_report(df: DataFrame, path: str, header: bool = True,
                     single_file: bool = True) -> None:
    """Write a report as CSV with a header row to a new folder.

    ``single_file`` folds the result into one part file. Use it only for
    results whose size does not grow with the input (rankings, league
    tables); row-level outputs should keep their partitions.
    """
    out = df.coalesce(1) if single_file else df
    # Spark's CSV writer trims values by default; text is kept exactly.
    (out.write.option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def append_json_report(df: DataFrame, path: str) -> None:
    """Append the rows as JSON records, one part file per call."""
    df.coalesce(1).write.mode("append").json(path)


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table to a new folder."""
    df.write.parquet(path)


def write_buckets(df: DataFrame, path: str, table: str, column: str, buckets: int) -> None:
    """Write Parquet to a new folder as the catalog table ``table``, its rows dealt over ``buckets`` by ``column``.

    Joins and groupings by that column then leave the rows where they are. Rows
    that lie in as many partitions by the column already make one file each.
    """
    df.write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(table)


def write_partitioned_by_year(df: DataFrame, path: str, column: str = "year") -> None:
    """Write Parquet partitioned by year to a new folder.

    NULL years land in Spark's default partition and read back as NULL. A task
    keeps a file open for each year that it meets, up to ``OPEN_FILES``, and so
    writes its rows as they come; only what is left beyond that many is sorted. There is
    no shuffle: offence rows arrive roughly in date order, so most input splits
    hold one or two years and write one or two files each; a shuffle by year
    alone would funnel a whole year into one task. A row group is never split
    between tasks, so its size is limited to what one task should read.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        df.write.partitionBy(column).option("parquet.block.size", FILE_BYTES).parquet(path)


def stage_counts(counts: DataFrame, table: str, path: str) -> DataFrame:
    """Store counts as a comma-delimited catalog table and return that table.

    Its files go to the new folder ``path``. The table's name is ``table`` and a
    key of that folder, so runs that overlap keep their own counts, and no table of
    anyone else's is touched. Later steps read the staged table, not the plan
    that made it, so the count job runs once.
    """
    name = f"{table}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"
    (counts.write.format("csv")
     .option("sep", ",")
     .option("escape", '"')
     .option("multiLine", True)
     .option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("path", path)
     .saveAsTable(name))
    return counts.sparkSession.table(name)


def join_files(spark: SparkSession, parts: list[str], target: str, first: bytes = b"") -> None:
    """Write one file: ``first``, then the bytes of the files ``parts`` in their order.

    All are given as full URIs. One file has one writer, so a single task copies them; it does nothing else.
    """
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(target)
        # Should the task run twice, the second copy takes the place of the first as a whole.
        unfinished = f"{path}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write(first)
            for part in parts:
                with files.open_input_stream(FileSystem.from_uri(part)[1]) as source:
                    shutil.copyfileobj(source, out, COPY_BYTES)
        files.move(unfinished, path)
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(copy, "id bigint").collect()
