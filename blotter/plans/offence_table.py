"""The stored offence table: one name that stands for the newest finished version.

Every load writes a new folder, so a reader keeps the version that it began
with, and a load that fails leaves nothing behind that a reader would find. The
finished folders on storage decide which version is the newest. The loads that
follow each other keep each offence once, in buckets by its id, so that a load
moves only the rows that it brings. The name is a
view in the session's catalog; a catalog that all applications share gives
it to all of them, and others look it up again with ``offence_table``.
"""

from __future__ import annotations

import math
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions import blank_to_null
from blotter.operators.cleaning import clean_reports
from blotter.operators.merging import latest_outcomes, replace_offences
from blotter.plans.common import raw_reports
from blotter.plans.context import new_output, newest_output, source_key, state_dir
from blotter.sources import read_table, table_path, write_buckets, write_parquet_table, write_partitioned_by_year
from blotter.sources.csv_lines import ingest_lines
from blotter.sources.tables import is_missing, stored_bytes

TABLE = "offence_table"
# Stored bytes of the raw table for each bucket; a task holds the rows of one in memory.
BUCKET_BYTES = 4 << 20


def _bucket_table(path: str) -> str:
    """The catalog's name for the version at ``path``, if it is stored in buckets."""
    return f"{TABLE}_version_{source_key(path)}"


def _buckets(path: str) -> int | None:
    """In how many buckets by offence the version at ``path`` is stored; its folder's name says so."""
    found = re.search(r"-buckets-(\d+)$", path)
    return int(found[1]) if found else None


def _point_at(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Let ``name`` stand for the Parquet files at ``path``, in one step for its readers."""
    try:
        stored = spark.read.parquet(path)
        files = f"parquet.`{path.replace('`', '``')}`"
    except AnalysisException as error:
        # A table without rows that is split by year has no files.
        if schema is None or not is_missing(error):
            raise
        stored, files = None, f"VALUES ({', '.join(['NULL'] * len(schema))}) AS none({', '.join(f'`{c}`' for c in schema.names)}) WHERE false"
    if stored and _buckets(path):
        files = _bucket_table(path)
        # Another application's catalog may not know the version yet.
        if not spark.catalog.tableExists(files):
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
            spark.sql(f"CREATE TABLE {files} ({kinds}) USING parquet CLUSTERED BY (offence_id) INTO {_buckets(path)} BUCKETS LOCATION '{place}'")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema or stored.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {files}")


def offence_table(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                  schema: StructType | None = None) -> str | None:
    """The name of the stored offence table, moved to its newest finished version; None before the first load.

    Every job takes the name as its ``stored_table``, and SQL can query it.
    """
    path = newest_output(spark, TABLE, source_dir, out_dir)
    if path is None:
        return None
    name = f"{TABLE}_{source_key(state_dir(spark, TABLE, source_dir, out_dir))}"
    _point_at(spark, name, path, schema)
    return name


def store_offences(rows: DataFrame, source_dir: str, out_dir: str | None = None, by_year: bool = False,
                   buckets: int | None = None) -> str:
    """Make ``rows`` the next version of the stored offence table and return the table's name.

    A load's other results have to be written before this. Loads that start from
    the table must not overlap: the one that ends last would undo the other.
    ``buckets`` is for rows that hold each offence once, in as many partitions by offence_id.
    """
    spark = rows.sparkSession
    path = new_output(spark, TABLE, source_dir, out_dir)
    if buckets:
        path = f"{path}-buckets-{buckets}"
        write_buckets(rows, path, _bucket_table(path), "offence_id", buckets)
    else:
        write = write_partitioned_by_year if by_year else write_parquet_table
        write(rows, path)
    return offence_table(spark, source_dir, out_dir, rows.schema)


def _buckets_for(spark: SparkSession, path: str) -> int:
    return max(1, math.ceil(stored_bytes(spark, path) / BUCKET_BYTES))


def _each_once(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """One row for each ``key``. Shuffled first, so that no task sorts its whole input before."""
    return rows.repartition(buckets, key).dropDuplicates([key])


def load_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """Begin the table anew with the cleaned offence rows, one for each offence."""
    buckets = _buckets_for(spark, table_path(source_dir, "offence_reports"))
    # The raw rows are smaller than the cleaned ones.
    raw = raw_reports(spark, source_dir).withColumn("pd_id", blank_to_null(F.col("pd_id")))
    rows = clean_reports(_each_once(raw, "pd_id", buckets))
    return store_offences(rows.withColumn("last_load", F.lit("history")), source_dir, out_dir, buckets=buckets)


def load_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """Merge the export files' lines into the table; bad lines change nothing."""
    table = spark.table(offence_table(spark, source_dir, out_dir))
    path = newest_output(spark, TABLE, source_dir, out_dir)
    buckets = _buckets(path)
    if not buckets:
        buckets = _buckets_for(spark, path)
        table = _each_once(table, "offence_id", buckets)
    arrived, _ = ingest_lines(read_table(spark, source_dir, "report_lines"))
    return store_offences(replace_offences(table, arrived, buckets), source_dir, out_dir, buckets=buckets)


def load_outcomes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """Give every offence the latest outcome that was recorded for it."""
    table = spark.table(offence_table(spark, source_dir, out_dir))
    buckets = _buckets(newest_output(spark, TABLE, source_dir, out_dir))
    updates = read_table(spark, source_dir, "resolution_updates")
    latest = latest_outcomes(updates.repartition(buckets, "pd_id") if buckets else updates)
    outcome = F.translate("outcome", ",", ";")
    rows = (table.join(latest, "offence_id", "left")
            .withColumn("resolution", F.coalesce(outcome, "resolution"))
            .withColumn("last_load", F.when(F.col("outcome").isNotNull(), "outcome").otherwise(F.col("last_load"))))
    return store_offences(rows.select(table.columns), source_dir, out_dir, buckets=buckets)


def current_offence_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the history, then the export files, then the recorded outcomes, and read the table by its name."""
    for load in (load_history, load_exports, load_outcomes):
        name = load(spark, source_dir, out_dir)
    return spark.table(name)


