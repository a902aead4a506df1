"""Stream sources, the per-batch upsert sink, and helpers to run a query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.sources.tables import is_file, is_missing
from blotter.schema import RAW_SCHEMA

REPORT_LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("line", StringType(), True),
])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    State that grows with the data (seen record ids, per-incident category
    sets, open windows) then lives off the JVM heap. Each micro-batch commits
    only a changelog of the keys it touched, unless the session chose
    otherwise, instead of a snapshot of the whole store. The provider is
    recorded in each new checkpoint.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(_CHANGELOG_KEY, None) is None:
        spark.conf.set(_CHANGELOG_KEY, "true")


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder as they arrive.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream watches a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def offence_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw offence rows as a stream."""
    return parquet_stream(spark, path, RAW_SCHEMA, max_files_per_trigger)


def report_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export-file lines as a stream."""
    return parquet_stream(spark, path, REPORT_LINE_SCHEMA, max_files_per_trigger)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet table with exactly-once commits."""
    writer = (df.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append")
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def start_upsert_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows under ``path/batch=<id>``.

    A batch that is run again after a failure adds the same rows once more,
    which changes nothing: ``read_latest`` takes one row for each key.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")

    writer = (df.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .outputMode("update")
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_count_sink(df: DataFrame, path: str, checkpoint: str, count: str, trigger: dict | None = None) -> StreamingQuery:
    """Count equal rows over all micro-batches; each batch writes the totals so far under ``path/batch=<id>``.

    The totals start from those of the batch before, so a batch that is run again
    after a failure writes the same ones. Use it for few different rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias(count))
        if batch_id:
            before = batch.sparkSession.read.schema(totals.schema).parquet(f"{path}/batch={batch_id - 1}")
            totals = totals.union(before).groupBy(*batch.columns).agg(F.sum(count).alias(count))
        # Not coalesce(1), by which one task would do the counting of all partitions.
        totals.repartition(1).write.mode("append").parquet(f"{path}/batch={batch_id}")

    return (df.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .outputMode("update")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def snapshot_dir(table: str) -> str:
    """Folder of the compacted snapshots of an upsert table."""
    return table.rstrip("/") + "_snapshots"


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The batch id covered by the newest snapshot of ``table``, or None."""
    try:
        snaps = spark.read.parquet(snapshot_dir(table))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return snaps.agg(F.max("upto")).first()[0]


def _newest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    latest = rows.groupBy(*keys).agg(newest) if keys else rows.agg(newest)
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def _upserts(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows a reader needs: the newest snapshot plus the batches written after it."""
    written = spark.read.parquet(table)
    upto = latest_snapshot(spark, table)
    if upto is None:
        return written
    snap = (spark.read.parquet(f"{snapshot_dir(table)}/upto={upto}")
            .select(*keys, *values, F.lit(upto).cast(written.schema["batch"].dataType).alias("batch")))
    return written.where(F.col("batch") > F.lit(upto)).unionByName(snap)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                schema: StructType) -> DataFrame:
    """The newest value of every key written by ``start_upsert_sink``.

    Reads the newest snapshot of ``compact_upserts`` and only the batches
    written after it; older batch folders are pruned by partition filter.
    ``schema`` describes the aggregate rows; with no batch written yet the
    result is empty.
    """
    try:
        rows = _upserts(spark, path, keys, values)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    return _newest(rows, keys, values)


def compact_upserts(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Write a snapshot of the newest row per key up to the last written batch.

    Safe while the stream runs: only batches up to the last one seen are
    folded in, and the snapshot goes to a new folder named by that batch id
    (writing it again adds equal rows). Nothing is deleted; later reads skip the
    folded batches. Returns the batch id covered, or None when nothing was
    written yet.
    """
    try:
        written = spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    upto = written.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    rows = _upserts(spark, path, keys, values).where(F.col("batch") <= F.lit(upto))
    _newest(rows, keys, values).write.mode("append").parquet(f"{snapshot_dir(path)}/upto={upto}")
    return upto


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish (an ``availableNow`` trigger stops when caught up)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
