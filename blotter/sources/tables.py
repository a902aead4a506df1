"""Reading the stored tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _storage(spark: SparkSession, path: str):
    """``path`` and the storage it lies on, whatever kind Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file and not a folder."""
    place, files = _storage(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    place, files = _storage(spark, path)
    return files.getContentSummary(place).getLength()


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, without its storage's name."""
    place, files = _storage(spark, path)
    return files.makeQualified(place).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the name of its storage, by default the cluster's, as programs other than Spark need it."""
    place, files = _storage(spark, path)
    uri = files.makeQualified(place).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Full URIs of the part files in a folder that Spark wrote, in the order of their tasks."""
    place, files = _storage(spark, f"{folder}/part-*")
    return [f"{full_uri(spark, folder)}/{name}" for name in sorted(str(f.getPath().getName()) for f in files.globStatus(place) or [])]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Leave the mark that Spark's own writers leave in a folder they have completed."""
    place, files = _storage(spark, f"{folder}/_SUCCESS")
    files.create(place).close()


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """The ``run-`` folders in ``folder`` that were written to their end, the oldest first."""
    place, files = _storage(spark, f"{folder}/run-*/_SUCCESS")
    names = [str(found.getPath().getParent().getName()) for found in files.globStatus(place) or []]
    return [f"{folder}/{name}" for name in sorted(names)]


def newest_finished(spark: SparkSession, folder: str) -> str | None:
    """Of the ``run-`` folders in ``folder``, the last by name that was written to its end."""
    return (finished_runs(spark, folder) or [None])[-1]
