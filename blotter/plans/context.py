"""Where jobs keep their outputs, models and streaming state.

Everything a job writes goes under one root, read from the session: the
setting ``blotter.output.dir`` if present, else the shared folder that the
cluster names in ``spark.checkpoint.dir``. Nothing here picks a
machine-local temporary folder.

Results replace each other without anything being deleted: every run writes a
new folder, and the newest finished one counts.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import SparkSession

from blotter.sources.tables import finished_runs, newest_finished


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; keep its parent so
        # that state survives a restart of the application.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or blotter.output.dir) to a folder "
        "that every executor can reach"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for reports, staged tables, models and stream state."""
    explicit = spark.conf.get("blotter.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/blotter"


def source_key(source_dir: str) -> str:
    """A short stable key for a source folder, so outputs of different inputs never mix.

    A local path and its ``file:`` URI name the same folder.
    """
    plain = re.sub(r"^file:/+", "/", source_dir).rstrip("/")
    return hashlib.sha1(plain.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one job's outputs: ``<out_dir or root>/<job>``."""
    root = out_dir.rstrip("/") if out_dir else output_root(spark)
    return f"{root}/{job}"


def state_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str:
    """Folder for a job's outputs and state that belong to one input (reports, tables, models, stream checkpoints)."""
    return f"{job_dir(spark, job, out_dir)}/{source_key(source_dir)}"


def new_output(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str:
    """A folder that does not exist yet for one run's result; names sort by time."""
    return f"{state_dir(spark, job, source_dir, out_dir)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_output(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str | None:
    """The newest result of the job that was written to its end, None if there is none."""
    return newest_finished(spark, state_dir(spark, job, source_dir, out_dir))


def superseded_outputs(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> list[str]:
    """The finished results of the job that a newer one has replaced. Nothing reads them any more but jobs that began before."""
    return finished_runs(spark, state_dir(spark, job, source_dir, out_dir))[:-1]
