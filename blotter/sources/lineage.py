"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from blotter.sources.settings import bounded_tasks, setting


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's reliable checkpoint folder and return the stored copy.

    An eager checkpoint runs one job to materialise the rows and another to
    write them; the rows are kept in memory or on disk for the moment between,
    so the plan runs once. The stored copy survives the loss of executors and
    later steps no longer depend on the plan that made it.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


@contextmanager
def dealt_once(df: DataFrame) -> Iterator[DataFrame]:
    """Let the steps inside use ``df`` several times, though it is read and shuffled only once.

    Its rows stay on the executors' disks, not in memory, until the block ends; all
    results have to be computed by then. Spark keeps to the partitions of ``df``
    as planned, so that groupings and joins by the same columns need no other shuffle.
    """
    with setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false"):
        kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def computed_once(*steps: DataFrame) -> Iterator[None]:
    """While the block runs, compute each of ``steps`` once for all queries that contain it.

    Spark recognises a step by its plan, so the queries need not know of this. The
    first one that needs a step leaves its rows on the executors' disks for the others.
    """
    with ExitStack() as kept:
        for step in steps:
            with bounded_tasks(step.sparkSession):
                step.persist(StorageLevel.DISK_ONLY)
            kept.callback(step.unpersist)
        yield
