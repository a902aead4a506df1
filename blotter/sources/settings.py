"""Session settings that hold for one step."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# The most that one task reads from files and from a shuffle. A grouping by incident holds nearly
# every row that it reads, and the stored columns are small: 32 MB are about 1.5 million offences.
FILE_BYTES = 32 << 20
SHUFFLE_BYTES = 16 << 20


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Run the jobs inside with ``key`` set to ``value``; the session has its own value again afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def byte_count(size: str) -> int:
    """The bytes of a size as Spark's settings give it, such as ``64m``, ``64MB`` or ``67108864b``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Run the jobs inside with more tasks, not larger ones, as tables grow; a session's own lower limits hold."""
    limits = {"spark.sql.files.maxPartitionBytes": FILE_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES}
    with ExitStack() as settings:
        for key, most in limits.items():
            settings.enter_context(setting(spark, key, min(most, byte_count(spark.conf.get(key)))))
        yield
