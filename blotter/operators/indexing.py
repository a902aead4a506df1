"""A dense 0-based row index in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted inside each
partition; the per-partition row counts (one small row per partition) give
each partition its starting offset, and a row's index is that offset plus its
position in the partition. The tagged rows are checkpointed first, to the
session's reliable checkpoint folder, so both uses see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.lineage import checkpoint


def with_row_index(df: DataFrame, order_by: str, index: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """``df`` with ``index`` first: 0.. in ascending order of ``order_by``, NULLs first."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that tie on the order key (a hot key, or many NULLs) are spread by a
    # hash of the whole row, so no single range partition has to hold them all.
    order = [F.col(order_by).asc_nulls_first(), F.xxhash64(*[F.col(c) for c in df.columns]).asc()]
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .transform(checkpoint))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One offset row per partition: a size fixed by the partition count. The
    # broadcast join keeps the tagged rows where they are, so partition order
    # still matches index order.
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .select((F.col("_offset") + position).alias(index),
                          *[c for c in df.columns]))
