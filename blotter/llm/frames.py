"""Adding columns that are computed from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_arrow_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list],
                       drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of the schema text ``added``, whose values ``compute`` gives for a batch.

    An input column whose name equals that of an added one, in either case, gives way to it.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new} | {name.lower() for name in drop}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + list(new))
    names = schema.names

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + compute(batch), names=names)

    return df.mapInArrow(run, schema)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.names.index(name))
