"""Keeping the offence table current and its spellings alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.schema import CLEAN_COLUMNS

SPELLED_COLUMNS = ("category", "district", "resolution", "address")


def merge_offences(store: DataFrame, arrived: DataFrame, order: Sequence[str] = ("file_name", "line_no"),
                   stored: Column | None = None) -> DataFrame:
    """The cleaned rows of ``store`` with those of ``arrived`` merged in by offence_id, one row for each.

    An arrived row replaces a stored one whole, NULLs included; of several, the
    last in ``order`` counts. ``source`` says where a row is from, 'export' or
    ``stored``, by default 'store'. Arrived rows without offence_id are left out; stored ones count as
    one offence. The rows are shuffled first, so that no task sorts its whole input before.
    """
    def rows(df: DataFrame, source: Column, place: Column) -> DataFrame:
        return df.select("offence_id", F.struct(*CLEAN_COLUMNS, source.alias("source")).alias("row"), place.alias("place"))

    new = rows(arrived.where(F.col("offence_id").isNotNull()), F.lit("export"), F.struct(*order))
    old = rows(store, F.lit("store") if stored is None else stored, F.lit(None).cast(new.schema["place"].dataType))
    # A NULL place is the smallest, but max_by passes over rows whose order is NULL.
    both = old.union(new).withColumn("place", F.struct("place"))
    return both.repartition("offence_id").groupBy("offence_id").agg(F.max_by("row", "place").alias("row")).select("row.*")


def replace_offences(store: DataFrame, arrived: DataFrame, buckets: int, order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """``merge_offences`` for a ``store`` that holds each offence once, in ``buckets`` by offence_id.

    Only the arrived rows are shuffled. ``last_load`` is 'export' for them; other rows keep theirs.
    """
    row = F.struct(*CLEAN_COLUMNS, F.lit("export").alias("last_load"))
    newest = (arrived.where(F.col("offence_id").isNotNull()).repartition(buckets, "offence_id")
              .groupBy("offence_id").agg(F.max_by(row, F.struct(*order)).alias("new")))
    return store.join(newest, "offence_id", "full").select(
        *[F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in [*CLEAN_COLUMNS, "last_load"]])


def usable_updates(updates: DataFrame) -> DataFrame:
    """(offence_id, recorded_at, update_id, outcome) of the entries that name an offence, a time and an outcome."""
    return (updates.where("pd_id IS NOT NULL AND recorded_at IS NOT NULL AND resolution <> ''")
            .select(F.col("pd_id").alias("offence_id"), "recorded_at", "update_id", F.col("resolution").alias("outcome")))


def latest_outcomes(updates: DataFrame) -> DataFrame:
    """(offence_id, outcome): the outcome recorded last for each offence; of entries at one time, the last number's."""
    return (usable_updates(updates).groupBy("offence_id")
            .agg(F.max_by("outcome", F.struct("recorded_at", "update_id")).alias("outcome")))


def spelling_key(value: Column) -> Column:
    """The lower-case words of a text; everything but letters, marks and numbers only separates them."""
    return F.array_join(F.regexp_extract_all(F.lower(value), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), " ")


def spelling_variants(df: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS) -> DataFrame:
    """(column_name, value, n, standard) for values that differ from another one only in case, spacing or punctuation.

    ``standard`` is the spelling with the most rows, on a tie the first in byte
    order. Texts without a word have no variants.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = (df.select(named.alias("v")).select("v.*").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("key", spelling_key(F.col("value"))).where(F.col("key") != F.lit("")))
    alike = Window.partitionBy("column_name", "key")
    return (counts.withColumn("spellings", F.count(F.lit(1)).over(alike))
            .withColumn("standard", F.min(F.struct(-F.col("n"), "value")).over(alike)["value"])
            .where(F.col("spellings") > 1).select("column_name", "value", "n", "standard"))


def apply_spellings(df: DataFrame, variants: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS) -> DataFrame:
    """``df`` with the standard spelling in place of every variant; all rows are kept."""
    out = df
    for c in columns:
        own = (variants.where((F.col("column_name") == F.lit(c)) & (F.col("value") != F.col("standard")))
               .select(F.col("value").alias(c), F.col("standard").alias("_standard")))
        out = out.join(own, c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(df.columns)
