"""Filling missing values from what other offence rows say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import on_map

#: What can be filled, and the columns that link a row to those that may know the value, in turn.
FILLED = {"category": ("description",), "district": ("incident_id", "address"), "address": ("incident_id",),
          "point": ("incident_id", "address"), "incident_date": ("incident_id",)}


def repair_reports(df: DataFrame) -> DataFrame:
    """Cleaned rows with missing categories, districts, addresses, points and dates filled, and what was ``filled``.

    A missing value becomes the commonest one among the rows of the same incident (for a
    category: with the same description), or else, for districts and points, at the same
    address; of equally common ones, the smallest. All are judged on the rows as given.
    Only rows that miss something are joined to what others say.
    """
    point = F.when(on_map(), F.struct("x", "y"))
    rows = df.withColumn("point", point)
    missing = F.greatest(*[F.col(c).isNull() for c in FILLED])
    found = rows.where(missing)
    for link in ("description", "incident_id", "address"):
        known = [c for c, links in FILLED.items() if link in links]
        commonest = rows.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("_link")).agg(
            *[F.mode(c, True).alias(f"_{link}_{c}") for c in known])
        found = found.join(commonest, F.col(link) == F.col("_link"), "left").drop("_link")
    values = {c: F.coalesce(c, *[f"_{link}_{c}" for link in links]) for c, links in FILLED.items()}
    gained = F.array_compact(F.array(*[F.when(F.col(c).isNull() & values[c].isNotNull(), F.lit(c)) for c in FILLED]))
    found = found.select(*[c for c in df.columns if c not in FILLED], *[v.alias(c) for c, v in values.items()], gained.alias("filled"))
    dated = F.array_contains("filled", "incident_date")
    for part, of in (("month", F.month), ("day", F.dayofmonth), ("year", F.year)):
        found = found.withColumn(part, F.when(dated, of("incident_date")).otherwise(F.col(part)))
    placed = F.array_contains("filled", "point")
    for axis in "xy":
        found = found.withColumn(axis, F.when(placed, F.col("point")[axis]).otherwise(F.col(axis)))
    whole = rows.where(~missing).withColumn("filled", F.array().cast("array<string>"))
    return whole.select(*df.columns, "filled").union(found.select(*df.columns, "filled"))
