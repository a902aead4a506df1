"""Which offence categories occur together in incidents.

An incident is a basket of categories. Incidents can be very large and one
incident may hold a big share of all rows, so nothing here collects an
incident's raw rows: rows are first reduced to one row per (incident,
category), which Spark combines map-side, and only those reduced rows, at
most one per distinct category, are gathered per incident. Pair work per
incident is therefore bounded by the square of the number of distinct
categories, never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from blotter.sources.lineage import checkpoint
from blotter.schema import CATCH_ALL_CATEGORY


def _with_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("incident_id").isNotNull())


def incident_category_counts(df: DataFrame, only_ids: bool = True) -> DataFrame:
    """(incident_id, category, n): rows per category inside each incident.

    Rows without an incident are left out, or count as one unless ``only_ids``.
    """
    return ((_with_ids(df) if only_ids else df).where(F.col("category").isNotNull())
            .groupBy("incident_id", "category")
            .agg(F.count(F.lit(1)).alias("n")))


def incident_categories(df: DataFrame) -> DataFrame:
    """(incident_id, cats): the category counts of each incident, and of all rows without one, in one list."""
    return (incident_category_counts(df, only_ids=False).groupBy("incident_id")
            .agg(F.collect_list(F.struct("category", "n")).alias("cats")))


def multi_offence_incidents(df: DataFrame) -> DataFrame:
    """(incident_id, n) for incidents with more than one row, repeats counted."""
    return (_with_ids(df).groupBy("incident_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def anchor_incidents(df: DataFrame, anchor: str = "VEHICLE THEFT") -> DataFrame:
    """Multi-offence incidents with at least one row of the anchor category."""
    return (_with_ids(df).groupBy("incident_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("category") == F.lit(anchor)).alias("_anchor_rows"))
            .where((F.col("n") > 1) & (F.col("_anchor_rows") > 0))
            .select("incident_id"))


def incident_companions(df: DataFrame, anchor: str = "VEHICLE THEFT",
                        exclude: Sequence[str] = (CATCH_ALL_CATEGORY,),
                        min_repeats: int = 2) -> DataFrame:
    """(incident_id, category, n) for categories repeated beside the anchor.

    Only categories with at least ``min_repeats`` rows in an anchor incident
    count; a companion seen once adds nothing. An anchor row plus a companion
    row already make the incident a multi-offence one, so no separate
    incident count is needed.
    """
    anchored = (_with_ids(incident_categories(df))
                .where(F.exists("cats", lambda c: c["category"] == F.lit(anchor))))

    def companion(c):
        ok = (c["category"] != F.lit(anchor)) & (c["n"] >= max(min_repeats, 1))
        return ok & ~c["category"].isin(*exclude) if exclude else ok

    return anchored.select("incident_id", F.inline(F.filter("cats", companion)))


def companion_totals(df: DataFrame, anchor: str = "VEHICLE THEFT",
                     exclude: Sequence[str] = (CATCH_ALL_CATEGORY,),
                     min_repeats: int = 2) -> DataFrame:
    """(category, n): repeated companions of the anchor summed over incidents."""
    return (incident_companions(df, anchor, exclude, min_repeats)
            .groupBy("category").agg(F.sum("n").alias("n")))


def companion_totals_all_anchors(df: DataFrame, exclude: Sequence[str] = (CATCH_ALL_CATEGORY,),
                                 min_repeats: int = 2) -> DataFrame:
    """(anchor, category, n): ``companion_totals`` for every category as anchor, in one pass."""
    per_incident = (incident_category_counts(df)
                    .groupBy("incident_id")
                    .agg(F.collect_list(F.struct("category", "n")).alias("cats")))
    excluded = list(exclude)

    def companions_of(a):
        def keep(c):
            ok = (c["category"] != a["category"]) & (c["n"] >= max(min_repeats, 1))
            return ok & ~c["category"].isin(*excluded) if excluded else ok
        return F.transform(F.filter("cats", keep),
                           lambda c: F.struct(a["category"].alias("anchor"),
                                              c["category"].alias("category"),
                                              c["n"].alias("n")))

    rows = per_incident.select(F.inline(F.flatten(F.transform("cats", companions_of))))
    return rows.groupBy("anchor", "category").agg(F.sum("n").alias("n"))


def incident_baskets(df: DataFrame) -> DataFrame:
    """(incident_id, categories): each incident's row categories, repeats kept, sorted.

    The list is rebuilt from per-category counts, so the shuffle carries one
    row per (incident, category) and task rather than every offence row.
    """
    per_category = incident_category_counts(df)
    return (per_category.groupBy("incident_id")
            .agg(F.array_sort(F.collect_list(F.struct("category", "n"))).alias("_c"))
            .select("incident_id",
                    F.flatten(F.transform("_c", lambda s: F.array_repeat(s["category"], s["n"].cast("int"))))
                    .alias("categories")))


def category_sets(df: DataFrame) -> DataFrame:
    """(incident_id, items): the sorted distinct categories of each incident."""
    return (_with_ids(df).where(F.col("category").isNotNull())
            .groupBy("incident_id")
            .agg(F.array_sort(F.collect_set("category")).alias("items")))


def pair_incidents(sets: DataFrame) -> DataFrame:
    """(category_a, category_b, incidents) from (incident_id, items) sorted distinct sets."""
    def pairs_from(a, i):
        rest = F.slice("items", i + 2, F.size("items"))
        return F.transform(rest, lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))

    pairs = sets.select(F.inline(F.flatten(F.transform("items", pairs_from))))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("incidents"))


def category_pairs(df: DataFrame, ordered: bool = True) -> DataFrame:
    """(category_a, category_b, incidents): incidents holding both, a < b, highest first.

    ``ordered=False`` skips the final sort when the pairs feed another step.
    """
    pairs = pair_incidents(category_sets(df))
    return pairs.orderBy(F.desc("incidents"), "category_a", "category_b") if ordered else pairs


def category_dependencies(df: DataFrame) -> DataFrame:
    """(category, depends_on, dependency): shared incidents / rows of ``category``.

    The denominator counts rows, not incidents, so this is not rule
    confidence. Both directions of every pair are listed.
    """
    incidents = incident_categories(df).withColumn("cats", F.array_sort("cats"))

    def entries(c, i):
        """The category's rows, and one shared incident with every category after it."""
        after = F.when(F.col("incident_id").isNotNull(), F.slice("cats", i + 2, F.size("cats"))).otherwise(F.array().cast(cats))
        shared = F.transform(after, lambda o: F.struct(c["category"].alias("a"), o["category"].alias("b"), F.lit(1).cast("bigint").alias("n")))
        return F.concat(F.array(F.struct(c["category"].alias("a"), F.lit(None).cast("string").alias("b"), c["n"].alias("n"))), shared)

    cats = incidents.schema["cats"].dataType
    sums = incidents.select(F.inline(F.flatten(F.transform("cats", entries)))).groupBy("a", "b").agg(F.sum("n").alias("n"))
    # What is left is a row for each category and pair; pairs count in both directions.
    there, back = (F.struct(F.col(x).alias("category"), F.col(y).alias("depends_on"), "n") for x, y in ("ab", "ba"))
    both = sums.select(F.inline(F.when(F.col("b").isNull(), F.array(there)).otherwise(F.array(there, back))))
    rows = F.sum(F.when(F.col("depends_on").isNull(), F.col("n"))).over(Window.partitionBy("category"))
    return (both.withColumn("rows", rows).where(F.col("depends_on").isNotNull())
            .select("category", "depends_on", (F.col("n") / F.col("rows")).alias("dependency")))


def top_dependencies(df: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest dependencies, ties broken by category then depends_on."""
    return (category_dependencies(df)
            .orderBy(F.desc("dependency"), "category", "depends_on")
            .limit(k))


FREQUENT_SETS_SCHEMA = StructType([
    StructField("categories", ArrayType(StringType()), True),
    StructField("size", IntegerType(), True),
    StructField("incidents", LongType(), True),
])


def min_basket_count(baskets: int, min_share: float = 0.001, floor: int = 2) -> int:
    """Baskets a set needs to be frequent: max(floor, ceil(min_share * baskets))."""
    return max(floor, math.ceil(round(min_share * baskets, 9)))


def frequent_category_sets(df: DataFrame, min_share: float = 0.001, floor: int = 2) -> DataFrame:
    """Sets of two or more categories found together in many incidents (FP-growth).

    A set is frequent when at least ``max(floor, ceil(min_share * B))`` of the
    B baskets contain it. Runs Spark ML's parallel FP-growth over the distinct
    category sets; the only value brought to the driver is the basket count.
    """
    from pyspark import StorageLevel
    from pyspark.ml.fpm import FPGrowth

    spark = df.sparkSession
    # The basket count and the fit both read the baskets; keep them once.
    baskets = category_sets(df).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = baskets.count()
        if total == 0:
            return spark.createDataFrame([], FREQUENT_SETS_SCHEMA)
        need = min_basket_count(total, min_share, floor)
        if total < need:
            return spark.createDataFrame([], FREQUENT_SETS_SCHEMA)
        # FP-growth keeps sets with count >= ceil(minSupport * B); half a basket
        # below the target keeps that ceiling exact despite rounding.
        model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / total, minConfidence=1.0).fit(baskets)
        # The itemsets are small; store them before the baskets are released so
        # reading the result does not mine the baskets again.
        return checkpoint(model.freqItemsets
                          .where((F.size("items") >= 2) & (F.col("freq") >= need))
                          .select(F.array_sort("items").alias("categories"),
                                  F.size("items").cast("int").alias("size"),
                                  F.col("freq").cast("bigint").alias("incidents")))
    finally:
        baskets.unpersist()
