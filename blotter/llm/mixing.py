"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than a
fixed number of passes over it: sources that reach that cap are clamped, and
what they leave over is shared among the others by weight, until none is above.
Documents are then repeated whole as often as their source's rate says, and a
seeded draw takes the remaining part of a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.indexing import with_row_index
from blotter.sources.lineage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 17
#: A source's seeded order is cut into so many parts, so that no task orders a whole source.
PARTS = 4096


def _source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``target`` for each row of ``_mix_part_of``, ``source_size``."""
    ranked = checkpoint(with_row_index(sizes, "_mix_part_of", "rank").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("cap", max_epochs * F.col("source_size")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, None
    while True:
        full = F.col("cap") < level * F.col("weight")
        n, used, weight = ranked.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        if n == clamped or not weight:
            break
        clamped, level = n, (total - used) / weight
    return ranked.select("_mix_part_of", "source_size", F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with the number of words that the mix takes from each document.

    The mix is as large as all documents together. Sources in order of their
    names, null last, have the ``weights`` in turn. Added columns: ``size``, the
    document's words; ``source_size``; ``target``, the words its source is to
    give; ``taken``, the words taken from the document, repeats counted. The
    document at which a source's last partial pass ends is taken in part, so a
    source gives its target, cut to whole words. The draw depends on ``seed``
    and the documents' ids and texts alone.

    Null and empty texts have no words and give none. Rows that repeat an id
    are rows of their own. Input columns with an added column's name are replaced.
    """
    sized = (docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
             .withColumn("_mix_part_of", F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")))
             .withColumn("_mix_draw", F.xxhash64(F.lit(seed), id, text))
             .withColumn("_mix_part", F.pmod("_mix_draw", F.lit(PARTS)).cast("int")))
    parts = checkpoint(sized.groupBy("_mix_part_of", "_mix_part").agg(F.sum("size").alias("_mix_part_size")))
    targets = _source_targets(parts.groupBy("_mix_part_of").agg(F.sum("_mix_part_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("_mix_part_of").orderBy("_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (parts.withColumn("_mix_before", F.coalesce(F.sum("_mix_part_size").over(earlier), F.lit(0)))
             .join(targets, "_mix_part_of")
             .withColumn("_mix_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
             .withColumn("_mix_rest", F.floor("target") - F.col("_mix_epochs") * F.col("source_size"))
             .select("_mix_part_of", "_mix_part", "_mix_before", "_mix_epochs", "_mix_rest", "source_size", "target"))
    inside = (Window.partitionBy("_mix_part_of", "_mix_part").orderBy("_mix_draw", id, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    added = ("size", "source_size", "target", "taken")
    kept = [c for c in docs.columns if c.lower() not in added]
    return (sized.select(*kept, "size", "_mix_part_of", "_mix_part", "_mix_draw").join(begun, ["_mix_part_of", "_mix_part"])
            .withColumn("_mix_before", F.col("_mix_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("taken", F.col("_mix_epochs") * F.col("size")
                        + F.greatest(F.lit(0), F.least(F.col("size"), F.col("_mix_rest") - F.col("_mix_before"))))
            .select(*kept, *added))
