"""Connected components of links, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.lineage import checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``, ``b``; nodes of one component share a root.

    In each round every node moves to the smallest node among itself and its
    neighbours, and links are redrawn between where their ends have moved. For
    node ids that are hashes a round leaves only a fraction of the nodes, so
    the number of rounds grows with the logarithm of the longest path. Links
    with a null end are left out.
    """
    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    edges = checkpoint(links.union(links.select("b", "a")).distinct())
    moves = []
    while not edges.isEmpty():
        move = checkpoint(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")))
        moves.append(move)
        here, there = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        edges = checkpoint(edges.join(here, "a").join(there, "b").where("to_a <> to_b")
                           .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.toDF("root", "last")
        roots = move.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
