"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour.  The paths shorten geometrically, so the rounds grow
    with the logarithm of the longest path.  Minima are combined before the
    shuffle and joined back, so a hub with very many links never has to fit
    into one task.  Every round is written to the shared work folder.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        after = saved(small, "small-star")
        # A forest of stars: every node hangs on one root, and no root hangs on a node.
        unsettled = (after.groupBy("a").count().where("count > 1").select("a")
                     .union(after.select(F.col("b").alias("a")).distinct().join(after.select("a"), "a", "left_semi")))
        edges = after
        if unsettled.isEmpty():
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
