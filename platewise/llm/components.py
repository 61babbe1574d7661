"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.store import store


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(a, b)``; a component is named
    after its least node.

    Stars are drawn around least neighbours until nothing changes, in about as many
    rounds as the logarithm of the longest path. Minima are aggregated before the
    shuffle, so a node with very many links is no bottleneck.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Larger neighbours move to the least neighbour, then so does everything smaller.
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        new = store(small, "links")
        if not new.exceptAll(edges).take(1) and not edges.exceptAll(new).take(1):
            return (new.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        edges = new
