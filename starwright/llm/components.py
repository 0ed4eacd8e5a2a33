"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the edges ``a``, ``b``.

    Alternates the large-star and small-star steps, which hang every node on the smallest neighbour known,
    until only stars remain. Each step is a partial aggregation and a join, so no node's neighbours are ever
    gathered in one task, and each step's edges are written to shared storage. Self-loops and repeated edges
    are ignored; a node without a link to another one is not listed.
    """

    def parents(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("parent"))

    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    seen = None
    while True:
        facts = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if facts == seen or not facts[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = facts
        both = edges.union(edges.select("b", "a"))
        smallest = parents(both).select("a", F.least("a", "parent").alias("parent"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("parent").alias("b"))
        large = stored(large.distinct(), "links")
        smallest = parents(large)
        small = large.join(smallest, "a").where("b != parent").select(F.col("b").alias("a"), F.col("parent").alias("b"))
        edges = stored(small.union(smallest).distinct(), "links")
