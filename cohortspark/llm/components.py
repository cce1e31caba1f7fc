"""Connected components of links between numbered things, as joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected(links: DataFrame) -> DataFrame:
    """Components of links (a, b): each linked ``id`` with the smallest id reachable from it, ``root``.

    Alternates between linking every node's larger neighbours and its smaller
    ones to the smallest, until each component is a star.
    """

    def star(edges: DataFrame) -> DataFrame:
        """Link each node's neighbours (u to v) to the smallest of them and the node."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        return edges.join(least, "u")

    edges, before = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        small = star(large)
        small = small.select(F.col("v").alias("u"), F.col("root").alias("v")).unionByName(
            small.select("u", F.col("root").alias("v"))
        )
        edges = saved(small.where("u != v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = state
