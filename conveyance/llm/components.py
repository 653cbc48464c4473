"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest one around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(low, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node that each node of ``links`` (a, b) can reach.

    Alternates two steps that shorten every path, so the number of passes grows with the
    logarithm of the graph's size and no task holds a component. Links with a null end or
    from a node to itself count for nothing; a node without other links has no row.
    """
    stars = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        inner = stars.join(stars.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        doubled = stars.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and doubled.isEmpty():
            break
        stars = stored(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
