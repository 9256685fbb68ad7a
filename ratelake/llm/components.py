"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the smallest node among u and all its neighbours as ``low``."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (long columns u and v): root is the smallest node reachable.

    Alternates two steps until the links stop changing: hang the larger
    neighbours of a node on its lowest neighbour, then the node itself and its
    smaller ones. Each step keeps at most one row per link, so a node with
    many neighbours is never expanded into pairs, and the number of rounds
    grows with the logarithm of a component's size. Every round is written to
    the shared checkpoint folder.
    """
    tree = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(hung)
        tree = materialize(
            low.select("u", F.col("low").alias("v"))
            .union(low.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct()
        )
        now = tree.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = tree.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(tree.select("v", "v").distinct())
