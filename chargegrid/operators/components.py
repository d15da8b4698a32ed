"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.session import materialize


def _stars(links: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Links from every leaf of a node to the smallest node among the node and its leaves."""
    least = links.groupBy(hub).agg(F.min(leaf).alias("least")).select(F.col(hub).alias("node"), F.least("least", hub).alias("least"))
    return links.join(least, F.col(hub) == F.col("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is its smallest node.

    Alternates two steps until the links stop changing: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller neighbours and itself are. Both are
    a minimum per node and a join, so a node with very many links is never gathered in one place,
    and long chains shorten by halves. Each pass is written to the checkpoint folder.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _stars(large, "a", "b")
        small = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = materialize(small.select("x.*").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
