"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import materialize


def _hubs(pairs: DataFrame) -> DataFrame:
    """Each pair ``(u, v)`` with ``hub``, the least node that ``u`` is paired with or ``u`` itself."""
    least = pairs.groupBy("u").agg(F.min("v").alias("hub")).select("u", F.least("u", "hub").alias("hub"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node in ``edges`` (columns ``a``, ``b``).

    Alternates two steps until the edges no longer change: every node links its larger neighbours, then its smaller
    ones, to the least node it knows. The number of rounds grows with the logarithm of the longest path. A node's
    neighbours meet only in joins and minima, never in one task's memory; the driver sees one number a round.
    Edges from a node to itself are ignored and repeated edges count once; an empty table has no nodes.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = _hubs(both).where("v > u").select(F.col("v").alias("u"), F.col("hub").alias("v")).distinct()
        small = _hubs(large)
        linked = small.select(F.col("v").alias("a"), F.col("hub").alias("b")).union(
            small.select(F.col("u").alias("a"), F.col("hub").alias("b")))
        edges = materialize(linked.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
