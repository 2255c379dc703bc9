"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``.  Returns ``node`` and
    ``root``, one row per node.  Every round hooks a node's neighbours onto the
    smallest of them, first the larger ones and then the smaller ones, which
    halves long chains; it ends when nothing changes, after a number of rounds
    that grows with the logarithm of the longest chain.  Each round's edges are
    checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a <> b").distinct()
        smaller = _smallest(down)
        edges = _settled(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .unionByName(smaller.select("a", F.col("least").alias("b"))).where("a <> b"))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _smallest(edges: DataFrame) -> DataFrame:
    """Adds the smallest of each node and its neighbours.  A node with very many edges is aggregated before the shuffle."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("least"))
    return edges.join(least, "a")


def _settled(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them: equal only when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first())
