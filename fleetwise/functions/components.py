"""Connected components of a graph given as edges between keys of any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the smallest key around that node."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return near.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").select(F.col("m").alias("x"), F.col("a").alias("y"))
    return (
        moved.union(least.select(F.col("m").alias("x"), F.col("b").alias("y")))
        .where("x < y")
        .distinct()
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every key that has a link with the smallest key it can reach.

    Returns (node, component). Large-star and small-star steps alternate until
    the edges no longer change; each keeps at most one edge per node and
    neighbour, so a node with very many links costs its number of links, not
    its square. Edges with a null end and from a node to itself are ignored.
    """
    work_dir(edges.sparkSession)
    edges = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(edges.select("a", "a").distinct())
