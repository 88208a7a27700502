"""Connected components of an undirected graph of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one (or itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter("high > low").unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node that
    it is connected to, in either direction. A node that only has an edge to
    itself is its own component; edges with a null end are ignored.

    Each round rewires the graph towards stars around the smallest nodes
    ("large-star, small-star"), so the number of rounds grows with the logarithm
    of the longest path, and it goes on until a round changes nothing. Nodes
    meet their smallest neighbour by joins with aggregates, so the edges of a
    hub never gather in one task.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna().checkpoint()
    stars = ends.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars).distinct()).distinct().checkpoint()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = nodes.join(stars, nodes.node == stars.high, "left")
    return found.select("node", F.coalesce("low", "node").alias("component"))
