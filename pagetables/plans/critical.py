"""Networks whose loss would split the peering graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.components import connected_components
from pagetables.plans.peering import both_ways
from pagetables.plans.routing import peer_edges
from pagetables.session import checkpoint_root


def breadth_first_levels(edges: DataFrame) -> list[DataFrame]:
    """``(asn, parent, root)`` of each level of a breadth-first tree in every connected
    component, from its smallest node. Neighbours are at most one level apart, so a new
    level is only compared with the two before it."""
    found = connected_components(edges, "asn", "peer").filter("node = component")
    levels = [found.select(F.col("node").alias("asn"), F.lit(None).cast("bigint").alias("parent"), F.col("node").alias("root")).checkpoint()]
    while True:
        reached = levels[-1].select("asn", "root").join(edges, "asn").groupBy(F.col("peer").alias("asn")).agg(F.min("asn").alias("parent"), F.min("root").alias("root"))
        for level in levels[-2:]:
            reached = reached.join(level, "asn", "left_anti")
        reached = reached.checkpoint()
        if reached.isEmpty():
            return levels
        levels.append(reached)


def subtree_sizes(levels: list[DataFrame]) -> DataFrame:
    """``(asn, parent, root, size)``: how many nodes hang below each node, with itself."""
    done = []
    for level in reversed(levels):
        if done:
            below = done[-1].groupBy(F.col("parent").alias("asn")).agg(F.sum("size").alias("below"))
            level = level.join(below, "asn", "left").withColumn("size", 1 + F.coalesce("below", F.lit(0))).drop("below")
        else:
            level = level.withColumn("size", F.lit(1).cast("bigint"))
        done.append(level.checkpoint())
    return reduce(DataFrame.unionByName, done)


def cycle_links(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``(a, b)``: pairs of nodes whose edges to their parents lie on one cycle.

    Every edge outside the tree closes a cycle with the tree paths from its ends to where
    they meet. All edges climb these paths together, a level at a time; those that have
    come to the same two nodes go on as one."""
    links = []
    pairs = edges.sparkSession.createDataFrame([], "a bigint, b bigint")
    for depth in range(len(levels) - 1, 0, -1):
        level = levels[depth].select("asn", "parent")
        above = levels[depth - 1].select(F.col("asn").alias("peer"))
        outgoing = level.join(edges, "asn")
        flat = outgoing.filter("asn < peer").join(level.select(F.col("asn").alias("peer")), "peer", "left_semi")
        upward = outgoing.filter("peer != parent").join(above, "peer", "left_semi").select("asn", "parent", "peer")
        pairs = pairs.unionByName(flat.select(F.col("asn").alias("a"), F.col("peer").alias("b"))).distinct()
        parents = pairs.join(level.toDF("a", "up_a"), "a").join(level.toDF("b", "up_b"), "b")
        climbed = parents.withColumn("open", F.col("up_a") != F.col("up_b")).checkpoint()
        upward = upward.checkpoint()
        on = climbed.filter("open")
        links += [
            climbed.select("a", "b"),
            on.select("a", F.col("up_a").alias("b")),
            on.select(F.col("b").alias("a"), F.col("up_b").alias("b")),
            upward.select(F.col("asn").alias("a"), F.col("peer").alias("b")),
            upward.select(F.col("asn").alias("a"), F.col("parent").alias("b")),
        ]
        met = on.select("up_a", "up_b").unionByName(upward.select(F.col("parent").alias("up_a"), F.col("peer").alias("up_b")))
        pairs = met.select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
    return reduce(DataFrame.unionByName, links, pairs).distinct()


def cut_nodes(edges: DataFrame) -> DataFrame:
    """``(asn, peers, parts, cut_off)`` of the nodes whose removal splits their component,
    for an undirected graph given by distinct ``(asn, peer)`` in both directions: the
    number of parts left, and the nodes in all of them but a largest.

    Edges to a parent that share cycles, directly or through others, stay connected
    without the node between them. So the children of a node fall into groups, one part
    each; a group on a cycle with the node's own parent stays with the rest of the graph.
    The rounds grow with the longest of the shortest paths, not with the nodes."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    levels = breadth_first_levels(edges)
    groups = connected_components(cycle_links(edges, levels), "a", "b").toDF("asn", "ring")
    tree = subtree_sizes(levels).join(groups, "asn", "left").withColumn("ring", F.when(F.col("parent").isNotNull(), F.coalesce("ring", "asn"))).checkpoint()
    own = tree.select(F.col("asn").alias("parent"), F.col("ring").alias("own"))
    children = tree.filter("parent is not null").join(own, "parent").filter("own is null or own != ring")
    parts = children.groupBy("parent", "ring").agg(F.sum("size").alias("size"))
    below = parts.groupBy(F.col("parent").alias("asn")).agg(F.count("*").alias("parts"), F.sum("size").alias("below"), F.max("size").alias("largest"))
    whole = tree.filter("parent is null").select("root", (F.col("size") - 1).alias("others"))
    found = tree.select("asn", "parent", "root").join(below, "asn").join(whole, "root")
    found = found.withColumn("parts", F.col("parts") + F.col("parent").isNotNull().cast("bigint")).filter("parts > 1")
    cut_off = F.col("others") - F.greatest("largest", F.col("others") - F.col("below"))
    peers = edges.groupBy("asn").agg(F.count("*").alias("peers"))
    return found.join(peers, "asn").select("asn", "peers", "parts", cut_off.alias("cut_off"))


def critical_networks(spark: SparkSession, root: str) -> DataFrame:
    """Single points of failure: networks whose loss would cut other networks off from
    each other, with how many."""
    return cut_nodes(both_ways(peer_edges(spark, root)))
