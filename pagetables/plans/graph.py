"""The peering graph: components, random-walk rank, hop distances, heavy peers
and peer-count distribution.

Iterative algorithms run as a driver loop of DataFrame steps. Only scalars
(convergence counts) reach the driver; the state lives in DataFrames whose
lineage is cut with ``checkpoint()`` in the session's checkpoint folder, so a
lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.components import connected_components
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import latest_pages
from pagetables.plans.routing import peer_edges
from pagetables.session import checkpoint_root

DAMPING = 0.85


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-11, max_iter: int = 400, check_every: int = 5) -> DataFrame:
    """``(asn, rank)``: the stationary random-walk rank with teleport
    ``1 - damping``, the rank of nodes without out-edges spread evenly.

    Spreading dangling rank evenly adds the same amount to every node, so the
    answer is proportional to the iteration that ignores it,
    ``y = (1 - d)/N + d * sum(y_u / outdeg_u)``; ``y`` is iterated (no per-step
    scalar) and scaled to sum 1 at the end. Convergence (largest change below
    ``tol``) is checked, and lineage cut, every ``check_every`` steps.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col("own").alias("src"), F.col("peer").alias("dst")).distinct()
    nodes = e.select(F.col("src").alias("asn")).unionByName(e.select(F.col("dst").alias("asn"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "asn bigint, rank double")
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    e = e.join(outdeg, "src").checkpoint()
    base = (1.0 - damping) / n
    y = nodes.select("asn", F.lit(1.0 / n).alias("y")).checkpoint()
    prev = y
    for i in range(1, max_iter + 1):
        # Every node receives a zero share, so nodes without in-edges keep
        # the teleport term: one aggregation per step, no join to the nodes.
        shares = e.join(y.select(F.col("asn").alias("src"), "y"), "src").select(
            F.col("dst").alias("asn"), (F.col("y") / F.col("outdeg")).alias("_share")
        )
        zero = nodes.select("asn", F.lit(0.0).alias("_share"))
        y = (
            shares.unionByName(zero)
            .groupBy("asn")
            .agg((F.lit(base) + F.lit(damping) * F.sum("_share")).alias("y"))
        )
        if i % check_every == 0 or i == max_iter:
            y = y.checkpoint()
            delta = (
                y.join(prev.select("asn", F.col("y").alias("_p")), "asn")
                .agg(F.max(F.abs(F.col("y") - F.col("_p"))))
                .first()[0]
            )
            prev = y
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("asn", (F.col("y") / F.lit(total)).alias("rank"))


def hop_distances(edges: DataFrame, start: int) -> DataFrame:
    """``(asn, hops)`` of every node reachable from ``start`` along directed
    edges: breadth-first frontier expansion, one join per hop, until a hop
    reaches no new node."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("own", "peer").distinct().checkpoint()
    seen = spark.createDataFrame([(int(start), 0)], "asn bigint, hops int")
    frontier = seen
    for hop in count(1):
        reached = (
            frontier.join(e, frontier.asn == e.own)
            .select(F.col("peer").alias("asn"))
            .distinct()
            .join(seen, "asn", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        seen = seen.unionByName(reached).checkpoint()
        frontier = reached
    return seen


def peer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of the undirected peering graph."""
    return connected_components(peer_edges(spark, root), "own", "peer").withColumnRenamed("node", "asn")


def peer_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk rank of each network in the directed peering graph."""
    return pagerank(peer_edges(spark, root))


START_ASN = 4200000003


def peer_hops(spark: SparkSession, root: str, start: int = START_ASN) -> DataFrame:
    """Peering hops from ``start`` to every network it reaches."""
    return hop_distances(peer_edges(spark, root), start)


def heavy_peers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` networks listed as a peer by the most distinct networks.

    The count per peer is exact (a combinable aggregation over distinct
    edges); only the top-``k`` rows leave the final sort.
    """
    listed = peer_edges(spark, root).groupBy(F.col("peer").alias("asn")).agg(F.count(F.lit(1)).alias("listed"))
    return (
        listed.orderBy(F.desc("listed"), F.asc("asn"))
        .limit(k)
        .select("asn", F.col("listed").cast("double").alias("listed"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def peer_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of per-network peer counts (distinct
    Peer texts on each network's latest capture holding the peer table)."""
    ds = D.ROUTING_PEERS_V4
    parsed = D.parse_pages(tables.routing_captures(spark, root), (ds,))
    latest = latest_pages(parsed, F.col("parsed." + ds.records).isNotNull(), by=("source_url",))
    rows = D.dataset_rows(parsed, ds).join(latest.select("page_id"), "page_id", "left_semi")
    counts = rows.groupBy("source_url").agg(F.count_distinct("Peer").alias("peers"))
    per_net = latest.select("source_url").join(counts, "source_url", "left").select(
        F.coalesce("peers", F.lit(0)).alias("peers")
    )
    qs = per_net.agg(F.percentile_approx("peers", list(QUANTILES), accuracy).alias("_v"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("bigint").alias("value"))


def distinct_prefixes_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct prefixes per day and address family (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    from pagetables.plans.routing import prefix_rows

    rows = prefix_rows(spark, root).filter(F.col("Prefix").isNotNull())
    return rows.groupBy("Date", "family").agg(
        F.approx_count_distinct("Prefix", rsd).cast("double").alias("prefixes")
    )
