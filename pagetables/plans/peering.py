"""Whom a network could peer with, and how closely its peers peer with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import latest_pages, section_present
from pagetables.plans.routing import peer_edges
from pagetables.session import checkpoint_root

# Places of an exchange list that are searched by the first round; each further round
# goes on to FACTOR times as many. The first round is short, as what it finds rules out
# most pairs of the others.
FIRST = 1
FACTOR = 4
# Members of an exchange that are looked up together.
BLOCK = 32


def listed_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """``(asn, Url, Exchange)`` of every port with an exchange link in the latest registry
    capture of each known network that has an exchange list."""
    ds = D.REGISTRY_EXCHANGES
    parsed = D.parse_pages(tables.registry_captures(spark, root), (ds,))
    latest = latest_pages(parsed, section_present(ds), by=("source_url",))
    rows = D.dataset_rows(parsed, ds).join(latest.select("page_id"), "page_id", "left_semi").filter(F.col("Url") != C.MISSING)
    known = tables.networks(spark, root).select("asn", F.col("registry_url").alias("source_url"))
    return rows.select("source_url", "Url", "Exchange").join(known, "source_url").select("asn", "Url", "Exchange")


def exchange_presence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(asn, Url)``: where known networks are present by their latest
    registry capture that has an exchange list."""
    return listed_exchanges(spark, root).select("asn", "Url").distinct()


def both_ways(edges: DataFrame) -> DataFrame:
    """Distinct ``(asn, peer)`` with every edge in both directions."""
    return edges.select("own", "peer").unionByName(edges.select(F.col("peer").alias("own"), F.col("own").alias("peer"))).toDF("asn", "peer").distinct()


def first_meetings(asked: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
    """``(asn, candidate, shared)`` of the networks met at the ``asked`` places of a list.

    ``asked`` has ``(asn, ids, id, reach, least, last)``, ``members`` ``(id, candidate,
    others, rest)``: both lists are in the same order, and ``reach`` and ``rest`` count
    their entries from ``id`` on. Two networks form a pair only at the first exchange
    that they share, so none comes twice and no task has to remember its pairs. Whoever
    cannot beat the candidate ``last``, which shares ``least``, is left out before the
    lists are compared.
    """
    # Few bytes of lists can form very many pairs, so their size must not set the number of tasks.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def better(shared: Column) -> Column:
        return F.col("least").isNull() | (shared > F.col("least")) | ((shared == F.col("least")) & (F.col("candidate") < F.col("last")))

    common = F.array_intersect("ids", "others")  # in the order of ids
    sides = asked.repartition(tasks, *on).join(members.repartition(tasks, *on), on)
    able = sides.filter((F.col("asn") != F.col("candidate")) & better(F.least("reach", "rest")))
    first = able.filter((F.get(common, F.lit(0)) == F.col("id")) & better(F.size(common)))
    return first.select("asn", "candidate", F.size(common).cast("bigint").alias("shared"))


def best_overlaps(presence: DataFrame, taken: DataFrame, count: int = 10) -> DataFrame:
    """``(asn, rank, candidate, shared)``: for each asn the ``count`` others with the
    most exchanges in common, without the ``taken`` pairs (asn, peer); ties to the
    smaller candidate.

    Most pairs are never formed. Every network reads its exchanges from the smallest
    to the largest. Whoever has not been met after some of them can share only the
    rest, so a network stops once its last place is out of reach for all others. At
    its very last exchange nobody unmet shares more than that one; there the smallest
    numbers win, and only as many members are looked up as could be ruled out.
    """
    checkpoint_root(presence.sparkSession)
    sizes = presence.groupBy("Url").agg(F.count("*").alias("size"))
    place = F.array_sort(F.collect_list(F.struct("size", F.xxhash64("Url").alias("id"))))
    lists = presence.join(sizes, "Url").groupBy("asn").agg(F.transform(place, lambda x: x["id"]).alias("ids")).checkpoint()
    lists = lists.withColumn("length", F.size("ids"))
    members = lists.select(F.col("asn").alias("candidate"), F.col("ids").alias("others"), "length", F.posexplode("ids").alias("before", "id"))
    members = members.withColumn("rest", F.col("length") - F.col("before")).drop("length", "before")
    order = Window.partitionBy("asn").orderBy(F.desc("shared"), "candidate")

    def top(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    def still_open(best: DataFrame, start: int | Column) -> DataFrame:
        """Networks whose last place can be reached by someone first met from place
        ``start`` of their list on, with that place if all are filled."""
        worst = F.when(F.count("*") >= count, F.min(F.struct("shared", (-F.col("candidate")).alias("below"))))
        filled = best.groupBy("asn").agg(worst.alias("worst")).select("asn", F.col("worst.shared").alias("least"), (-F.col("worst.below")).alias("last"))
        return lists.join(filled, "asn", "left").filter(F.col("least").isNull() | (F.col("least") <= F.col("length") - F.lit(start) + 1))

    def untaken(pairs: DataFrame) -> DataFrame:
        return pairs.join(taken.withColumnRenamed("peer", "candidate"), ["asn", "candidate"], "left_anti")

    best = presence.sparkSession.createDataFrame([], "asn bigint, candidate bigint, shared bigint")
    start, width = 1, FIRST
    longest = lists.agg(F.max("length")).first()[0] or 0
    while start < longest:
        # The last place of a list is left to the step below.
        open_ = still_open(best, start).filter(F.col("length") > start)
        places = F.slice("ids", F.lit(start), F.least(F.lit(width), F.col("length") - start))
        asked = open_.select("*", F.posexplode(places).alias("after", "id")).withColumn("reach", F.col("length") - start - F.col("after") + 1)
        asked = asked.filter(F.col("least").isNull() | (F.col("least") <= F.col("reach")))
        best = top(best.unionByName(untaken(first_meetings(asked, members, ["id"])))).drop("rank").checkpoint()
        start, width = start + width, width * FACTOR

    # Of the last exchange, a network can rule out itself, its peers, and fewer than
    # ``count`` members that it has met before.
    ranked = members.withColumn("turn", F.row_number().over(Window.partitionBy("id").orderBy("candidate")))
    ranked = ranked.withColumn("block", F.floor(F.col("turn") / BLOCK)).drop("turn")
    peers = taken.groupBy("asn").agg(F.count("*").alias("peers"))
    asked = still_open(best, F.col("length")).join(peers, "asn", "left").withColumn("id", F.element_at("ids", -1))
    needed = F.floor((F.coalesce("peers", F.lit(0)) + 2 * count + 1) / BLOCK)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), needed))).withColumn("reach", F.lit(1))
    last = untaken(first_meetings(asked, ranked, ["id", "block"]))
    return top(best.unionByName(last)).select("asn", "rank", "candidate", "shared")


def peering_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The ten best new peers of each network: those at most of the same exchanges
    that it does not peer with yet."""
    return best_overlaps(exchange_presence(spark, root), both_ways(peer_edges(spark, root)).checkpoint())


def clustering(edges: DataFrame) -> DataFrame:
    """``(asn, peers, triangles, clustering)`` of an undirected graph given by
    ``(asn, peer)`` in both directions.

    Each edge points from the end with fewer neighbours to the one with more, so even
    a hub points to few others and the pairs that could close a triangle stay few."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    degree = edges.groupBy("asn").agg(F.count("*").alias("peers")).checkpoint()
    sizes = edges.join(degree, "asn").join(degree.select(F.col("asn").alias("peer"), F.col("peers").alias("others")), "peer")
    ahead = sizes.filter(F.struct("peers", "asn") < F.struct("others", "peer")).select("asn", "peer").checkpoint()
    one, two = ahead.select("asn", F.col("peer").alias("b")), ahead.select("asn", F.col("peer").alias("c"))
    closing = ahead.select(F.col("asn").alias("b"), F.col("peer").alias("c"))
    found = one.join(two, "asn").join(closing, ["b", "c"])
    corners = found.select(F.explode(F.array("asn", "b", "c")).alias("asn")).groupBy("asn").agg(F.count("*").alias("triangles"))
    triangles = F.coalesce("triangles", F.lit(0))
    pairs = F.col("peers") * (F.col("peers") - 1) / 2
    return degree.join(corners, "asn", "left").select("asn", "peers", triangles.alias("triangles"), F.when(pairs > 0, triangles / pairs).alias("clustering"))


def peer_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Peering triangles and clustering coefficient of every network."""
    return clustering(both_ways(peer_edges(spark, root)))
