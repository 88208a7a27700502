"""Registry captures checked against the routing report that was current at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import section_present


def as_of(events: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """``events`` with ``state``, the latest of the ``states`` of the same ``key`` at or
    before their ``at``; null if there is none. Both sides have ``(key, at, id)``, and
    of states at one time the largest id counts.

    Rows meet by key and day, so a key with a large share of all rows is sorted in many
    tasks. What was current when a day began comes from the days' last states, a small
    table."""
    state = F.struct("at", "id").alias("state")
    day = F.to_date("at").alias("day")
    by_day = states.select(key, day, state).groupBy(key, "day").agg(F.max("state").alias("last"))
    days = events.select(key, day).distinct().join(by_day, [key, "day"], "full")
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(key, "day", F.max("last").over(earlier).alias("state")).filter("state is not null")
    event = F.struct(*[F.col(c) for c in events.columns])
    every = (
        events.select(key, day, F.col("at").alias("time"), F.lit(2).alias("turn"), event.alias("event"))
        .unionByName(states.select(key, day, F.col("at").alias("time"), F.lit(1).alias("turn"), state), allowMissingColumns=True)
        .unionByName(opening.select(key, "day", F.col("day").cast("timestamp").alias("time"), F.lit(0).alias("turn"), "state"), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, "day").orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, 0)
    # States rise with time, so the largest so far is the latest.
    return every.withColumn("state", F.max("state").over(so_far)).filter("turn = 2").select("event.*", "state")


def _addresses(rows: DataFrame, address) -> DataFrame:
    """``(page_id, addresses)``: the distinct addresses on each page."""
    pieces = rows.select("page_id", address.alias("address")).withColumn("address", C.strip_text("address"))
    return pieces.filter(~F.col("address").isin("", C.MISSING)).groupBy("page_id").agg(F.collect_set("address").alias("addresses"))


def confirm_ports(registry: DataFrame, routing: DataFrame, networks: DataFrame) -> DataFrame:
    """Exchange port addresses on every registry capture, compared with those on the
    network's routing report of the time. Both sides come from ``parse_pages``."""
    ports, reports = D.REGISTRY_EXCHANGES, D.ROUTING_EXCHANGES
    pages = registry.filter(section_present(ports)).select(F.col("source_url").alias("registry_url"), F.col("fetched_at").alias("at"), F.col("page_id").alias("id"))
    known = routing.filter(section_present(reports)).select(F.col("source_url").alias("routing_url"), F.col("fetched_at").alias("at"), F.col("page_id").alias("id"))
    sites = networks.select("net_id", "registry_url", "routing_url")
    paired = as_of(pages.join(sites, "registry_url").select("net_id", "at", "id"), known.join(sites, "routing_url").select("net_id", "at", "id"), "net_id")
    listed = _addresses(D.dataset_rows(registry, ports), F.col("Ipaddr4")).withColumnsRenamed({"page_id": "id", "addresses": "own"})
    seen = _addresses(D.dataset_rows(routing, reports), F.explode(F.split("IPV4", ","))).withColumnsRenamed({"page_id": "routing_page_id", "addresses": "theirs"})
    none = F.array().cast("array<string>")
    both = paired.withColumn("routing_page_id", F.col("state.id")).join(listed, "id", "left").join(seen, "routing_page_id", "left")
    own, theirs = F.coalesce("own", none), F.coalesce("theirs", none)
    found = F.col("state").isNotNull()
    return both.select(
        "net_id",
        F.col("id").alias("page_id"),
        "routing_page_id",
        F.col("state.at").alias("routing_at"),
        F.size(own).cast("bigint").alias("ports"),
        F.when(found, F.size(F.array_intersect(own, theirs))).cast("bigint").alias("confirmed"),
        F.when(found, F.size(F.array_except(theirs, own))).cast("bigint").alias("unlisted"),
    )


def port_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Which exchange port addresses of each registry capture the routing report that
    was current at the time confirms."""
    registry = D.parse_pages(tables.registry_captures(spark, root), (D.REGISTRY_EXCHANGES,))
    routing = D.parse_pages(tables.routing_captures(spark, root), (D.ROUTING_EXCHANGES,))
    return confirm_ports(registry, routing, tables.networks(spark, root))
