"""Views of the exchanges that networks list, across networks and both sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import day_capture_rows, latest_pages, section_present
from pagetables.plans.routing import parse_ipv4_prefix


# -- addresses listed twice -------------------------------------------------------
def ipv6_groups(col) -> Column:
    """A valid IPv6 address as eight groups of four lower-case digits, which are
    equal for all spellings of an address."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    quad = F.regexp_extract(c, r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)\z", 1)
    number = C.ipv4_to_long(quad)
    tail = F.concat_ws(":", F.hex(F.floor(number / 65536)), F.hex(number % 65536))
    plain = F.when(quad == "", c).otherwise(F.lower(F.concat(F.regexp_replace(c, r"[0-9.]+\z", ""), tail)))
    halves = F.split(plain, "::")
    left, right = [F.filter(F.split(F.coalesce(F.get(halves, i), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right))
    return F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), ":")


def shared_addresses(rows: DataFrame) -> DataFrame:
    """Addresses that two or more networks list, compared by value."""
    v4, v6 = C.strip_text("Ipaddr4"), C.strip_text("Ipaddr6")
    listed = rows.select("source_url", F.lit("v4").alias("family"), v4.alias("text")).filter(C.valid_ipv4("text"))
    listed = listed.withColumn("value", C.ipv4_to_long("text").cast("string"))
    other = rows.select("source_url", F.lit("v6").alias("family"), v6.alias("text")).filter(C.valid_ipv6("text"))
    listed = listed.unionByName(other.withColumn("value", ipv6_groups("text")))
    shared = listed.groupBy("family", "value").agg(
        F.min("text").alias("address"), F.array_sort(F.collect_set("source_url")).alias("urls")
    )
    found = shared.filter(F.size("urls") > 1)
    return found.select("family", "address", F.size("urls").cast("bigint").alias("networks"), "urls")


def address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Port addresses that more than one network lists in its latest capture."""
    ds = D.REGISTRY_EXCHANGES
    parsed = D.parse_pages(tables.registry_captures(spark, root), (ds,))
    latest = latest_pages(parsed, section_present(ds), by=("source_url",))
    return shared_addresses(D.dataset_rows(parsed, ds).join(latest.select("page_id"), "page_id", "left_semi"))


# -- exchange networks in global routing ------------------------------------------
STRICT_PREFIX = r"^(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})/(?:0|[1-9][0-9]?)\z"


def containing_prefixes(ports: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Announced prefixes that hold exchange port addresses.

    Addresses are counted once for each range of a listed length (at most 33) that
    holds them, so a prefix meets one row of counts instead of all its addresses."""
    address = C.strip_text("Ipaddr4")
    held = ports.filter(F.col("Url") != C.MISSING).filter(C.valid_ipv4(address))
    held = held.select("Url", C.ipv4_to_long(address).alias("address")).distinct()
    valid = parse_ipv4_prefix("Prefix")[0]
    listed = prefixes.filter(F.col("Prefix").rlike(STRICT_PREFIX) & valid).groupBy("source_url", F.col("Prefix").alias("prefix"))
    listed = listed.agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    _, _, length, start = parse_ipv4_prefix("prefix")
    listed = listed.select("*", length.alias("length"), start.alias("start"))
    lengths = [row.length for row in listed.select("length").distinct().collect()]  # at most 33
    ranged = held.select("Url", "address", F.explode(F.lit(lengths).cast("array<int>")).alias("length"))
    size = F.pow(F.lit(2), 32 - F.col("length")).cast("bigint")
    counts = ranged.groupBy("length", (F.col("address") - F.pmod("address", size)).alias("start")).agg(
        F.count_distinct("Url").alias("exchanges"), F.count_distinct("address").alias("addresses")
    )
    found = listed.join(counts, ["length", "start"])
    return found.select("source_url", "prefix", "exchanges", "addresses", "first_date", "last_date")


def exchange_lan_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Announced IPv4 prefixes that contain exchange port addresses."""
    ports = D.build_dataset(tables.registry_captures(spark, root), "registry_exchanges")
    return containing_prefixes(ports, D.build_dataset(tables.routing_captures(spark, root), "routing_prefixes_v4"))


# -- one row per exchange ----------------------------------------------------------
def link_exchanges(ports: DataFrame, listings: DataFrame, networks: DataFrame) -> DataFrame:
    """Registry exchanges with the routing reports' name, country and city that most
    of their ports agree with: the same network lists the same address there."""
    ports = ports.filter(F.col("Url") != C.MISSING)
    master = ports.groupBy("Url").agg(F.min("Exchange").alias("name"), F.count_distinct("source_url").alias("networks"))
    sites = networks.select(F.col("registry_url").alias("source_url"), "routing_url").distinct()
    held = ports.select("Url", "source_url", C.strip_text("Ipaddr4").alias("address")).distinct().join(sites, "source_url")
    place = F.struct("Exchange", "Country_Code", "City").alias("place")
    seen = listings.select(F.col("source_url").alias("routing_url"), place, F.explode(F.split("IPV4", ",")).alias("address"))
    seen = seen.withColumn("address", C.strip_text("address")).filter(~F.col("address").isin("", C.MISSING)).distinct()
    votes = held.join(seen, ["routing_url", "address"]).groupBy("Url", "place")
    votes = votes.agg(F.count_distinct("source_url", "address").alias("matches"))
    best = votes.groupBy("Url").agg(F.min(F.struct((-F.col("matches")).alias("order"), "place")).alias("best"))
    return master.join(best, "Url", "left").select(
        "Url",
        "name",
        "networks",
        F.col("best.place.Exchange").alias("routing_name"),
        F.col("best.place.Country_Code").alias("country_code"),
        F.col("best.place.City").alias("city"),
        F.coalesce(-F.col("best.order"), F.lit(0)).alias("matches"),
    )


def exchange_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per exchange of the registry, linked to the routing reports."""
    ports = D.build_dataset(tables.registry_captures(spark, root), "registry_exchanges")
    listings = D.build_dataset(tables.routing_captures(spark, root), "routing_exchanges")
    return link_exchanges(ports, listings, tables.networks(spark, root))


# -- capacity over time -------------------------------------------------------------
TOTALS = ("networks", "ports", "capacity")


def daily_totals(rows: DataFrame, days: DataFrame, networks: DataFrame) -> DataFrame:
    """Networks, ports and capacity per calendar day and kind of network; a network
    keeps what it listed until its next captured day.

    Each captured day changes the totals by the difference to the one before, so the
    running sum over a kind's days replaces a row for every network and day."""
    speed = C.speed_gbps("Speed").cast("decimal(20,6)")
    listed = rows.groupBy("source_url", "Date").agg(F.count("*").alias("ports"), F.sum(speed).alias("capacity"))
    state = days.select("source_url", "Date").join(listed, ["source_url", "Date"], "left")
    state = state.select("source_url", F.to_date("Date").alias("day"), F.lit(1).alias("networks"), *[F.coalesce(c, F.lit(0)).alias(c) for c in TOTALS[1:]])
    earlier = Window.partitionBy("source_url").orderBy("day")
    changes = state.select("source_url", "day", *[(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in TOTALS])
    kinds = networks.select(F.col("registry_url").alias("source_url"), F.struct("info_type").alias("kind"))
    changes = changes.join(kinds, "source_url").groupBy("kind", "day").agg(*[F.sum(c).alias(c) for c in TOTALS])
    last = F.lit(state.agg(F.max("day")).first()[0]).cast("date")
    calendar = changes.groupBy("kind").agg(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    so_far = Window.partitionBy("kind").orderBy("day")
    sums = calendar.join(changes, ["kind", "day"], "left").select("kind", "day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in TOTALS])
    return sums.select(
        F.date_format("day", "yyyy-MM-dd").alias("Date"),
        F.col("kind.info_type").alias("info_type"),
        *[F.col(c).cast("bigint").alias(c) for c in TOTALS[:2]],
        F.col("capacity").cast("double").alias("capacity_gbps"),
    )


def capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Port capacity of all known networks per calendar day and kind."""
    rows, days = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    return daily_totals(rows, days, tables.networks(spark, root))
