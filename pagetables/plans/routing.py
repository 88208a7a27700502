"""Prefix, address and peering views from routing reports (and port address
checks from registry pages)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import latest_pages
from pagetables.session import scratch_folder
from pagetables.sinks.history import append_new


def prefix_rows(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 and IPv6 prefix rows of all routing captures, parsed once, with
    ``family``."""
    v4, v6 = D.ROUTING_PREFIXES_V4, D.ROUTING_PREFIXES_V6
    parsed = D.parse_pages(tables.routing_captures(spark, root), (v4, v6))
    return D.dataset_rows(parsed, v4).withColumn("family", F.lit("v4")).unionByName(
        D.dataset_rows(parsed, v6).withColumn("family", F.lit("v6"))
    )


def multi_origin_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes listed on one day by two or more networks."""
    rows = prefix_rows(spark, root).select("Date", C.strip_text("Prefix").alias("prefix"), "source_url")
    origins = rows.filter(F.col("prefix").isNotNull()).distinct()
    grouped = origins.groupBy("Date", "prefix").agg(
        F.count(F.lit(1)).alias("origins"), F.array_sort(F.collect_list("source_url")).alias("urls")
    )
    return grouped.filter(F.col("origins") >= 2)


IPV4_PREFIX = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,2})\z"


def parse_ipv4_prefix(col) -> tuple:
    """``(valid, address, length, start)`` of an ``a.b.c.d/n`` text: octets 0
    to 255 and n 0 to 32; start is the address with the low 32-n bits cleared."""
    c = F.col(col) if isinstance(col, str) else col
    octets = [F.regexp_extract(c, IPV4_PREFIX, i).try_cast("bigint") for i in range(1, 5)]
    length = F.regexp_extract(c, IPV4_PREFIX, 5).try_cast("int")
    valid = c.rlike(IPV4_PREFIX) & reduce(lambda a, b: a & b, [o <= 255 for o in octets]) & (length <= 32)
    address = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    size = F.pow(F.lit(2), 32 - length).cast("bigint")
    start = address - F.pmod(address, size)
    return F.coalesce(valid, F.lit(False)), address, length, start


def covering_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """For each IPv4 prefix, the less specific prefixes of other networks that
    contain it on the same day.

    Each prefix is expanded to its enclosing ranges, one per shorter length that
    is listed on its day (at most 32), and equi-joined with the listed prefixes on
    (Date, length, range start): no range join, and the expansion is bounded per
    row.
    """
    rows = D.build_dataset(tables.routing_captures(spark, root), "routing_prefixes_v4")
    valid, address, length, start = parse_ipv4_prefix("Prefix")
    listed = (
        rows.select("Date", F.col("Prefix").alias("prefix"), "source_url", valid.alias("_ok"),
                    address.alias("_addr"), length.alias("_len"), start.alias("_start"))
        .filter("_ok")
        .drop("_ok")
        .distinct()
    )
    lengths = listed.groupBy("Date").agg(F.collect_set("_len").alias("_lengths"))  # at most 33 a day
    shorter = F.filter("_lengths", lambda n: n < F.col("_len"))
    ancestors = listed.join(lengths, "Date").select("Date", "prefix", "source_url", "_addr", F.explode(shorter).alias("cover_len"))
    ancestors = ancestors.withColumn(
        "cover_start",
        F.col("_addr") - F.pmod(F.col("_addr"), F.pow(F.lit(2), 32 - F.col("cover_len")).cast("bigint")),
    )
    covers = listed.select(
        "Date",
        F.col("prefix").alias("cover"),
        F.col("source_url").alias("cover_url"),
        F.col("_len").alias("cover_len"),
        F.col("_start").alias("cover_start"),
    )
    joined = ancestors.join(covers, ["Date", "cover_len", "cover_start"])
    return (
        joined.filter(F.col("cover_url") != F.col("source_url"))
        .select("Date", "prefix", "source_url", "cover", "cover_url")
        .distinct()
    )


def address_space_daily(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 addresses each network announces per day, overlaps counted once.

    Ranges of one network-day are merged by a sweep: sorted by start, each
    range adds what lies beyond the furthest end seen so far.
    """
    ds = D.ROUTING_PREFIXES_V4
    parsed = D.parse_pages(tables.routing_captures(spark, root), (ds,))
    days = latest_pages(parsed, F.col("parsed." + ds.records).isNotNull())
    rows = D.dataset_rows(parsed, ds).join(days.select("page_id"), "page_id", "left_semi")
    valid, _, length, start = parse_ipv4_prefix("Prefix")
    marked = rows.select("source_url", "Date", "Prefix", valid.alias("ok"), length.alias("len"), start.alias("start"))
    counts = marked.groupBy("source_url", "Date").agg(
        F.count_distinct(F.when(F.col("ok"), F.col("Prefix"))).alias("prefixes"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("invalid"),
    )
    ranges = (
        marked.filter("ok")
        .select("source_url", "Date", "start", (F.col("start") + F.pow(F.lit(2), 32 - F.col("len")).cast("bigint")).alias("end"))
        .distinct()
    )
    from pyspark.sql import Window

    w = Window.partitionBy("source_url", "Date").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    swept = ranges.withColumn("_reach", F.max("end").over(w)).withColumn(
        "_new",
        F.greatest(F.lit(0).cast("bigint"), F.col("end") - F.greatest(F.col("start"), F.coalesce("_reach", F.col("start")))),
    )
    space = swept.groupBy("source_url", "Date").agg(F.sum("_new").alias("addresses"))
    return (
        counts.join(space, ["source_url", "Date"], "left")
        .select(
            "source_url",
            "Date",
            F.col("prefixes").cast("bigint"),
            F.col("invalid").cast("bigint"),
            F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        )
    )


def exchange_addresses(spark: SparkSession, root: str) -> DataFrame:
    """One row per address a network holds at an exchange, per day."""
    rows = D.build_dataset(tables.routing_captures(spark, root), "routing_exchanges")
    out = []
    for family, col in (("v4", "IPV4"), ("v6", "IPV6")):
        pieces = rows.select(
            "source_url", "Date", "Exchange", F.lit(family).alias("family"),
            F.explode(F.split(col, ",")).alias("address"),
        ).withColumn("address", C.strip_text("address"))
        out.append(pieces.filter((F.col("address") != "") & (F.col("address") != C.MISSING)))
    return out[0].unionByName(out[1]).distinct()


def peer_edges(spark: SparkSession, root: str, with_date: bool = False) -> DataFrame:
    """Directed peering edges ``(own, peer)`` from both peer tables of all
    routing captures: own is the AS number ending source_url, peer the AS
    number of the Peer link; self edges and other forms are left out."""
    v4, v6 = D.ROUTING_PEERS_V4, D.ROUTING_PEERS_V6
    parsed = D.parse_pages(tables.routing_captures(spark, root), (v4, v6))
    cols = ["Date"] if with_date else []
    rows = D.dataset_rows(parsed, v4).select(*cols, "source_url", "Peer").unionByName(
        D.dataset_rows(parsed, v6).select(*cols, "source_url", "Peer")
    )
    edges = rows.select(*cols, C.asn_of_url("source_url").alias("own"), C.asn_of_peer("Peer").alias("peer"))
    return edges.filter(
        F.col("own").isNotNull() & F.col("peer").isNotNull() & (F.col("own") != F.col("peer"))
    ).distinct()


def mutual_peers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of networks listing each other as peers on the same day.

    Each edge is keyed by its unordered pair and its direction; a pair is
    mutual when both directions occur. One aggregation, no self-join.
    """
    edges = peer_edges(spark, root, with_date=True)
    keyed = edges.select(
        "Date",
        F.least("own", "peer").alias("asn_a"),
        F.greatest("own", "peer").alias("asn_b"),
        (F.col("own") < F.col("peer")).alias("_forward"),
    )
    pairs = keyed.groupBy("Date", "asn_a", "asn_b").agg(F.count_distinct("_forward").alias("_dirs"))
    return pairs.filter(F.col("_dirs") == 2).select("Date", "asn_a", "asn_b")


def shared_exchange_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of networks present at the same exchanges on the same day, with
    the number of exchanges they share.

    Every co-located pair is part of the answer, so the pairs of an
    exchange-day are generated by a self-join on (Date, Url); AQE's skew-join
    handling splits an exchange-day with very many members across tasks.
    """
    from pagetables.plans.daily import day_capture_rows

    rows, _ = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    presence = rows.filter(F.col("Url") != C.MISSING).select("Date", "Url", "source_url").distinct()
    a = presence.select("Date", "Url", F.col("source_url").alias("url_a"))
    b = presence.select("Date", "Url", F.col("source_url").alias("url_b"))
    pairs = a.join(b, ["Date", "Url"]).filter(F.col("url_a") < F.col("url_b"))
    return pairs.groupBy("Date", "url_a", "url_b").agg(F.count(F.lit(1)).alias("shared"))


def quarantine_addresses(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split registry exchange rows into ``(valid, quarantined)``: quarantined
    is one row per malformed IPv4 or IPv6 value ``(page_id, row_pos, field,
    value)``; valid rows have neither."""
    v4 = C.strip_text("Ipaddr4")
    v6 = C.strip_text("Ipaddr6")
    ok4 = v4.isin("", C.MISSING) | C.valid_ipv4(v4)
    ok6 = v6.isin("", C.MISSING) | C.valid_ipv6(v6)
    flagged = rows.withColumn("_ok4", ok4).withColumn("_ok6", ok6)
    bad = flagged.filter(~F.col("_ok4")).select("page_id", "row_pos", F.lit("ipaddr4").alias("field"), v4.alias("value"))
    bad = bad.unionByName(
        flagged.filter(~F.col("_ok6")).select("page_id", "row_pos", F.lit("ipaddr6").alias("field"), v6.alias("value"))
    )
    valid = flagged.filter(F.col("_ok4") & F.col("_ok6")).drop("_ok4", "_ok6")
    return valid, bad


def address_quarantine(spark: SparkSession, root: str, side_table: str | None = None, history: str | None = None) -> DataFrame:
    """Malformed port addresses of registry exchange rows, written to a side
    table, while the valid rows go on to the load: those not stored yet are
    appended to ``history``. Both are fresh folders under the checkpoint root
    unless given."""
    rows = D.build_dataset(tables.registry_captures(spark, root), "registry_exchanges")
    valid, bad = quarantine_addresses(rows)
    side_table = side_table or scratch_folder(spark, "address_quarantine")
    bad.write.mode("errorifexists").parquet(side_table)
    append_new(valid, history or scratch_folder(spark, "valid_exchanges"), D.REGISTRY_EXCHANGES.columns)
    return spark.read.parquet(side_table)
