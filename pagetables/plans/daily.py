"""Daily views of what networks list: per-network, per-exchange, per-facility
and per-country rollups of each network's day capture.

A network's *day capture* is, for each ``(source_url, Date)``, its latest
capture (by ``fetched_at``, then ``page_id``) among those holding the section a
view reads. Winners are picked from page-level rows with a combinable ``max``
over a ``(fetched_at, page_id)`` struct, then the dataset rows are semi-joined
on ``page_id``. Both branches read the same de-duplicated parse, whose shuffle
Spark reuses, so every page is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables

NONE = C.MISSING


def latest_pages(parsed: DataFrame, holds: Column, by=("source_url", "Date")) -> DataFrame:
    """``(*by, page_id, fetched_at)`` of the latest page per group among pages
    where ``holds`` is true."""
    win = (
        parsed.filter(holds)
        .groupBy(*by)
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_w"))
    )
    return win.select(*by, F.col("_w.page_id").alias("page_id"), F.col("_w.fetched_at").alias("fetched_at"))


def section_present(ds: D.Dataset) -> Column:
    return F.col("parsed." + ds.records).isNotNull()


def day_capture_rows(spark: SparkSession, root: str, ds: D.Dataset) -> tuple[DataFrame, DataFrame]:
    """``(rows, days)``: the dataset's rows of day captures, and the day
    captures themselves ``(source_url, Date, page_id, fetched_at)`` (a day
    whose capture lists nothing is still a captured day)."""
    parsed = D.parse_pages(tables.captures(spark, root, ds.site), (ds,))
    days = latest_pages(parsed, section_present(ds))
    rows = D.dataset_rows(parsed, ds).join(days.select("page_id"), "page_id", "left_semi")
    return rows, days


def _has_v6(col) -> Column:
    v = C.strip_text(col)
    return (v != "") & (v != NONE)


def _capacity(speed) -> Column:
    return F.coalesce(F.sum(C.speed_gbps(speed)), F.lit(0.0)).cast("double")


def network_ports_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ports, exchanges, IPv6 ports and capacity each network lists per day."""
    rows, _ = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    return rows.groupBy("source_url", "Date").agg(
        F.count(F.lit(1)).alias("ports"),
        F.count_distinct(F.when(F.col("Url") != NONE, F.col("Url"))).alias("exchanges"),
        F.count(F.when(_has_v6("Ipaddr6"), F.lit(1))).alias("ipv6_ports"),
        _capacity("Speed").alias("capacity_gbps"),
    )


def exchange_members_daily(spark: SparkSession, root: str) -> DataFrame:
    """Networks, ports and capacity present at each exchange per day."""
    rows, _ = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    return (
        rows.filter(F.col("Url") != NONE)
        .groupBy("Url", "Date")
        .agg(
            F.min("Exchange").alias("name"),
            F.count_distinct("source_url").alias("networks"),
            F.count(F.lit(1)).alias("ports"),
            _capacity("Speed").alias("capacity_gbps"),
        )
    )


def most_frequent(rows: DataFrame, by: list, col: str, name: str) -> DataFrame:
    """Most frequent non-null ``col`` per group, ties to the smallest text."""
    counts = rows.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*by).agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias(name))


def facility_networks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Networks listing each facility per day, with its usual country and city."""
    rows, _ = day_capture_rows(spark, root, D.REGISTRY_FACILITIES)
    rows = rows.filter(F.col("Url").isNotNull())
    by = ["Url", "Date"]
    base = rows.groupBy(*by).agg(F.count_distinct("source_url").alias("networks"))
    return (
        base.join(most_frequent(rows, by, "Country", "country"), by, "left")
        .join(most_frequent(rows, by, "City", "city"), by, "left")
        .select("Url", "Date", "networks", "country", "city")
    )


def country_presence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct facilities and networks per country and day."""
    rows, _ = day_capture_rows(spark, root, D.REGISTRY_FACILITIES)
    return (
        rows.withColumn("country", C.strip_text("Country"))
        .groupBy("country", "Date")
        .agg(F.count_distinct("Url").alias("facilities"), F.count_distinct("source_url").alias("networks"))
    )


def top_exchanges(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` exchanges with the most distinct networks over all captures."""
    rows = D.build_dataset(tables.registry_captures(spark, root), "registry_exchanges")
    counts = (
        rows.filter(F.col("Url") != NONE)
        .groupBy("Url")
        .agg(F.count_distinct("source_url").alias("networks"))
    )
    top = counts.orderBy(F.desc("networks"), F.asc("Url")).limit(n)
    # The window runs over the n rows left after the top-n sort.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("networks"), F.asc("Url"))))
    return ranked.select(F.col("rank").cast("int"), "Url", "networks")


def ipv6_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Share of ports with an IPv6 address per exchange, over each network's
    latest capture."""
    ds = D.REGISTRY_EXCHANGES
    parsed = D.parse_pages(tables.registry_captures(spark, root), (ds,))
    latest = latest_pages(parsed, section_present(ds), by=("source_url",))
    rows = D.dataset_rows(parsed, ds).join(latest.select("page_id"), "page_id", "left_semi")
    agg = (
        rows.filter(F.col("Url") != NONE)
        .groupBy("Url")
        .agg(F.count(F.lit(1)).alias("ports"), F.count(F.when(_has_v6("Ipaddr6"), F.lit(1))).alias("with_v6"))
    )
    return agg.withColumn("share", (F.col("with_v6") / F.col("ports")).cast("double"))
