"""Captures of one network on both sites, paired as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetables.sources.captures import PAGES_SCHEMA
from pagetables.streaming.loads import LATENESS, capture_stream

APART = "24 hours"
CLOSING = "closing"  # the address of a closing capture, which no network has


def _arrivals(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Each capture once. Late rows and the state of repeats go by ``LATENESS``."""
    own = capture_stream(spark, folder).select(
        F.col("page_id").alias(f"{prefix}_page_id"), F.col("source_url").alias(f"{prefix}_url"), F.col("fetched_at").alias(f"{prefix}_at")
    )
    return own.withWatermark(f"{prefix}_at", LATENESS).dropDuplicates([f"{prefix}_page_id", f"{prefix}_at"])


def site_pairs_stream(spark: SparkSession, registry: str, routing: str, networks: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append ``(net_id, page_id, registry_at, routing_page_id, routing_at)`` to ``target``
    for each two captures of a network at most a day apart, and one row without a
    partner for a registry capture that has none.

    A row without a partner waits until none can arrive any more, that is until the
    watermark has passed it by a day. After the last capture, :func:`close_captures`
    settles those that still wait. State is bounded by the lateness allowance, and the
    file sink stores each batch once, also after a restart."""
    sites = networks.select("net_id", "registry_url", "routing_url")
    left = _arrivals(spark, registry, "registry").join(sites.select("net_id", "registry_url"), "registry_url")
    right = _arrivals(spark, routing, "routing").join(sites.select(F.col("net_id").alias("routing_net"), "routing_url"), "routing_url")
    near = F.expr(f"routing_at BETWEEN registry_at - INTERVAL {APART} AND registry_at + INTERVAL {APART}")
    pairs = left.join(right, (F.col("net_id") == F.col("routing_net")) & near, "left")
    found = pairs.select("net_id", F.col("registry_page_id").alias("page_id"), "registry_at", "routing_page_id", "routing_at")
    return (
        found.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_captures(spark: SparkSession, *folders: str) -> None:
    """Tell the streams that read ``folders`` that no capture follows: each gets one of no
    network, late enough for all that wait to be settled by the next run."""
    times = [spark.read.schema(PAGES_SCHEMA).parquet(folder).agg(F.max("fetched_at")).first()[0] for folder in folders]
    if any(times):
        last = F.lit(max(filter(None, times))) + F.expr(f"INTERVAL {LATENESS} + INTERVAL {APART} + INTERVAL {APART}")
        closing = spark.range(1).select(F.lit(-1).cast("bigint").alias("page_id"), F.lit(CLOSING).alias("source_url"), last.alias("fetched_at"), F.lit(None).cast("string").alias("html"))
        for folder in folders:
            closing.write.mode("append").parquet(folder)
