"""Alarm for announced address space that another network announced before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetables.operators.extract import register_by_value
from pagetables.plans import datasets as D
from pagetables.plans.filterlists import read_range, write_range
from pagetables.sinks.history import path_exists
from pagetables.streaming.loads import capture_stream

FAMILIES = (("v4", 32, D.ROUTING_PREFIXES_V4), ("v6", 128, D.ROUTING_PREFIXES_V6))
# ``bits`` holds the leading bits that the addresses of a range share, as text: a range
# lies in another if its bits begin with the other's.
LISTING_SCHEMA = "family string, source_url string, bits string, prefix string, page_id bigint, fetched_at timestamp, batch_id bigint"
ALERT_SCHEMA = "source_url string, family string, prefix string, page_id bigint, fetched_at timestamp, holders bigint, cover string, batch_id bigint"


def ranges(prefixes: Column, width: int) -> Column:
    """The distinct ranges ``(bits, prefix)`` of the valid prefixes of an array, for
    addresses of ``width`` bits."""

    def read(batch):
        import pyarrow as pa

        def one(listed):
            found = {read_range(text, width) for text in listed or []} - {None}
            return [{"bits": f"{start:0{width}b}"[:length], "prefix": write_range(start, length, width)} for start, length in found]

        return pa.array([one(listed) for listed in batch.to_pylist()], pa.list_(pa.struct([("bits", pa.string()), ("prefix", pa.string())])))

    register_by_value()
    return F.arrow_udf(read, "array<struct<bits: string, prefix: string>>")(prefixes)


def page_listings(pages: DataFrame) -> DataFrame:
    """The first page on which each network lists each range, among ``pages``."""
    parsed = D.parse_pages(pages, [ds for *_, ds in FAMILIES], dedupe=False)
    found = []
    for family, width, ds in FAMILIES:
        listed = ranges(F.transform(f"parsed.{ds.records}", lambda record: F.get(record, 0)), width)
        rows = parsed.select("source_url", "page_id", "fetched_at", F.explode(listed).alias("range"))
        found.append(rows.select(F.lit(family).alias("family"), "source_url", "range.*", "page_id", "fetched_at"))
    first = F.min(F.struct("page_id", "fetched_at"))
    return reduce(DataFrame.unionByName, found).groupBy("family", "source_url", "bits", "prefix").agg(first.alias("first")).select("family", "source_url", "bits", "prefix", "first.*")


def raise_alerts(fresh: DataFrame, listings: DataFrame) -> DataFrame:
    """Alerts for ``fresh``, first listings of a range by a network, against all
    ``listings`` with the fresh ones among them.

    A range is looked up by its own bits and by those of every wider range, for the
    lengths that occur. Only listings on earlier pages count."""
    began = listings.groupBy("family", "source_url").agg(F.min("page_id").alias("began"))
    asked = fresh.join(began, ["family", "source_url"]).filter("began < page_id").drop("began")
    lengths = listings.groupBy("family").agg(F.collect_set(F.length("bits")).alias("lengths"))  # 33 and 129 at most
    wider = F.explode(F.filter("lengths", lambda n: n <= F.length("bits")))
    asked = asked.join(F.broadcast(lengths), "family").withColumn("length", wider).withColumn("wide", F.expr("left(bits, length)"))
    held = listings.select("family", F.col("bits").alias("wide"), F.col("source_url").alias("holder"), F.col("page_id").alias("since"), F.col("prefix").alias("cover"))
    met = asked.join(held, ["family", "wide"]).filter("since < page_id")
    alert = ["source_url", "family", "prefix", "page_id", "fetched_at"]
    # One row for each holder first: holders are counted once, whatever they list.
    holders = met.groupBy(*alert, "holder").agg(F.max(F.struct("length", "cover")).alias("narrowest"))
    found = holders.groupBy(*alert).agg(
        F.count("*").alias("holders"), F.max("narrowest")["cover"].alias("cover"), F.bool_or(F.col("holder") == F.col("source_url")).alias("own")
    )
    return found.filter("not own").drop("own")


def origin_alerts_stream(spark: SparkSession, source: str, listings: str, target: str, checkpoint: str) -> StreamingQuery:
    """Append an alert to ``target`` for each range that a known network starts to
    announce outside its own earlier ranges but inside those of others: ``(source_url,
    family, prefix, page_id, fetched_at, holders, cover)``, with the number of earlier
    holders and the narrowest range held.

    Routing captures have to arrive in the order of ``page_id``; a repeated delivery adds
    nothing. ``listings`` keeps the first page of each network and range, so it grows with
    what is announced and not with the captures. Both tables are written by batch: a
    batch that runs again after a stop sees only the batches before it and replaces
    its own rows."""

    def store(rows: DataFrame, path: str, batch_id: int) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = page_listings(batch.dropDuplicates(["page_id"]))
        if path_exists(spark, listings):
            earlier = spark.read.schema(LISTING_SCHEMA).parquet(listings).filter(F.col("batch_id") < batch_id)
            fresh = fresh.join(earlier, ["family", "source_url", "bits"], "left_anti")
        store(fresh, listings, batch_id)
        known = spark.read.schema(LISTING_SCHEMA).parquet(listings).filter(F.col("batch_id") <= batch_id)
        store(raise_alerts(known.filter(F.col("batch_id") == batch_id).drop("batch_id"), known), target, batch_id)

    return (
        capture_stream(spark, source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts written by :func:`origin_alerts_stream`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(target).drop("batch_id")
