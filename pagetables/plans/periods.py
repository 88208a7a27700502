"""Distinct prefixes over any period, from one stored summary a day.

A summary is a HyperLogLog sketch. Sketches of any days merge into that of their
union, so a prefix that is announced on several days counts once, and captures that
arrive late are merged into their day's summary without reading the others again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.plans.routing import prefix_rows
from pagetables.session import checkpoint_root, scratch_folder
from pagetables.sinks.history import path_exists

# Log2 of a sketch's registers: a standard error of about 0.8 %.
REGISTERS = 14
SUMMARY = "family string, summary binary, Date string"
PERIODS = (7, 30)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """``(family, summary, Date)``, one row per family and day; empty before the first."""
    return spark.read.schema(SUMMARY).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], SUMMARY)


def add_to_summaries(rows: DataFrame, store: str) -> None:
    """Merge the prefixes of ``(family, Date, Prefix)`` rows into the stored summaries.

    Only the days of ``rows`` are read and replaced. Adding the same rows again changes
    nothing, so a load that was stopped can simply run again. One writer at a time."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    fresh = rows.filter("Prefix is not null").groupBy("family", "Date").agg(F.hll_sketch_agg("Prefix", REGISTERS).alias("summary")).checkpoint()
    days = [row.Date for row in fresh.select("Date").distinct().collect()]  # one row a day
    every = read_summaries(spark, store).filter(F.col("Date").isin(days)).unionByName(fresh)
    merged = every.groupBy("family", "Date").agg(F.hll_union_agg("summary").alias("summary")).checkpoint()  # before its source is replaced
    merged.select("family", "summary", "Date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Date").parquet(store)


def count_periods(summaries: DataFrame, periods=PERIODS) -> DataFrame:
    """``(family, days, Date, prefixes)``: distinct prefixes in the ``days`` days up to each
    calendar day, from a family's first day with a prefix to its last."""
    own = summaries.select("family", F.to_date("Date").alias("day"), "summary")
    days = F.explode(F.lit(list(periods)).cast("array<int>")).alias("days")
    calendar = own.groupBy("family").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = calendar.select("family", F.explode(F.sequence("first", "last")).alias("end")).select("*", days)
    reach = own.select("*", days).select("family", "days", "summary", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("end"))
    counted = reach.groupBy("family", "days", "end").agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("prefixes"))
    found = calendar.join(counted, ["family", "days", "end"], "left")
    return found.select("family", "days", F.date_format("end", "yyyy-MM-dd").alias("Date"), F.coalesce("prefixes", F.lit(0)).cast("double").alias("prefixes"))


def distinct_prefixes_periods(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct prefixes announced in the week and the month up to each day. Summaries go
    to ``store``, a fresh folder under the checkpoint root unless given."""
    store = store or scratch_folder(spark, "prefix_summaries")
    add_to_summaries(prefix_rows(spark, root).select("family", "Date", "Prefix"), store)
    return count_periods(read_summaries(spark, store))
