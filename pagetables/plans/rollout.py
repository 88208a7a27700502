"""Which exchanges a new network should join, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.plans.peering import listed_exchanges
from pagetables.session import checkpoint_root


def greedy_cover(presence: DataFrame) -> DataFrame:
    """``(step, Url, members, added, reached)`` from distinct ``(asn, Url)``: always the
    exchange that adds the most networks to those reached so far, ties to the smaller
    Url, until none adds any.

    One round settles many steps. An exchange that is the best choice of each of its
    unreached members loses none of them to an exchange picked before it, so what it adds
    is already known. The best exchange of all is always among these, and since a later
    step never adds more than an earlier one, sorting by what they add gives the order.
    """
    checkpoint_root(presence.sparkSession)
    presence = presence.checkpoint()
    members = presence.groupBy("Url").agg(F.count("*").alias("members"))
    picked = presence.sparkSession.createDataFrame([], "Url string, added bigint")
    left = presence
    while not left.isEmpty():
        gains = left.groupBy("Url").agg(F.count("*").alias("added"))
        rated = left.join(gains, "Url").checkpoint()
        best = rated.groupBy("asn").agg(F.min(F.struct((-F.col("added")).alias("loss"), "Url"))["Url"].alias("Url"))
        chosen = best.groupBy("Url").agg(F.count("*").alias("first_choice")).join(gains, "Url").filter("first_choice = added")
        chosen = chosen.select("Url", "added").checkpoint()
        picked = picked.unionByName(chosen)
        reached = left.join(chosen, "Url", "left_semi").select("asn")
        left = left.join(reached, "asn", "left_anti").checkpoint()
    # One row per exchange; networks are counted before.
    order = Window.orderBy(F.desc("added"), "Url")
    steps = picked.join(members, "Url").withColumn("step", F.row_number().over(order)).withColumn("reached", F.sum("added").over(order))
    return steps.select("step", "Url", "members", "added", "reached")


def exchange_rollout_plan(spark: SparkSession, root: str) -> DataFrame:
    """The exchanges a new network should join, each the one that reaches the most
    further networks, by every known network's latest exchange list."""
    checkpoint_root(spark)
    listed = listed_exchanges(spark, root).groupBy("asn", "Url").agg(F.min("Exchange").alias("name")).checkpoint()
    names = listed.groupBy("Url").agg(F.min("name").alias("name"))
    return greedy_cover(listed.select("asn", "Url")).join(names, "Url").select("step", "Url", "name", "members", "added", "reached")
