"""Joins that stay even where one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewer groups than this can each hold more than this fraction of all rows.
MANY = 10_000
# Rows up to which a table of group sizes is broadcast.
SMALL = 200_000


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each value of ``on`` and
    counts its ``rows`` in ``size``; rows without a group go.

    Groups with more than a ten-thousandth of all rows are fewer than ten thousand,
    whatever the data, so they are broadcast. The others are small enough to meet
    in a shuffle. ``rows`` is read twice and should be materialised.
    """
    large = F.col(size) > F.lit(rows.count() / MANY)
    hot = F.broadcast(groups.filter(large))
    even = rows.join(F.broadcast(groups.filter(large).select(on)), on, "left_anti").join(groups.filter(~large), on)
    return rows.join(hot, on).unionByName(even)


def deal(one: DataFrame, other: DataFrame, on: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the columns ``side`` and ``turn``, so that every two rows with
    equal ``on`` meet exactly once under ``(on, side, turn)``, about ``most`` rows of
    each side at a time, however many rows share a value.

    Rows of a side are dealt by ``id``. A value that the other side lacks goes."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(on).agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias(name))

    sizes = parts(one, "sides").join(parts(other, "turns"), on).checkpoint()
    if sizes.count() <= SMALL:
        sizes = F.broadcast(sizes)
    mine, every = (lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    first = one.join(sizes, on).withColumn("side", mine("sides")).withColumn("turn", every("turns"))
    second = other.join(sizes, on).withColumn("turn", mine("turns")).withColumn("side", every("sides"))
    return tuple(rows.drop("sides", "turns").toDF(*rows.drop("sides", "turns").columns) for rows in (first, second))  # columns of its own each
