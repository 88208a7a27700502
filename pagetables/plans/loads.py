"""Deduplication and history-maintenance queries over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators import dedup
from pagetables.plans import datasets as D
from pagetables.plans import extraction as E
from pagetables.plans import tables
from pagetables.session import scratch_folder
from pagetables.sinks.history import latest_version
from pagetables.sources.captures import read_exchange_history


def exchange_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exchange ports of the captures not stored yet: first row per key, minus
    the keys of the exchange history."""
    rows = E.registry_exchanges(spark, root)
    return dedup.new_rows(dedup.first_per_key(rows), tables.exchange_history(spark, root))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Earliest IPv4 peer row of each key in the batch."""
    return dedup.first_per_key(E.routing_peers_v4(spark, root))


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.loaded_keys(spark, root).filter(F.col("dataset") == name)


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 prefix rows whose key is not in the key index."""
    return dedup.new_rows(E.routing_prefixes_v4(spark, root), _stored(spark, root, "routing_prefixes_v4"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Inserted/duplicate outcome of each routing exchange row."""
    rows = D.build_dataset(tables.routing_captures(spark, root), "routing_exchanges")
    audited = dedup.load_audit(rows, _stored(spark, root, "routing_exchanges"))
    return audited.select("page_id", "row_pos", "source_url", "row_key", "status")


HISTORY_ORDER = ("Date", "Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url")


def compact(history: DataFrame, keys=dedup.DEFAULT_KEYS, order=HISTORY_ORDER) -> DataFrame:
    """One row per stored key: copies from retried writes collapse, and if rows
    of one key differ the smallest by ``order`` is kept. A combinable ``min``
    over a struct, so a hot key is reduced before the shuffle."""
    rest = [c for c in history.columns if c not in keys and c not in order]
    best = history.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_m"))
    return best.select(*keys, "_m.*").select(*history.columns)


def compact_history(spark: SparkSession, history_path: str, root: str) -> DataFrame:
    """Replace the exchange history by its compacted rows; return those stored.

    The rows become the next version under ``root``. Readers take the latest complete
    version (:func:`latest_version`), so the replacement is one step, and a stopped
    run leaves the history as it was. ``root/counts`` gets the version's row counts
    before and after.
    """
    version = latest_version(spark, root)
    version = 0 if version is None else version + 1
    history = read_exchange_history(spark, history_path)
    written = f"{root}/version={version}"
    compact(history).write.mode("overwrite").partitionBy("Date").parquet(written)
    stored = read_exchange_history(spark, written)
    counts = spark.createDataFrame([(version, history.count(), stored.count())], "version int, before bigint, after bigint")
    counts.write.mode("append").parquet(f"{root}/counts")
    return stored


def history_compaction(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """The exchange history with retried writes removed, as it stands after its
    replacement under ``history_root`` (a fresh folder under the checkpoint root
    unless given)."""
    history_root = history_root or scratch_folder(spark, "exchange_history")
    stored = compact_history(spark, tables.path(root, "exchange_history"), history_root)
    return stored.select(*HISTORY_ORDER, "row_key", "source_url")


def history_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored exchange rows whose key disagrees with the key recomputed from
    their text."""
    history = tables.exchange_history(spark, root).select(
        "source_url", "Date", "Exchange", "Ipaddr4", "Ipaddr6", "row_key"
    )
    expected = F.md5(F.concat_ws("", "Date", "Exchange", "Ipaddr4", "Ipaddr6"))
    checked = history.withColumn("expected_key", expected)
    return checked.filter(F.col("row_key") != F.col("expected_key")).distinct()


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by different extracted exchange rows: concatenation without
    a separator, and the Speed and Url changes the key leaves out."""
    rows = E.registry_exchanges(spark, root)
    variant = F.struct("Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url")
    grouped = rows.groupBy("source_url", "row_key").agg(
        F.count_distinct(variant).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("Speed")).alias("speeds"),
    )
    return grouped.filter(F.col("variants") > 1).select(
        "source_url", "row_key", F.col("variants").cast("bigint"), F.col("rows").cast("bigint"), "speeds"
    )



# What history_compaction returns, as SQL over the stored table.
HISTORY_COMPACTION_SQL = """
SELECT Date, Exchange, Ipaddr4, Ipaddr6, Speed, Url, row_key, source_url
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_url, row_key ORDER BY Date, Exchange, Ipaddr4, Ipaddr6, Speed, Url
  ) AS rn
  FROM exchange_history
) WHERE rn = 1
"""

# What history_key_check returns, as SQL over the stored table.
HISTORY_KEY_CHECK_SQL = """
SELECT DISTINCT source_url, Date, Exchange, Ipaddr4, Ipaddr6, row_key,
       md5(Date || Exchange || Ipaddr4 || Ipaddr6) AS expected_key
FROM exchange_history
WHERE row_key <> md5(Date || Exchange || Ipaddr4 || Ipaddr6)
"""
