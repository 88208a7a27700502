"""Access to a warehouse folder holding one Parquet table per name.

Every query of the library takes ``(spark, root)``: ``root`` is a folder with
``registry_captures.parquet``, ``routing_captures.parquet``,
``exchange_history.parquet``, ``loaded_keys.parquet`` and
``networks.parquet``. Each table is read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetables.sources import captures as S


def path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def registry_captures(spark: SparkSession, root: str) -> DataFrame:
    return S.read_captures(spark, path(root, "registry_captures"))


def routing_captures(spark: SparkSession, root: str) -> DataFrame:
    return S.read_captures(spark, path(root, "routing_captures"))


def captures(spark: SparkSession, root: str, site: str) -> DataFrame:
    return registry_captures(spark, root) if site == "registry" else routing_captures(spark, root)


def exchange_history(spark: SparkSession, root: str) -> DataFrame:
    return S.read_exchange_history(spark, path(root, "exchange_history"))


def loaded_keys(spark: SparkSession, root: str) -> DataFrame:
    return S.read_loaded_keys(spark, path(root, "loaded_keys"))


def networks(spark: SparkSession, root: str) -> DataFrame:
    return S.read_networks(spark, path(root, "networks"))
