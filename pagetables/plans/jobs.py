"""End-to-end jobs: captures -> datasets -> CSV snapshots -> history -> audit.

One entry point per site. Each reads the captures with an explicit schema,
parses every page once for all of the site's datasets (the parse result is
checkpointed, which also fixes it for the later steps), writes the daily CSV
snapshots of every extracted row, appends the unseen rows to one
date-partitioned history table per dataset and returns the per-row audit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.columns import stringify
from pagetables.operators.dedup import DEFAULT_KEYS
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.session import scratch_folder
from pagetables.sinks.history import append_new, jdbc_append_new, read_history
from pagetables.sinks.snapshots import snapshot_summary, write_csv_snapshot
from pagetables.sources.captures import read_captures, read_exchange_history, read_loaded_keys

AUDIT_COLUMNS = ("dataset", "page_id", "source_url", "fetched_at", "row_pos", "row_key", "status")


def stored_pairs_for(name: str, loaded_keys: DataFrame | None, exchange_history: DataFrame | None) -> DataFrame | None:
    """Keys already stored for a dataset: its rows of the key index and, for
    registry exchange ports, the exchange history."""
    parts = []
    if loaded_keys is not None:
        parts.append(loaded_keys.filter(F.col("dataset") == name).select(*DEFAULT_KEYS))
    if exchange_history is not None and name == "registry_exchanges":
        parts.append(exchange_history.select(*DEFAULT_KEYS))
    return reduce(DataFrame.unionByName, parts) if parts else None


def csv_columns(ds: D.Dataset) -> list:
    """Snapshot columns: the dataset's CSV order then source_url; missing as
    ``None`` except facilities, whose missing cells stay empty."""
    cols = [*ds.csv_columns, "source_url"]
    if ds.name == "registry_facilities":
        return [F.col(c) for c in cols]
    return [stringify(c).alias(c) for c in cols]


def per_dataset(load, datasets) -> list:
    """Run ``load`` for every dataset, each from its own thread, so the
    datasets' independent Spark jobs (one writer per table) are scheduled
    side by side; results keep the datasets' order and errors propagate."""
    with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
        futures = [pool.submit(load, ds) for ds in datasets]
        return [f.result() for f in futures]


def captured_days(parsed: DataFrame) -> list[str]:
    """The UTC days on which a site was captured, whatever the pages hold."""
    return [row.Date for row in parsed.select("Date").distinct().collect()]


def parse_site(spark: SparkSession, site: str, captures_path: str) -> DataFrame:
    """All datasets' extracts of a site, one parse per page, checkpointed."""
    pages = read_captures(spark, captures_path)
    datasets = D.REGISTRY_DATASETS if site == "registry" else D.ROUTING_DATASETS
    return D.parse_pages(pages, datasets)


def run_site(
    spark: SparkSession,
    site: str,
    captures_path: str,
    csv_root: str,
    history_root: str,
    loaded_keys_path: str | None = None,
    exchange_history_path: str | None = None,
) -> DataFrame:
    """Snapshot and load every dataset of ``site``; return the load audit."""
    datasets = D.REGISTRY_DATASETS if site == "registry" else D.ROUTING_DATASETS
    loaded = read_loaded_keys(spark, loaded_keys_path) if loaded_keys_path else None
    history = read_exchange_history(spark, exchange_history_path) if exchange_history_path else None
    parsed = parse_site(spark, site, captures_path)
    days = captured_days(parsed)

    def load(ds: D.Dataset) -> DataFrame:
        rows = D.dataset_rows(parsed, ds)
        write_csv_snapshot(rows.select(*csv_columns(ds)), csv_root, ds.name, [*ds.csv_columns, "source_url"], days)
        audited = append_new(
            rows,
            f"{history_root.rstrip('/')}/{ds.name}",
            ds.columns,
            stored=stored_pairs_for(ds.name, loaded, history),
        )
        return audited.select(F.lit(ds.name).alias("dataset"), *AUDIT_COLUMNS[1:])

    return reduce(DataFrame.unionByName, per_dataset(load, datasets))


def run_registry(spark, captures_path, csv_root, history_root, loaded_keys_path=None, exchange_history_path=None):
    """The registry job: prefix counts, exchange ports and facilities."""
    return run_site(spark, "registry", captures_path, csv_root, history_root, loaded_keys_path, exchange_history_path)


def run_routing(spark, captures_path, csv_root, history_root, loaded_keys_path=None):
    """The routing job: prefixes, peers (v4 and v6), exchanges and counts."""
    return run_site(spark, "routing", captures_path, csv_root, history_root, loaded_keys_path, None)


def run_site_jdbc(
    spark: SparkSession,
    site: str,
    captures_path: str,
    csv_root: str,
    jdbc_url: str,
    properties: dict | None = None,
    loaded_keys_path: str | None = None,
    exchange_history_path: str | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """The same job loading one relational table per dataset."""
    datasets = D.REGISTRY_DATASETS if site == "registry" else D.ROUTING_DATASETS
    loaded = read_loaded_keys(spark, loaded_keys_path) if loaded_keys_path else None
    history = read_exchange_history(spark, exchange_history_path) if exchange_history_path else None
    parsed = parse_site(spark, site, captures_path)
    days = captured_days(parsed)

    def load(ds: D.Dataset) -> DataFrame:
        rows = D.dataset_rows(parsed, ds)
        write_csv_snapshot(rows.select(*csv_columns(ds)), csv_root, ds.name, [*ds.csv_columns, "source_url"], days)
        audited = jdbc_append_new(
            rows,
            jdbc_url,
            table_prefix + ds.name,
            ds.columns,
            properties=properties,
            stored=stored_pairs_for(ds.name, loaded, history),
        )
        return audited.select(F.lit(ds.name).alias("dataset"), *AUDIT_COLUMNS[1:])

    return reduce(DataFrame.unionByName, per_dataset(load, datasets))


def store_contents(
    spark: SparkSession,
    datasets,
    history_root: str,
    loaded_keys: DataFrame | None,
    exchange_history: DataFrame | None,
) -> DataFrame:
    """Every stored pair: ``(dataset, source_url, row_key, Date)``, once each,
    from the key index, the exchange history and the jobs' history tables."""
    parts = []
    for ds in datasets:
        hist = read_history(spark, f"{history_root.rstrip('/')}/{ds.name}", ds.columns)
        parts.append(hist.select(F.lit(ds.name).alias("dataset"), *DEFAULT_KEYS, "Date"))
        if loaded_keys is not None:
            parts.append(loaded_keys.filter(F.col("dataset") == ds.name).select("dataset", *DEFAULT_KEYS, "Date"))
        if exchange_history is not None and ds.name == "registry_exchanges":
            parts.append(exchange_history.select(F.lit(ds.name).alias("dataset"), *DEFAULT_KEYS, "Date"))
    stored = reduce(DataFrame.unionByName, parts)
    return stored.groupBy("dataset", *DEFAULT_KEYS).agg(F.min("Date").alias("Date"))


# -- queries over a warehouse folder ----------------------------------------------
def registry_daily_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the registry job over the folder's captures and stored keys; CSVs
    and history go to ``out`` (a fresh folder under the checkpoint root by
    default). Returns the audit."""
    out = out or scratch_folder(spark, "registry_daily_load")
    return run_registry(
        spark,
        tables.path(root, "registry_captures"),
        f"{out}/csv",
        f"{out}/history",
        tables.path(root, "loaded_keys"),
        tables.path(root, "exchange_history"),
    )


def routing_daily_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the routing job over the folder's captures and key index."""
    out = out or scratch_folder(spark, "routing_daily_load")
    return run_routing(
        spark,
        tables.path(root, "routing_captures"),
        f"{out}/csv",
        f"{out}/history",
        tables.path(root, "loaded_keys"),
    )


def csv_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily CSV snapshots of all nine datasets to ``out`` and return
    ``(dataset, Date, snapshot, rows)`` of what was written."""
    out = out or scratch_folder(spark, "csv_snapshots")
    summaries = []
    for site in ("registry", "routing"):
        parsed = parse_site(spark, site, tables.path(root, f"{site}_captures"))
        datasets = D.REGISTRY_DATASETS if site == "registry" else D.ROUTING_DATASETS

        def write(ds: D.Dataset, parsed: DataFrame = parsed) -> DataFrame:
            rows = D.dataset_rows(parsed, ds)
            write_csv_snapshot(rows.select(*csv_columns(ds)), out, ds.name, [*ds.csv_columns, "source_url"])
            return snapshot_summary(rows, ds.name)

        summaries.extend(per_dataset(write, datasets))
    return reduce(DataFrame.unionByName, summaries)
