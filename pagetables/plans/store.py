"""Checks and repairs of what the daily loads have stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.columns import row_key, snapshot_name
from pagetables.operators.dedup import INSERTED
from pagetables.plans import datasets as D
from pagetables.plans import jobs, tables
from pagetables.session import scratch_folder
from pagetables.sinks.history import append_new
from pagetables.sinks.snapshots import read_csv_snapshots, snapshot_summary, write_csv_snapshot
from pagetables.sources.captures import capture_status

SITE_DATASETS = {"registry": D.REGISTRY_DATASETS, "routing": D.ROUTING_DATASETS}
KEY = ("dataset", "Date", "source_url", "row_key")


def reconcile(extracted: DataFrame, stored: DataFrame) -> DataFrame:
    """Per dataset and day, how many distinct keys were extracted, are stored, are
    missing from the store, and are stored without having been extracted."""
    marked = extracted.select(*KEY, F.lit(1).alias("e"), F.lit(0).alias("s")).unionByName(
        stored.select(*KEY, F.lit(0).alias("e"), F.lit(1).alias("s"))
    )
    keys = marked.groupBy(*KEY).agg(F.max("e").alias("e"), F.max("s").alias("s"))
    return keys.groupBy("dataset", "Date").agg(
        F.sum("e").alias("extracted"),
        F.sum("s").alias("stored"),
        F.sum(F.col("e") * (1 - F.col("s"))).alias("missing"),
        F.sum(F.col("s") * (1 - F.col("e"))).alias("orphaned"),
    )


def store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The key index and exchange history against the keys in all captures."""
    extracted = []
    for site, datasets in SITE_DATASETS.items():
        parsed = D.parse_pages(tables.captures(spark, root, site), datasets)
        extracted += [D.dataset_rows(parsed, ds).select(F.lit(ds.name).alias("dataset"), *KEY[1:]) for ds in datasets]
    history = tables.exchange_history(spark, root).select(F.lit("registry_exchanges").alias("dataset"), *KEY[1:])
    stored = tables.loaded_keys(spark, root).select(*KEY).unionByName(history)
    return reconcile(reduce(DataFrame.unionByName, extracted), stored)


def import_snapshots(spark: SparkSession, csv_root: str, history_root: str, loaded_keys: DataFrame, exchange_history: DataFrame) -> DataFrame:
    """Append to history the rows of daily CSV snapshots whose key is not stored yet,
    for days whose captured pages are gone.

    Keys are computed anew from the cells. An empty cell is a missing value for
    facilities and empty text elsewhere, as the snapshots are written. Returns
    ``(dataset, source_url, row_key, Date)`` of the appended rows."""

    def load(ds: D.Dataset) -> DataFrame:
        columns = [*ds.csv_columns, "source_url"]
        cells = read_csv_snapshots(spark, csv_root, ds.name, columns)
        rows = (cells if ds.name == "registry_facilities" else cells.fillna("")).distinct().withColumn("row_key", row_key(*ds.key))
        stored = jobs.stored_pairs_for(ds.name, loaded_keys, exchange_history)
        audited = append_new(rows, f"{history_root}/{ds.name}", ds.columns, stored, order=columns)
        return audited.filter(F.col("status") == INSERTED).select(F.lit(ds.name).alias("dataset"), "source_url", "row_key", "Date")

    return reduce(DataFrame.unionByName, jobs.per_dataset(load, D.REGISTRY_DATASETS + D.ROUTING_DATASETS))


def snapshot_republish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the daily snapshots of all captures by those of complete pages.

    Snapshots are first written from every capture, then written again without
    missing and cut pages, for each day with any capture: a day that has no rows left
    keeps a snapshot with only its header. Returns, per dataset and day, the rows that
    the snapshot has now and how many went. Files go to ``out``, a fresh folder under
    the checkpoint root unless given."""
    out = out or scratch_folder(spark, "snapshot_republish")
    found = []
    for site, datasets in SITE_DATASETS.items():
        pages = tables.captures(spark, root, site)
        ok = pages.filter(capture_status("html") == "ok").select("page_id").distinct()
        parsed = D.parse_pages(pages, datasets)
        days = jobs.captured_days(parsed)
        complete = parsed.join(ok, "page_id", "left_semi")
        all_days = parsed.select("Date").distinct()

        def publish(ds: D.Dataset, parsed=parsed, complete=complete, days=days, all_days=all_days) -> DataFrame:
            columns = [*ds.csv_columns, "source_url"]
            counts = []
            for source in (parsed, complete):
                rows = D.dataset_rows(source, ds)
                write_csv_snapshot(rows.select(*jobs.csv_columns(ds)), out, ds.name, columns, days)
                counts.append(snapshot_summary(rows, ds.name).select("Date", "rows"))
            before, after = counts
            now = F.coalesce("rows", F.lit(0))
            return (
                all_days.join(after, "Date", "left")
                .join(before.withColumnRenamed("rows", "first"), "Date", "left")
                .select(
                    F.lit(ds.name).alias("dataset"),
                    "Date",
                    snapshot_name("Date").alias("snapshot"),
                    now.alias("rows"),
                    (F.coalesce("first", F.lit(0)) - now).alias("removed"),
                )
            )

        found += jobs.per_dataset(publish, datasets)
    return reduce(DataFrame.unionByName, found)
