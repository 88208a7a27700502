"""Structured Streaming versions of the loads.

Captures arrive as Parquet files in a folder. Each job keeps its source
progress in a checkpoint folder and makes every micro-batch idempotent: a batch
re-run after a failure finds its own rows already stored and adds nothing, so
a restart neither repeats nor loses rows. The stored tables themselves are the
dedup state (anti-joins against them), so no unbounded state store is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetables.functions.columns import stringify
from pagetables.operators.dedup import DEFAULT_KEYS, INSERTED, load_audit
from pagetables.plans import datasets as D
from pagetables.plans.jobs import per_dataset

from pagetables.sinks.history import append_by_day, batch_days, history_columns, keys_of_days, path_exists, read_history
from pagetables.sources.captures import PAGES_SCHEMA, read_exchange_history, read_loaded_keys

ARRIVAL_ORDER = ("page_id", "row_pos")
AUDIT_COLUMNS = ("batch_id", "page_id", "source_url", "row_pos", "row_key", "status")
AUDIT_SCHEMA = "batch_id bigint, page_id bigint, source_url string, row_pos int, row_key string, status string"


def capture_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Captures arriving as Parquet files in ``folder`` (explicit schema). Every
    batch looks up the stored keys once, so batches should not be small."""
    return (
        spark.readStream.schema(PAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _batch_pages(batch: DataFrame) -> DataFrame:
    return batch.dropDuplicates(["page_id"])


# -- de-duplicated capture table ------------------------------------------------
def dedup_capture_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> StreamingQuery:
    """Append each capture to ``target`` once, whatever is delivered twice."""

    def load(batch: DataFrame, batch_id: int) -> None:
        seen = _read_or_empty(spark, target, PAGES_SCHEMA).select("page_id")
        fresh = _batch_pages(batch).join(seen, "page_id", "left_anti")
        fresh.write.mode("append").parquet(target)

    return (
        capture_stream(spark, source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _as_text(columns) -> list:
    """Stored values: text, with missing written ``None`` as in the batch load."""
    return [stringify(c).alias(c) for c in columns]


# -- exchange ports into the exchange history -----------------------------------
def exchange_stream_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    audit_path: str,
    stored_history: str | None = None,
) -> StreamingQuery:
    """Extract exchange ports from arriving registry captures and append the
    unseen ones to ``target`` (exchange history columns).

    Stored keys are those of ``target`` and of ``stored_history``. The first
    arriving row of a key (smallest page_id, then row_pos) is the one kept.
    Each batch's audit is written to ``audit_path`` under its batch id before its
    rows are appended. A batch that runs again after a stop keeps the audit that it
    has, and appends those of the audit's inserted rows that are still missing.
    """
    ds = D.REGISTRY_EXCHANGES
    cols = history_columns(ds.columns)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = D.dataset_rows(D.parse_pages(_batch_pages(batch), (ds,), dedupe=False), ds)
        written = _read_or_empty(spark, audit_path, AUDIT_SCHEMA).filter(F.col("batch_id") == batch_id)
        days = batch_days(rows)
        stored = keys_of_days(read_history(spark, target, ds.columns), days)
        if written.isEmpty():
            known = stored
            if stored_history is not None:
                known = known.unionByName(keys_of_days(read_exchange_history(spark, stored_history), days))
            audited = load_audit(rows, known, order=ARRIVAL_ORDER).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            audited.select(*AUDIT_COLUMNS).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(audit_path)
            written = _read_or_empty(spark, audit_path, AUDIT_SCHEMA).filter(F.col("batch_id") == batch_id)
        inserted = written.filter(F.col("status") == INSERTED).select(*ARRIVAL_ORDER)
        missing = rows.join(inserted, list(ARRIVAL_ORDER), "left_semi").join(stored, list(DEFAULT_KEYS), "left_anti")
        append_by_day(missing.select(*_as_text(cols)), target)

    return (
        capture_stream(spark, source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


KEY_INDEX_COLUMNS = ("dataset", "source_url", "row_key", "Date", "page_id")
KEY_INDEX_SCHEMA = "dataset string, source_url string, row_key string, Date string, page_id bigint"


def routing_stream_load(
    spark: SparkSession,
    source: str,
    key_index: str,
    history_root: str,
    checkpoint: str,
    loaded_keys: str | None = None,
) -> StreamingQuery:
    """Extract the six routing datasets from arriving captures (one parse per
    page), append each dataset's unseen rows to its history under
    ``history_root`` and their keys to ``key_index``.

    The key index is written last and decides which keys are new. A batch that runs
    again after a stop finds the same new keys, appends only the rows that a
    dataset's own history still lacks, and completes the index."""
    datasets = D.ROUTING_DATASETS

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_pages(_batch_pages(batch), datasets, dedupe=False)
        index = _read_or_empty(spark, key_index, KEY_INDEX_SCHEMA)
        touched = F.col("Date").isin(batch_days(parsed))  # a key holds its day
        stored_all = index.filter(touched).select("dataset", *DEFAULT_KEYS)
        if loaded_keys is not None:
            stored_all = stored_all.unionByName(read_loaded_keys(spark, loaded_keys).filter(touched).select("dataset", *DEFAULT_KEYS))

        def load_one(ds: D.Dataset) -> DataFrame:
            rows = D.dataset_rows(parsed, ds)
            stored = stored_all.filter(F.col("dataset") == ds.name).select(*DEFAULT_KEYS)
            audited = load_audit(rows, stored, order=ARRIVAL_ORDER).checkpoint(eager=True)
            inserted = audited.filter(F.col("status") == INSERTED)
            path = f"{history_root.rstrip('/')}/{ds.name}"
            written = keys_of_days(read_history(spark, path, ds.columns), batch_days(inserted))
            missing = inserted.join(written, list(DEFAULT_KEYS), "left_anti")
            append_by_day(missing.select(*_as_text(history_columns(ds.columns))), path)
            return inserted.select(F.lit(ds.name).alias("dataset"), "source_url", "row_key", "Date", "page_id")

        # The key index is appended last, once every dataset's rows are stored.
        new_keys = per_dataset(load_one, datasets)
        append_by_day(reduce(DataFrame.unionByName, new_keys), key_index)

    return (
        capture_stream(spark, source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- hourly capture counts --------------------------------------------------------
LATENESS = "4 days"
_HOUR_MICROS = 3_600_000_000


def hour_end(ts) -> F.Column:
    """End of the UTC hour holding ``ts`` (epoch arithmetic, so the session
    time zone does not matter)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)) + F.lit(_HOUR_MICROS))


def capture_rate_stream(spark: SparkSession, sources: dict, target: str, checkpoint: str) -> StreamingQuery:
    """Captures and html characters per site and UTC hour of ``fetched_at``.

    The watermark is kept on each page's hour end with a delay of the 4-day
    allowance plus one hour: since an hour end is at most an hour after its
    captures, only a page whose hour ended more than 4 days before the latest
    capture seen earlier can fall behind it. Repeated deliveries are dropped
    by a dedup keyed on that hour end, whose state the watermark evicts, so
    all state is bounded by the allowance. Each batch's updated windows are
    written under its batch id; :func:`read_capture_rate` keeps each window's
    last version.
    """
    # Each site keeps its own watermark; the union's is the smaller of the two,
    # so one site running ahead never makes the other's captures late.
    streams = [
        capture_stream(spark, folder)
        .withColumn("site", F.lit(site))
        .withColumn("_hour_end", hour_end("fetched_at"))
        .withWatermark("_hour_end", f"{LATENESS} 1 hour")
        for site, folder in sources.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, streams)
        .dropDuplicates(["site", "page_id", "_hour_end"])
        .groupBy("site", "_hour_end")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.sum(F.coalesce(F.length("html"), F.lit(0))).alias("html_chars"),
        )
        .select(
            "site",
            F.timestamp_micros(F.unix_micros("_hour_end") - F.lit(_HOUR_MICROS)).alias("window_start"),
            "captures",
            "html_chars",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(target)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_capture_rate(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every window written by :func:`capture_rate_stream`."""
    versions = spark.read.parquet(target)
    latest = versions.groupBy("site", "window_start").agg(
        F.max_by(F.struct("captures", "html_chars"), "batch_id").alias("_v")
    )
    return latest.select(
        "site", "window_start", F.col("_v.captures").cast("bigint").alias("captures"),
        F.col("_v.html_chars").cast("bigint").alias("html_chars"),
    )


def drain(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
