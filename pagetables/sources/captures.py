"""Reading captured pages and the stored tables, always with explicit schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.columns import strip_text

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

EXCHANGE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("Date", "Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url", "row_key", "source_url")
    ]
)

LOADED_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

NETWORKS_SCHEMA = T.StructType(
    [
        T.StructField("net_id", T.LongType()),
        T.StructField("asn", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("aka", T.StringType()),
        T.StructField("info_type", T.StringType()),
        T.StructField("registry_url", T.StringType()),
        T.StructField("routing_url", T.StringType()),
        T.StructField("created", T.TimestampType()),
    ]
)

SITES = ("registry", "routing")


def scan_pages(spark: SparkSession, path: str, format: str = "parquet", fetched_at=None) -> DataFrame:
    """Captured pages ``(page_id, source_url, fetched_at, html)``.

    ``format='parquet'`` reads a page table; ``format='html'`` reads a folder of
    HTML files, one page per file (see :func:`scan_html_files`). ``fetched_at``
    fills the capture time of sources that lack one.
    """
    if format == "html":
        return scan_html_files(spark, path, fetched_at=fetched_at)
    pages = spark.read.schema(PAGES_SCHEMA).parquet(path)
    if fetched_at is not None:
        pages = pages.withColumn("fetched_at", F.coalesce("fetched_at", F.lit(fetched_at).cast("timestamp")))
    return pages


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """A capture table with its declared schema, no inference."""
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def read_exchange_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXCHANGE_HISTORY_SCHEMA).parquet(path)


def read_loaded_keys(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOADED_KEYS_SCHEMA).parquet(path)


def read_networks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NETWORKS_SCHEMA).parquet(path)


def scan_html_files(spark: SparkSession, folder: str, index: DataFrame | None = None, fetched_at=None) -> DataFrame:
    """Pages from a folder of ``<page_id>.html`` files, each read whole.

    ``index`` (``page_id, source_url, fetched_at``) supplies what the files do
    not hold; without it ``source_url`` is the file path. The file path is kept
    as lineage in ``file_path``.
    """
    files = (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True)
        .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("file_path"))
    )
    files = files.withColumn(
        "page_id", F.regexp_extract("file_path", r"([0-9]+)\.html\z", 1).try_cast("bigint")
    )
    if index is not None:
        files = files.join(index.select("page_id", "source_url", "fetched_at"), "page_id", "left")
    else:
        files = files.withColumn("source_url", F.col("file_path")).withColumn(
            "fetched_at", F.lit(fetched_at).cast("timestamp")
        )
    return files.select("page_id", "source_url", "fetched_at", "html", "file_path")


def capture_status(html) -> F.Column:
    """``missing`` for null or blank html, ``cut`` without a closing html tag,
    else ``ok``."""
    h = F.col(html) if isinstance(html, str) else html
    return (
        F.when(h.isNull() | (F.length(strip_text(h)) == 0), F.lit("missing"))
        .when(~F.lower(h).contains("</html>"), F.lit("cut"))
        .otherwise(F.lit("ok"))
    )


def scan_captures(captures: dict[str, DataFrame]) -> DataFrame:
    """Both capture tables as one with a ``site`` column, every delivery
    classified by :func:`capture_status`, with its html."""
    frames = [df.withColumn("site", F.lit(site)) for site, df in captures.items()]
    return (
        reduce(DataFrame.unionByName, frames)
        .withColumn("status", capture_status("html"))
        .withColumn("n_chars", F.length("html").cast("bigint"))
    )


def capture_scan(spark: SparkSession, registry_path: str, routing_path: str, pages_path: str, quarantine_path: str) -> DataFrame:
    """Capture inventory: one row per (site, page_id) with its status and size.

    Pages fit for extraction go to ``pages_path`` and the others to
    ``quarantine_path``, both with their html and each capture once. Repeated
    deliveries are identical, so any copy may stay.
    """
    scanned = scan_captures(
        {"registry": read_captures(spark, registry_path), "routing": read_captures(spark, routing_path)}
    )
    ok_pages(scanned).dropDuplicates(["site", "page_id"]).write.mode("errorifexists").partitionBy("site").parquet(pages_path)
    bad = scanned.filter(F.col("status") != "ok")
    bad.dropDuplicates(["site", "page_id"]).write.mode("errorifexists").partitionBy("site").parquet(quarantine_path)
    inventory = scanned.select("site", "page_id", "source_url", "fetched_at", "status", "n_chars")
    return inventory.dropDuplicates(["site", "page_id"])


def ok_pages(scanned: DataFrame) -> DataFrame:
    """Pages fit for extraction, with their html."""
    return scanned.filter(F.col("status") == "ok").select("site", *PAGES_SCHEMA.fieldNames())
