"""Day-over-day changes of what each network lists, and validity spans.

A network's captured days are the dates of its day captures (see
:mod:`pagetables.plans.daily`). Each captured day after the first is compared
with the previous captured day: ``lag`` over the network's own day list (one
row per day, so the window stays small even for the most captured network),
then two anti-joins of the day's item set against the previous day's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import day_capture_rows, latest_pages
from pagetables.session import scratch_folder
from pagetables.sinks.history import latest_version


def day_pairs(days: DataFrame, by=("source_url",)) -> DataFrame:
    """``(*by, Date, prev_date)`` for each captured day after a group's first."""
    w = Window.partitionBy(*by).orderBy("Date")
    return (
        days.select(*by, "Date")
        .distinct()
        .withColumn("prev_date", F.lag("Date").over(w))
        .filter(F.col("prev_date").isNotNull())
    )


def _null_safe(left: DataFrame, right: DataFrame, cols) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def set_changes(items: DataFrame, pairs: DataFrame, item_cols, added: str, removed: str, by=("source_url",)) -> DataFrame:
    """Items in one of two consecutive days' sets only, with ``change`` set to
    ``added`` (new on Date) or ``removed`` (gone since prev_date)."""
    items = items.select(*by, "Date", *item_cols).distinct()
    cur = items.join(pairs, [*by, "Date"])
    prev = items.withColumnRenamed("Date", "prev_date").join(pairs, [*by, "prev_date"])
    keys = [*by, "Date", "prev_date", *item_cols]
    new = cur.alias("c").join(prev.alias("p"), _null_safe(cur, prev, keys), "left_anti")
    gone = prev.alias("p").join(cur.alias("c"), _null_safe(prev, cur, keys), "left_anti")
    out_cols = [*by, "Date", "prev_date"]
    return new.select(*out_cols, F.lit(added).alias("change"), *item_cols).unionByName(
        gone.select(*out_cols, F.lit(removed).alias("change"), *item_cols)
    )


def _ports(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_url",
        "Date",
        "row_pos",
        "Url",
        C.strip_text("Ipaddr4").alias("ipaddr4"),
        C.strip_text("Ipaddr6").alias("ipaddr6"),
        C.strip_text("Speed").alias("speed"),
        "row_key",
    )


PORT = ("Url", "ipaddr4", "ipaddr6")


def port_changes(spark: SparkSession, root: str) -> DataFrame:
    """Exchange ports each network added or removed since its previous
    captured day."""
    rows, days = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    return set_changes(_ports(rows), day_pairs(days), PORT, "added", "removed")


def facility_changes(spark: SparkSession, root: str) -> DataFrame:
    """Facilities each network added or dropped since its previous captured
    day; a facility is its Url, or its name when it has no link."""
    rows, days = day_capture_rows(spark, root, D.REGISTRY_FACILITIES)
    items = rows.select("source_url", "Date", F.coalesce("Url", "Facility").alias("facility"))
    return set_changes(items, day_pairs(days), ("facility",), "added", "removed")


def prefix_changes(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes each network announced or withdrew, per address family, since
    its previous captured day on which that family's section was present."""
    v4, v6 = D.ROUTING_PREFIXES_V4, D.ROUTING_PREFIXES_V6
    parsed = D.parse_pages(tables.routing_captures(spark, root), (v4, v6))
    days = latest_pages(parsed, F.col("has_html"))
    chosen = parsed.join(days.select("page_id"), "page_id", "left_semi")
    out = []
    for family, ds in (("v4", v4), ("v6", v6)):
        fam_days = chosen.filter(F.col("parsed." + ds.records).isNotNull()).select("source_url", "Date")
        rows = D.dataset_rows(chosen, ds).select("source_url", "Date", F.col("Prefix").alias("prefix"))
        changes = set_changes(rows, day_pairs(fam_days), ("prefix",), "announced", "withdrawn")
        out.append(changes.withColumn("family", F.lit(family)))
    return reduce(DataFrame.unionByName, out).select(
        "source_url", "family", "Date", "prev_date", "change", "prefix"
    )


def _port_speeds(rows: DataFrame) -> DataFrame:
    """Speed of each port per network-day: the listing with the smallest
    row_pos wins when a port is listed twice."""
    return (
        _ports(rows)
        .groupBy("source_url", "Date", *PORT)
        .agg(F.min_by("speed", "row_pos").alias("speed"))
    )


def speed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ports listed on two consecutive captured days with different speeds."""
    rows, days = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    speeds = _port_speeds(rows)
    pairs = day_pairs(days)
    cur = speeds.join(pairs, ["source_url", "Date"])
    prev = speeds.withColumnRenamed("Date", "prev_date").withColumnRenamed("speed", "old_speed")
    both = cur.join(prev, ["source_url", "prev_date", *PORT])
    return both.filter(F.col("speed") != F.col("old_speed")).select(
        "source_url",
        "Date",
        "prev_date",
        "Url",
        "ipaddr4",
        "ipaddr6",
        "old_speed",
        F.col("speed").alias("new_speed"),
    )


def validity_spans(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive captured days on which a network listed a
    port (gaps-and-islands over the network's day index)."""
    idx = days.select("source_url", "Date").distinct().withColumn(
        "day_idx", F.row_number().over(Window.partitionBy("source_url").orderBy("Date"))
    )
    last = idx.groupBy("source_url").agg(F.max("Date").alias("last_day"))
    speeds = _port_speeds(rows).join(idx, ["source_url", "Date"])
    port_key = ["source_url", *PORT]
    run = speeds.withColumn(
        "_run", F.col("day_idx") - F.row_number().over(Window.partitionBy(*port_key).orderBy("day_idx"))
    )
    spans = run.groupBy(*port_key, "_run").agg(
        F.min("Date").alias("valid_from"),
        F.max("Date").alias("valid_to"),
        F.max_by("speed", "Date").alias("speed"),
    )
    return (
        spans.join(last, "source_url")
        .withColumn("current", F.col("valid_to") == F.col("last_day"))
        .select("source_url", "Url", "ipaddr4", "ipaddr6", "valid_from", "valid_to", "current", "speed")
    )


PORT_KEY = ("source_url", "Url", "ipaddr4", "ipaddr6")
SPAN_COLUMNS = (*PORT_KEY, "valid_from", "valid_to", "current", "speed")


def merge_validity(state: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge freshly computed spans into a stored state table.

    ``spans`` must be computed from captures that include the state's last
    captured day of each network, so a span still open in the state overlaps
    its continuation. Overlapping spans of a port coalesce (an open span is
    extended), a span the new computation ends is closed by its ``current``
    flag, and new spans are inserted. The newer computation wins ties, and
    merging the same spans again changes nothing.
    """
    tagged = state.select(*SPAN_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        spans.select(*SPAN_COLUMNS).withColumn("_new", F.lit(1))
    )
    order = Window.partitionBy(*PORT_KEY).orderBy("valid_from", "valid_to")
    reach = F.max("valid_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    grouped = tagged.withColumn("_starts", F.when(reach.isNull() | (F.col("valid_from") > reach), 1).otherwise(0))
    grouped = grouped.withColumn("_island", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.struct("valid_to", "_new")
    merged = grouped.groupBy(*PORT_KEY, "_island").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.max_by("current", last).alias("current"),
        F.max_by("speed", last).alias("speed"),
    )
    return merged.select(*SPAN_COLUMNS)


def port_validity(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Validity spans of every exchange port over the captured days, merged into a
    state table and read back from it.

    Every run writes the merged state as a new version under ``state_root`` (a fresh
    folder under the checkpoint root unless given) and starts from the latest
    complete one, so a stopped run leaves the state as it was, and a run over the
    same captures stores the same rows again."""
    rows, days = day_capture_rows(spark, root, D.REGISTRY_EXCHANGES)
    spans = validity_spans(rows, days)
    state_root = state_root or scratch_folder(spark, "port_validity_state")
    version = latest_version(spark, state_root)
    state = spark.createDataFrame([], spans.schema)
    if version is not None:
        state = spark.read.schema(spans.schema).parquet(f"{state_root}/version={version}")
    written = f"{state_root}/version={0 if version is None else version + 1}"
    merge_validity(state, spans).write.mode("overwrite").parquet(written)
    return spark.read.schema(spans.schema).parquet(written).select(*SPAN_COLUMNS)
