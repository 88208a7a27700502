"""Extraction queries over a warehouse folder: the nine datasets and the
generic extractors applied to the sites' real sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.operators import extract as X
from pagetables.operators.extract import TABLE, Extract, Field, Sel
from pagetables.plans import datasets as D
from pagetables.plans import tables


def dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    ds = D.ALL_DATASETS[name]
    return D.build_dataset(tables.captures(spark, root, ds.site), name, shared=False)


def registry_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """Exchange ports per registry page row, padding kept, with the row key."""
    return dataset(spark, root, "registry_exchanges")


def registry_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Private peering facilities per registry page row, uncleaned, with key."""
    return dataset(spark, root, "registry_facilities")


def registry_prefix_count(spark: SparkSession, root: str) -> DataFrame:
    """Prefix counts and last update day from each registry page's fields."""
    return dataset(spark, root, "registry_prefix_count")


def routing_prefixes_v4(spark: SparkSession, root: str) -> DataFrame:
    """Originated IPv4 prefixes per routing report table row."""
    return dataset(spark, root, "routing_prefixes_v4")


def routing_prefixes_v6(spark: SparkSession, root: str) -> DataFrame:
    """Originated IPv6 prefixes per routing report table row."""
    return dataset(spark, root, "routing_prefixes_v6")


def routing_peers_v4(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 peers per routing report table row."""
    return dataset(spark, root, "routing_peers_v4")


def routing_peers_v6(spark: SparkSession, root: str) -> DataFrame:
    """IPv6 peers per routing report table row."""
    return dataset(spark, root, "routing_peers_v6")


def routing_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """Exchange presences with comma-joined address lists per table row."""
    return dataset(spark, root, "routing_exchanges")


def routing_prefix_count(spark: SparkSession, root: str) -> DataFrame:
    """Prefix counts from visible text and the footer's update day, per page."""
    return dataset(spark, root, "routing_prefix_count")


# -- generic extractors on the sites' sections -----------------------------------
IX_TABLE = Extract(name="ix", kind="records", section=Sel(tag="div", id="ix"), layout=TABLE)
PEERS_TABLE = Extract(name="peers", kind="records", section=Sel(tag="div", id="peers"), layout=TABLE)


def find_section(spark: SparkSession, root: str) -> DataFrame:
    """The exchange list of registry pages and the exchange table of routing
    pages: found flag, text and markup per page."""
    found = []
    for site, sel in (("registry", Sel(tag="div", id="list-exchanges")), ("routing", Sel(tag="div", id="ix"))):
        pages = tables.captures(spark, root, site)
        found.append(X.extract_section(pages, sel).select(F.lit(site).alias("site"), "*"))
    return found[0].unionByName(found[1])


def grid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Facility list records of registry pages with their cells' texts."""
    return X.extract_grid_rows(
        tables.registry_captures(spark, root),
        Sel(tag="div", id="list-facilities"),
        Sel(tag="div", cls="row item"),
        Sel(tag="div", cls_contains="col"),
    )


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of the IPv6 peer table of routing pages, cells unstripped."""
    return X.extract_table_rows(tables.routing_captures(spark, root), Sel(tag="div", id="peers6"))


def cell_field(spark: SparkSession, root: str) -> DataFrame:
    """The IPv6 address element of each exchange record, untouched."""
    return X.extract_field(
        tables.registry_captures(spark, root),
        D.EXCHANGES_GRID,
        Field(1, "find", Sel(attr=("data-edit-name", "ipaddr6"))),
    )


def cell_link(spark: SparkSession, root: str) -> DataFrame:
    """Peer link text and target in cell 3 of each IPv4 peer row."""
    return X.extract_link(tables.routing_captures(spark, root), PEERS_TABLE, 3)


LABELED_FIELDS = (
    ("IPv4 Prefixes", Sel(attr=("data-edit-name", "info_prefixes4"))),
    ("IPv6 Prefixes", Sel(attr=("data-edit-name", "info_prefixes6"))),
    ("Last Updated", Sel(attr=("data-edit-name", "updated"))),
    ("ASN", Sel(attr=("data-edit-name", "asn"))),
)


def labeled_fields(spark: SparkSession, root: str) -> DataFrame:
    """Label-to-value record of each registry page's field list."""
    return X.extract_labeled_fields(
        tables.registry_captures(spark, root),
        Sel(tag="div", cls="view_fields"),
        Sel(tag="div", cls="row view_row"),
        LABELED_FIELDS,
    )


def cell_lines(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 address cells of routing exchange rows, lines joined by commas."""
    return X.extract_cell_lines(tables.routing_captures(spark, root), IX_TABLE, 3, ",")


def visible_text(spark: SparkSession, root: str) -> DataFrame:
    """Reader-visible text of each routing page."""
    return X.extract_visible_text(tables.routing_captures(spark, root))


def pages_with_section(spark: SparkSession, root: str) -> DataFrame:
    """Routing pages that hold an IPv6 prefix section."""
    return X.filter_has_section(tables.routing_captures(spark, root), Sel(tag="div", id="prefixes6"))


def row_keys(spark: SparkSession, root: str, sep: str = "|") -> DataFrame:
    """Registry prefix-count keys without and with a separator."""
    counts = registry_prefix_count(spark, root)
    key_cols = D.REGISTRY_PREFIX_COUNT.key
    return counts.select(
        "page_id",
        C.row_key(*key_cols).alias("key_plain"),
        C.row_key(*key_cols, sep=sep).alias("key_sep"),
    )


def footer_dates(spark: SparkSession, root: str) -> DataFrame:
    """Footer text and its parsed update day per routing page."""
    pages = tables.routing_captures(spark, root).filter(F.col("html").isNotNull())
    footer = X.extract_section(pages, Sel(tag="div", id="footer"))
    return footer.select("page_id", F.col("text").alias("footer"), C.footer_date("text").alias("updated"))


def labeled_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Originated prefix counts read off the visible text of routing pages."""
    pages = tables.routing_captures(spark, root).filter(F.col("html").isNotNull())
    text = X.extract_visible_text(pages)
    return text.select(
        "page_id",
        C.labeled_number("text", "Prefixes Originated (v4)").alias("v4"),
        C.labeled_number("text", "Prefixes Originated (v6)").alias("v6"),
    )


def cell_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning steps on the city cell of routing exchange rows."""
    raw = X.extract_field(tables.routing_captures(spark, root), IX_TABLE, Field(2, "text"), name="raw")
    no_lf = C.remove_newlines("raw")
    return raw.select(
        "page_id",
        "row_pos",
        "raw",
        no_lf.alias("no_lf"),
        C.strip_text(no_lf).alias("stripped"),
        C.stringify(C.strip_text(no_lf)).alias("text"),
    )
