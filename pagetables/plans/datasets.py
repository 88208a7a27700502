"""The nine datasets extracted from captured pages, each described as data.

A :class:`Dataset` names the page extracts it needs, how raw values become its
columns, its column orders and its key columns. All nine run through the same
path: one parse per page for every dataset of a site (:func:`parse_pages`), then a narrow projection per dataset
(:func:`dataset_rows`). The ``page_id`` de-duplication is the only shuffle,
and it moves parse results, not html.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.operators.shape import shape_columns, stamp_date
from pagetables.session import checkpoint_root
from pagetables.operators.extract import GRID, TABLE, Extract, Field, Sel, with_parse

LINEAGE = ("page_id", "source_url", "fetched_at", "row_pos")


@dataclass(frozen=True)
class Dataset:
    name: str
    site: str
    extracts: tuple  # Extract objects the dataset reads
    records: str | None  # name of the records extract exploded into rows, if any
    raw: tuple  # names given to the record fields, by position
    columns: tuple  # data columns after Date, in table order
    csv_columns: tuple  # CSV order, Date included
    key: tuple  # key columns, in hashing order
    values: Callable  # (DataFrame of raw columns) -> dict of column -> Column
    page_filter: Callable | None = None  # per-page rows: which parsed pages give a row


def _sel_attr(value: str) -> Sel:
    return Sel(attr=("data-edit-name", value))


_GRID_CELL = Sel(tag="div", cls_contains="col")
_GRID_ROW = Sel(tag="div", cls="row item")

EXCHANGES_GRID = Extract(
    name="registry_exchanges",
    kind="records",
    section=Sel(tag="div", id="list-exchanges"),
    layout=GRID,
    row=_GRID_ROW,
    cell=_GRID_CELL,
    fields=(
        Field(0, "link_text"),
        Field(0, "link_href"),
        Field(1, "find", _sel_attr("ipaddr4")),
        Field(1, "find", _sel_attr("ipaddr6")),
        Field(2, "find", Sel(tag="div", cls="speed")),
    ),
)

FACILITIES_GRID = Extract(
    name="registry_facilities",
    kind="records",
    section=Sel(tag="div", id="list-facilities"),
    layout=GRID,
    row=_GRID_ROW,
    cell=_GRID_CELL,
    fields=(
        Field(0, "link_text"),
        Field(0, "link_href"),
        Field(1, "find", Sel(tag="div", cls="country")),
        Field(1, "find", Sel(tag="div", cls="city")),
    ),
)

REGISTRY_LABELS = Extract(
    name="registry_labels",
    kind="labels",
    section=Sel(tag="div", cls="view_fields"),
    row=Sel(tag="div", cls="row view_row"),
    labels=(
        ("IPv4 Prefixes", _sel_attr("info_prefixes4")),
        ("IPv6 Prefixes", _sel_attr("info_prefixes6")),
        ("Last Updated", _sel_attr("updated")),
    ),
)


def _table(name: str, section_id: str, fields: tuple) -> Extract:
    return Extract(name=name, kind="records", section=Sel(tag="div", id=section_id), layout=TABLE, fields=fields)


PREFIX_FIELDS = (Field(0, "link_text"), Field(1, "text"))
PEER_FIELDS = (Field(1, "text"), Field(2, "text"), Field(3, "link_text"))
IX_FIELDS = (
    Field(0, "link_text"),
    Field(1, "text"),
    Field(2, "text"),
    Field(3, "lines", sep=","),
    Field(4, "lines", sep=","),
)

VISIBLE_TEXT = Extract(name="visible_text", kind="visible")
FOOTER = Extract(name="footer", kind="section", section=Sel(tag="div", id="footer"))


# -- value rules ---------------------------------------------------------------
def _registry_exchange_values(df: DataFrame) -> dict:
    url = C.prefix_url("href", C.site_origin("source_url"))
    raw = {
        "Exchange": F.col("Exchange"),
        "Ipaddr4": F.col("Ipaddr4"),
        "Ipaddr6": F.col("Ipaddr6"),
        "Speed": F.col("Speed"),
        "Url": url,
    }
    # Line feeds deleted, padding kept, missing written None.
    return {k: C.stringify(C.remove_newlines(v)) for k, v in raw.items()}


def _registry_facility_values(df: DataFrame) -> dict:
    # Kept exactly as extracted; missing values stay null.
    return {
        "Facility": F.col("Facility"),
        "Country": F.col("Country"),
        "City": F.col("City"),
        "Url": C.prefix_url("href", C.site_origin("source_url")),
    }


def _registry_count_values(df: DataFrame) -> dict:
    labels = F.col("parsed.registry_labels")
    return {
        "IPv4_Prefixes": C.stringify(F.get(labels, 0)),
        "IPv6_Prefixes": C.stringify(F.get(labels, 1)),
        "Last_Updated": C.stringify(C.iso_date_part(F.get(labels, 2))),
    }


def _stripped(*names: str) -> Callable:
    def values(df: DataFrame) -> dict:
        return {n: C.strip_text(n) for n in names}

    return values


def _prefix_values(df: DataFrame) -> dict:
    return {"Prefix": F.col("Prefix"), "Description": C.strip_text("Description")}


def _routing_exchange_values(df: DataFrame) -> dict:
    names = ("Exchange", "Country_Code", "City", "IPV4", "IPV6")
    return {n: C.stringify(C.strip_text(C.remove_newlines(n))) for n in names}


def _routing_count_values(df: DataFrame) -> dict:
    text = F.col("parsed.visible_text")
    return {
        "IPv4_Prefixes": C.stringify(C.labeled_number(text, "Prefixes Originated (v4)")),
        "IPv6_Prefixes": C.stringify(C.labeled_number(text, "Prefixes Originated (v6)")),
        "Last_Updated": C.stringify(C.footer_date(F.col("parsed.footer.text")).cast("string")),
    }


REGISTRY_PREFIX_COUNT = Dataset(
    name="registry_prefix_count",
    site="registry",
    extracts=(REGISTRY_LABELS,),
    records=None,
    raw=(),
    columns=("IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    csv_columns=("Date", "IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    key=("Date", "IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    values=_registry_count_values,
    page_filter=lambda: F.col("parsed.registry_labels").isNotNull(),
)

REGISTRY_EXCHANGES = Dataset(
    name="registry_exchanges",
    site="registry",
    extracts=(EXCHANGES_GRID,),
    records="registry_exchanges",
    raw=("Exchange", "href", "Ipaddr4", "Ipaddr6", "Speed"),
    columns=("Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url"),
    csv_columns=("Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url", "Date"),
    key=("Date", "Exchange", "Ipaddr4", "Ipaddr6"),
    values=_registry_exchange_values,
)

REGISTRY_FACILITIES = Dataset(
    name="registry_facilities",
    site="registry",
    extracts=(FACILITIES_GRID,),
    records="registry_facilities",
    raw=("Facility", "href", "Country", "City"),
    columns=("Facility", "Country", "City", "Url"),
    csv_columns=("Facility", "Country", "City", "Url", "Date"),
    key=("Date", "Facility", "Country", "City"),
    values=_registry_facility_values,
)


def _prefix_dataset(name: str, section_id: str) -> Dataset:
    return Dataset(
        name=name,
        site="routing",
        extracts=(_table(name, section_id, PREFIX_FIELDS),),
        records=name,
        raw=("Prefix", "Description"),
        columns=("Prefix", "Description"),
        csv_columns=("Date", "Prefix", "Description"),
        key=("Date", "Prefix", "Description"),
        values=_prefix_values,
    )


def _peer_dataset(name: str, section_id: str, other_family: str) -> Dataset:
    cols = ("Description", other_family, "Peer")
    return Dataset(
        name=name,
        site="routing",
        extracts=(_table(name, section_id, PEER_FIELDS),),
        records=name,
        raw=cols,
        columns=cols,
        csv_columns=("Date",) + cols,
        key=("Date",) + cols,
        values=_stripped(*cols),
    )


ROUTING_PREFIXES_V4 = _prefix_dataset("routing_prefixes_v4", "prefixes")
ROUTING_PREFIXES_V6 = _prefix_dataset("routing_prefixes_v6", "prefixes6")
ROUTING_PEERS_V4 = _peer_dataset("routing_peers_v4", "peers", "IPV6")
ROUTING_PEERS_V6 = _peer_dataset("routing_peers_v6", "peers6", "IPV4")

_IX_COLS = ("Exchange", "Country_Code", "City", "IPV4", "IPV6")
ROUTING_EXCHANGES = Dataset(
    name="routing_exchanges",
    site="routing",
    extracts=(_table("routing_exchanges", "ix", IX_FIELDS),),
    records="routing_exchanges",
    raw=_IX_COLS,
    columns=_IX_COLS,
    csv_columns=("Date",) + _IX_COLS,
    key=("Date",) + _IX_COLS,
    values=_routing_exchange_values,
)

ROUTING_PREFIX_COUNT = Dataset(
    name="routing_prefix_count",
    site="routing",
    extracts=(VISIBLE_TEXT, FOOTER),
    records=None,
    raw=(),
    columns=("IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    csv_columns=("Date", "IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    key=("Date", "IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    values=_routing_count_values,
    page_filter=lambda: F.col("parsed.visible_text").isNotNull(),
)

REGISTRY_DATASETS = (REGISTRY_PREFIX_COUNT, REGISTRY_EXCHANGES, REGISTRY_FACILITIES)
ROUTING_DATASETS = (
    ROUTING_PREFIXES_V4,
    ROUTING_PREFIXES_V6,
    ROUTING_PEERS_V4,
    ROUTING_PEERS_V6,
    ROUTING_EXCHANGES,
    ROUTING_PREFIX_COUNT,
)
ALL_DATASETS = {d.name: d for d in REGISTRY_DATASETS + ROUTING_DATASETS}


# -- building ------------------------------------------------------------------
def spec_for(datasets, extra: tuple = ()) -> tuple:
    """The parse spec covering ``datasets`` plus ``extra`` extracts, each once."""
    spec = []
    for ds in datasets:
        spec.extend(ds.extracts)
    spec.extend(extra)
    spec = tuple(dict.fromkeys(spec))
    names = [e.name for e in spec]
    if len(names) != len(set(names)):
        raise ValueError(f"conflicting extracts in spec: {names}")
    return spec


def parse_pages(pages: DataFrame, datasets, extra: tuple = (), dedupe: bool = True, shared: bool = True) -> DataFrame:
    """``(page_id, source_url, fetched_at, has_html, parsed, Date)``: one parse
    per page for every extract the datasets need.

    Repeated deliveries of a page are dropped after the parse, so the shuffle
    carries parse results rather than html. A ``shared`` result is checkpointed to
    the session's checkpoint folder: where several branches read it (a day's winning
    capture and its rows, an audit and its append), the Python parse must run once,
    not once per branch. A single reader needs no copy.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", "source_url", "fetched_at", "html").withColumn(
        "has_html", F.col("html").isNotNull()
    )
    parsed = with_parse(pages, spec_for(datasets, extra))
    if dedupe:
        parsed = parsed.dropDuplicates(["page_id"])
    stamped = stamp_date(parsed)
    return stamped.checkpoint(eager=True) if shared else stamped


def dataset_rows(parsed: DataFrame, ds: Dataset) -> DataFrame:
    """Rows of one dataset from :func:`parse_pages` output: lineage, ``Date``,
    the data columns, then ``row_key``."""
    base = parsed.select("page_id", "source_url", "fetched_at", "Date", "parsed")
    if ds.records is not None:
        exploded = base.select(
            "page_id",
            "source_url",
            "fetched_at",
            "Date",
            F.posexplode(F.col("parsed." + ds.records)).alias("row_pos", "_rec"),
        )
        rows = exploded.select(
            "page_id",
            "source_url",
            "fetched_at",
            F.col("row_pos").cast("int").alias("row_pos"),
            "Date",
            *[F.get(F.col("_rec"), i).alias(n) for i, n in enumerate(ds.raw)],
        )
    else:
        rows = base.filter(ds.page_filter()).withColumn("row_pos", F.lit(0))
    shaped = shape_columns(rows.withColumns(ds.values(rows)), order=(*LINEAGE, "Date", *ds.columns))
    return shaped.withColumn("row_key", C.row_key(*ds.key))


def build_dataset(pages: DataFrame, name: str, shared: bool = True) -> DataFrame:
    """Rows of the named dataset over all ``pages`` (each page_id once); ``shared``
    if the caller reads them more than once."""
    ds = ALL_DATASETS[name]
    return dataset_rows(parse_pages(pages, (ds,), shared=shared), ds)


def output_columns(ds: Dataset) -> list[str]:
    return [*LINEAGE, "Date", *ds.columns, "row_key"]
