"""Capture inventory and page-shape monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.discovery import discover
from pagetables.operators.extract import GRID, TABLE, Extract, Sel
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.session import scratch_folder
from pagetables.sources import captures as S


def capture_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both capture tables, each capture once, marked ok, missing or cut. Under
    ``out`` (a fresh folder under the checkpoint root unless given), ok pages go to
    ``pages`` for extraction and the others to ``quarantine``."""
    out = out or scratch_folder(spark, "capture_scan")
    captures = [tables.path(root, f"{site}_captures") for site in S.SITES]
    return S.capture_scan(spark, *captures, f"{out}/pages", f"{out}/quarantine")


def capture_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Captures whose html is byte-identical to an earlier capture of the same
    network, with the first such capture.

    Pages are grouped by a SHA-256 digest of their html, so the shuffle moves
    32-byte digests rather than pages.
    """
    out = []
    for site in S.SITES:
        pages = (
            tables.captures(spark, root, site)
            .filter(F.col("html").isNotNull())
            .select("page_id", "source_url", "fetched_at", F.sha2("html", 256).alias("digest"))
            .dropDuplicates(["page_id"])
        )
        first = pages.groupBy("source_url", "digest").agg(F.min(F.struct("fetched_at", "page_id")).alias("_f"))
        later = pages.join(first, ["source_url", "digest"]).filter(F.col("page_id") != F.col("_f.page_id"))
        out.append(
            later.select(F.lit(site).alias("site"), "page_id", "source_url", F.col("_f.page_id").alias("first_page_id"))
        )
    return out[0].unionByName(out[1])


def _rows_of(name: str, section: Sel, layout: str, row: Sel | None = None) -> Extract:
    return Extract(name=name, kind="count", section=section, layout=layout, row=row)


# Sections watched per site: (name, extract whose null means absent and whose 0
# means no rows). The footer has no rows and is never empty.
HEALTH_SECTIONS = {
    "registry": (
        ("list-exchanges", _rows_of("h_exchanges", Sel(tag="div", id="list-exchanges"), GRID, Sel(tag="div", cls="row item"))),
        ("list-facilities", _rows_of("h_facilities", Sel(tag="div", id="list-facilities"), GRID, Sel(tag="div", cls="row item"))),
        ("view_fields", _rows_of("h_view", Sel(tag="div", cls="view_fields"), GRID, Sel(tag="div", cls="row view_row"))),
    ),
    "routing": (
        ("prefixes", _rows_of("h_prefixes", Sel(tag="div", id="prefixes"), TABLE)),
        ("prefixes6", _rows_of("h_prefixes6", Sel(tag="div", id="prefixes6"), TABLE)),
        ("peers", _rows_of("h_peers", Sel(tag="div", id="peers"), TABLE)),
        ("peers6", _rows_of("h_peers6", Sel(tag="div", id="peers6"), TABLE)),
        ("ix", _rows_of("h_ix", Sel(tag="div", id="ix"), TABLE)),
        ("footer", Extract(name="h_footer", kind="has", section=Sel(tag="div", id="footer"))),
    ),
}


def extraction_health(spark: SparkSession, root: str) -> DataFrame:
    """Per site, day and section: captures, captures missing the section
    (null html included) and captures whose section has no rows."""
    out = []
    for site, sections in HEALTH_SECTIONS.items():
        spec = tuple(ex for _, ex in sections)
        parsed = D.parse_pages(tables.captures(spark, root, site), (), extra=spec)
        flags = []
        for name, ex in sections:
            value = F.col("parsed." + ex.name)
            if ex.kind == "has":
                present, empty = F.coalesce(value, F.lit(False)), F.lit(False)
            else:
                present, empty = value.isNotNull(), value.isNotNull() & (value == 0)
            flags.append(F.struct(F.lit(name).alias("section"), (~present).alias("missing"), empty.alias("empty")))
        per_page = parsed.select("Date", F.explode(F.array(*flags)).alias("f"))
        out.append(
            per_page.groupBy("Date", F.col("f.section").alias("section"))
            .agg(
                F.count(F.lit(1)).alias("pages"),
                F.count(F.when(F.col("f.missing"), F.lit(1))).alias("missing"),
                F.count(F.when(F.col("f.empty"), F.lit(1))).alias("empty"),
            )
            .select(F.lit(site).alias("site"), "Date", "section", "pages", "missing", "empty")
        )
    return out[0].unionByName(out[1])


# What capture_scan returns, as SQL over the capture tables.
CAPTURE_SCAN_SQL = """
WITH pages AS (
  SELECT DISTINCT 'registry' AS site, page_id, source_url, fetched_at, html FROM registry_captures
  UNION ALL
  SELECT DISTINCT 'routing' AS site, page_id, source_url, fetched_at, html FROM routing_captures
)
SELECT site, page_id, source_url, fetched_at,
       CASE WHEN html IS NULL OR regexp_full_match(html, '\\s*') THEN 'missing'
            WHEN strpos(lower(html), '</html>') = 0 THEN 'cut'
            ELSE 'ok' END AS status,
       CAST(length(html) AS BIGINT) AS n_chars
FROM pages
"""

# What capture_duplicates returns, as SQL over the capture tables.
CAPTURE_DUPLICATES_SQL = """
WITH pages AS (
  SELECT DISTINCT 'registry' AS site, page_id, source_url, fetched_at, html
  FROM registry_captures WHERE html IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'routing' AS site, page_id, source_url, fetched_at, html
  FROM routing_captures WHERE html IS NOT NULL
), ranked AS (
  SELECT site, page_id, source_url,
         first_value(page_id) OVER (
           PARTITION BY site, source_url, html ORDER BY fetched_at, page_id
         ) AS first_page_id
  FROM pages
)
SELECT site, page_id, source_url, first_page_id FROM ranked WHERE page_id <> first_page_id
"""


def record_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated record structure on the captured pages, on how many captures it
    stands, and how many of its records the datasets read. A structure that no dataset
    reads, or reads less of than before, points to a new page layout."""
    found = []
    for site, datasets in (("registry", D.REGISTRY_DATASETS), ("routing", D.ROUTING_DATASETS)):
        pages = tables.captures(spark, root, site)
        records = pages.select("page_id", discover("html", D.spec_for(datasets)).alias("records")).dropDuplicates(["page_id"])
        found.append(records.select(F.lit(site).alias("site"), F.explode("records").alias("r")).select("site", "r.*"))
    every = found[0].unionByName(found[1]).groupBy("site", "path")
    return every.agg(F.count("*").alias("pages"), F.sum("records").alias("records"), F.sum("read").alias("records_read"))
