"""Router filter lists: the shortest list of prefixes that holds exactly what a network
announces."""

from __future__ import annotations

import re
from ipaddress import IPv4Address, ip_address

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pagetables.operators.extract import page_by_page, register_by_value
from pagetables.plans import datasets as D
from pagetables.plans import tables
from pagetables.plans.daily import latest_pages, section_present

PREFIX = re.compile(r"([0-9A-Fa-f:.]+)/(0|[1-9][0-9]{0,2})")
ZEROS = re.compile(r"(?:^|:)0(?::0)+(?=:|$)")


def read_range(text: str | None, bits: int) -> tuple[int, int] | None:
    """(lowest address, length) of a prefix with addresses of ``bits`` bits; None if it is
    malformed."""
    match = PREFIX.fullmatch((text or "").strip())
    if match is None or int(match[2]) > bits:
        return None
    try:
        address = ip_address(match[1])
    except ValueError:
        return None
    if address.max_prefixlen != bits:
        return None
    free = bits - int(match[2])
    return int(address) >> free << free, int(match[2])


def write_range(start: int, length: int, bits: int) -> str:
    if bits == 32:
        return f"{IPv4Address(start)}/{length}"
    groups = ":".join(f"{start >> shift & 0xFFFF:x}" for shift in range(112, -1, -16))
    longest = max(ZEROS.finditer(groups), key=lambda m: m[0].count("0"), default=None)  # the first of several
    if longest is not None:
        groups = f"{groups[: longest.start()]}::{groups[longest.end() :].removeprefix(':')}"
    return f"{groups}/{length}"


def shortest_list(prefixes: list, bits: int) -> list[str]:
    """The fewest prefixes that together hold the same addresses as the valid ones of
    ``prefixes``: ranges inside others go, and neighbours that make up a wider range
    merge until none do."""
    kept: list[tuple[int, int]] = []
    for start, length in sorted({r for r in (read_range(p, bits) for p in prefixes) if r is not None}):
        if kept and start < kept[-1][0] + (1 << bits - kept[-1][1]):
            continue
        kept.append((start, length))
        while len(kept) > 1 and kept[-1][1] == kept[-2][1] and kept[-1][0] ^ kept[-2][0] == 1 << bits - kept[-1][1]:
            kept.pop()
            kept[-1] = kept[-1][0], kept[-1][1] - 1
    return [write_range(start, length, bits) for start, length in kept]


def shortest(prefixes: Column, bits: int) -> Column:
    """``shortest_list`` of an array column."""

    def lists(batch):
        import pyarrow as pa

        return page_by_page(lambda row: shortest_list(row or [], bits), batch, pa.list_(pa.string()))

    register_by_value()
    return F.arrow_udf(lists, ArrayType(StringType()))(prefixes)


def router_filter_lists(spark: SparkSession, root: str) -> DataFrame:
    """``(source_url, Date, family, prefix)``: each network's shortest prefix list per
    day and address family, from the day's latest capture with that family's section.

    A list comes from one page, so it is reduced where the page lies; the page's rows do
    not travel."""
    families = (("v4", 32, D.ROUTING_PREFIXES_V4), ("v6", 128, D.ROUTING_PREFIXES_V6))
    parsed = D.parse_pages(tables.routing_captures(spark, root), [ds for *_, ds in families])
    found = []
    for family, bits, ds in families:
        latest = latest_pages(parsed, section_present(ds)).select("page_id")
        listed = F.transform(f"parsed.{ds.records}", lambda record: F.get(record, 0))
        pages = parsed.join(latest, "page_id", "left_semi").select("source_url", "Date", listed.alias("listed"))
        found.append(pages.select("source_url", "Date", F.lit(family).alias("family"), F.explode(shortest(F.col("listed"), bits)).alias("prefix")))
    return found[0].unionByName(found[1])
