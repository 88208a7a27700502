"""Render pages from generated rows, extract them, and get the rows back.

All names, addresses and hosts are generated for the test."""

import datetime as dt
import hashlib
import random
from html import escape

from pagetables.plans import datasets as D

NAMES = ["São IX", "A & B <Exchange>", 'The "Quoted" Hub', "東京 IX", "Port  Alder", "Ñandú, Sur", "x"]


def _padded(value):
    return "\n" + " " * 13 + value + " " * 8 + "\n"


def text(value):
    return "None" if value is None else value


def pad(value):
    """The padding a value keeps once its line feeds are deleted."""
    return " " * 13 + value + " " * 8


def render_registry(rows):
    items = []
    for r in rows:
        link = f'<a href="/ix/{r["ix"]}">{escape(r["name"])}</a>' if r["name"] is not None else "<span>no link</span>"
        v4 = f'<div data-edit-name="ipaddr4">{_padded(r["v4"])}</div>' if r["v4"] is not None else ""
        v6 = f'<div data-edit-name="ipaddr6">{_padded(r["v6"])}</div>' if r["v6"] is not None else ""
        items.append(
            f'<div class="row item"><div class="col-xs-4">{link}<div class="asn">64500</div></div>'
            f'<div class="col-xs-4">{v4}{v6}</div>'
            f'<div class="col-xs-4"><div class="speed">{_padded(r["speed"])}</div>'
            f'<div data-edit-type="bool">Yes</div></div></div>'
        )
    return (
        "<!DOCTYPE html><html><head><style>.a{}</style><script>var x='<div class=\"row item\">';</script></head>"
        '<body><nav><ul><li><a href="/s/1">S</a></li</ul></nav>'
        '<div id="list-exchanges" class="list"><div class="row item header"><div class="col-xs-4">Exchange</div></div>'
        + "".join(items)
        + "</div></body></html>"
    )


def test_registry_exchanges_round_trip(spark):
    rnd = random.Random(11)
    pages, expected = [], []
    base = dt.datetime(2024, 1, 1, 12)
    for page_id in range(1, 31):
        url = f"https://registry.example.net/net/{page_id % 7}"
        rows = []
        for _ in range(rnd.randint(0, 12)):
            rows.append(
                {
                    "name": rnd.choice(NAMES + [None]),
                    "ix": rnd.randint(1, 99),
                    "v4": rnd.choice([f"100.64.{rnd.randint(0, 255)}.{rnd.randint(0, 255)}", "", None]),
                    "v6": rnd.choice([f"2001:db8::{rnd.randint(1, 9999):x}", None]),
                    "speed": rnd.choice(["10G", "100G", "400G"]),
                }
            )
        fetched = base + dt.timedelta(hours=page_id * 7)
        pages.append((page_id, url, fetched, render_registry(rows)))
        day = fetched.date().isoformat()
        for pos, r in enumerate(rows):
            exchange = text(r["name"])
            v4 = "None" if r["v4"] is None else pad(r["v4"])
            v6 = "None" if r["v6"] is None else pad(r["v6"])
            link = None if r["name"] is None else f"https://registry.example.net/ix/{r['ix']}"
            key = hashlib.md5((day + exchange + v4 + v6).encode("utf-8")).hexdigest()
            expected.append((page_id, pos, day, exchange, v4, v6, pad(r["speed"]), text(link), key))
    df = spark.createDataFrame(pages, "page_id long, source_url string, fetched_at timestamp, html string")
    got = D.build_dataset(df, "registry_exchanges").select(
        "page_id", "row_pos", "Date", "Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url", "row_key"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
