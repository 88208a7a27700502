"""Routing report pages rendered from generated rows and extracted back.

All names, prefixes, numbers and hosts are generated for the test."""

import datetime as dt
import hashlib
import random
from html import escape

from pagetables.plans import datasets as D

WS = "  　"
DESCRIPTIONS = ["Example Net", "A & B <Transit>", "Kraków Fiber", "東京 Backbone", "x  y"]


def key(*values):
    return hashlib.md5("".join("None" if v is None else v for v in values).encode("utf-8")).hexdigest()


def table(rows):
    return "<table><thead><tr><th>h</th></tr></thead><tbody>" + "".join(rows) + "</tbody></table>"


def make_page(rnd):
    page, expect = [], {name: [] for name in D.ALL_DATASETS}
    v4 = rnd.randint(0, 2500)
    v6_label = rnd.random() < 0.8
    counts = f"Prefixes Originated (v4): {v4:,}" + (f"<br>Prefixes Originated (v6): {rnd.randint(0, 9)}" if v6_label else "")
    page.append(f'<div class="info">{counts}</div>')
    v4_text = f"{v4:,}".split(",")[0]
    for sec, name, make in (("prefixes", "routing_prefixes_v4", "v4"), ("prefixes6", "routing_prefixes_v6", "v6")):
        if rnd.random() < 0.25:
            continue
        rows = []
        for _ in range(rnd.randint(0, 6)):
            prefix = f"10.{rnd.randint(0, 255)}.0.0/16" if make == "v4" else f"2001:db8:{rnd.randint(1, 999):x}::/48"
            linked = rnd.random() < 0.9
            desc = rnd.choice(DESCRIPTIONS)
            cell = f'<a href="/net/{prefix}">{prefix}</a>' if linked else prefix
            rows.append(f"<tr><td>{cell}</td><td>{rnd.choice(WS)}{escape(desc)} </td></tr>")
            expect[name].append((prefix if linked else None, desc))
        page.append(f'<div id="{sec}">' + table(rows) + "</div>")
    for sec, name in (("peers", "routing_peers_v4"), ("peers6", "routing_peers_v6")):
        if rnd.random() < 0.15:
            continue
        rows = []
        for rank in range(rnd.randint(0, 5)):
            peer = f"AS{4200000000 + rnd.randint(0, 50)}"
            flag = rnd.choice(["X", ""])
            desc = rnd.choice(DESCRIPTIONS)
            rows.append(f'<tr><td>{rank}</td><td> {escape(desc)} </td><td>{flag}</td><td><a href="/{peer}">{peer}</a></td></tr>')
            expect[name].append((desc, flag, peer))
        page.append(f'<div id="{sec}">' + table(rows) + "</div>")
    rows = []
    for _ in range(rnd.randint(0, 4)):
        ix = rnd.choice(DESCRIPTIONS)
        v4s = [f"100.64.{rnd.randint(0, 9)}.{i}" for i in range(rnd.randint(1, 3))]
        v6s = [f"2001:db8::{i}" for i in range(rnd.randint(0, 2))]
        rows.append(
            f'<tr><td><a href="/exchange/{rnd.randint(1, 9)}">{escape(ix)}</a></td><td>FD</td><td> Port\n Alder </td>'
            f'<td class="font-small">{"<br/>".join(v4s)}</td><td class="font-small">{"<br/>".join(v6s)}</td></tr>'
        )
        expect["routing_exchanges"].append((ix, "FD", "Port Alder", ",".join(v4s), ",".join(v6s)))
    page.append('<div id="ix">' + table(rows) + "</div>")
    footer = rnd.choice(["6 Jan 2024", "31 Feb 2024", None])
    if footer is not None:
        page.append(f'<div id="footer"> Updated {footer} 10:00 UTC</div>')
    updated = "2024-01-06" if footer == "6 Jan 2024" else "None"
    v6_text = page[0].split("(v6): ")[1].split("<")[0] if v6_label else "None"
    expect["routing_prefix_count"].append((v4_text, v6_text, updated))
    html = (
        f'<html><head><script>var s="Prefixes Originated (v4): 99999";</script></head><body>'
        + "".join(page)
        + "</body></html>"
    )
    return html, expect


def test_routing_round_trip(spark):
    rnd = random.Random(5)
    pages, expected = [], {name: [] for name in D.ALL_DATASETS}
    for page_id in range(1, 41):
        url = f"https://routes.example.net/AS{4200000000 + page_id % 9}"
        fetched = dt.datetime(2024, 1, 1, 6) + dt.timedelta(hours=5 * page_id)
        html, expect = make_page(rnd)
        pages.append((page_id, url, fetched, html))
        day = fetched.date().isoformat()
        for name, rows in expect.items():
            for pos, values in enumerate(rows):
                expected[name].append((page_id, pos, day, *values, key(day, *values)))
    df = spark.createDataFrame(pages, "page_id long, source_url string, fetched_at timestamp, html string")
    parsed = D.parse_pages(df, D.ROUTING_DATASETS)
    for ds in D.ROUTING_DATASETS:
        got = D.dataset_rows(parsed, ds).select("page_id", "row_pos", "Date", *ds.columns, "row_key")
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected[ds.name]), ds.name
