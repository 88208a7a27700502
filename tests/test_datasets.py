"""The nine datasets on small pages, including null and cut pages."""

from pages import DAY, REGISTRY_PAGE, ROUTING_PAGE, pages_frame

from pagetables.plans import datasets as D

REG_URL = "https://registry.example.net/net/1"
ROU_URL = "https://routes.example.net/AS64500"


def rows(spark, name, html, url, page_id=1, copies=1):
    pages = pages_frame(spark, [(page_id, url, DAY, html)] * copies)
    return [r.asDict() for r in D.build_dataset(pages, name).orderBy("row_pos").collect()]


def test_registry_exchanges_keep_padding_and_missing_as_none(spark):
    out = rows(spark, "registry_exchanges", REGISTRY_PAGE, REG_URL, copies=2)
    assert len(out) == 2
    first, second = out
    assert first["Exchange"] == "São IX" and first["Ipaddr6"] == "None" and first["Speed"] == "10G"
    assert first["Url"] == "https://registry.example.net/ix/7"
    assert first["row_key"] == "0ffd053bc10e91a65fd4a6f5fec0648a"
    assert second["Ipaddr4"] == "             192.0.2.9        "
    assert second["Ipaddr6"] == ""
    assert [r["row_pos"] for r in out] == [0, 1]


def test_registry_prefix_count_and_key(spark):
    (row,) = rows(spark, "registry_prefix_count", REGISTRY_PAGE, REG_URL)
    assert (row["Date"], row["IPv4_Prefixes"], row["IPv6_Prefixes"], row["Last_Updated"]) == (
        "2024-01-01", "1", "23", "2023-12-31"
    )
    assert row["row_key"] == "a7f23e653d43edbd0beeed148d6224a0"


def test_registry_facilities_uncleaned_nulls_survive(spark):
    out = rows(spark, "registry_facilities", REGISTRY_PAGE, REG_URL)
    assert out[0]["City"] == "Port  Alder" and out[0]["Facility"] == "North Hall (A, B)"
    assert out[1]["City"] is None


def test_routing_datasets(spark):
    v4 = rows(spark, "routing_prefixes_v4", ROUTING_PAGE, ROU_URL)
    assert [(r["Prefix"], r["Description"]) for r in v4] == [("192.0.2.0/24", "Example Net"), (None, "Second")]
    assert rows(spark, "routing_prefixes_v6", ROUTING_PAGE, ROU_URL) == []
    (peer,) = rows(spark, "routing_peers_v4", ROUTING_PAGE, ROU_URL)
    assert (peer["Description"], peer["IPV6"], peer["Peer"]) == ("Example Transit", "X", "AS64501")
    (ix,) = rows(spark, "routing_exchanges", ROUTING_PAGE, ROU_URL)
    assert (ix["IPV4"], ix["IPV6"], ix["City"]) == ("192.0.2.1,192.0.2.2,", "", "Port Alder")
    (count,) = rows(spark, "routing_prefix_count", ROUTING_PAGE, ROU_URL)
    assert (count["IPv4_Prefixes"], count["IPv6_Prefixes"], count["Last_Updated"]) == ("1", "3", "2024-01-06")


def test_null_and_cut_pages_never_fail(spark):
    # A null page and a page cut off inside a row: made up for the test.
    cut = REGISTRY_PAGE[: REGISTRY_PAGE.index("North IX") + 4]
    pages = pages_frame(spark, [(1, REG_URL, DAY, None), (2, REG_URL, DAY, cut)])
    ex = D.build_dataset(pages, "registry_exchanges").orderBy("page_id", "row_pos").collect()
    assert [(r.page_id, r.Exchange, r.Speed) for r in ex] == [(2, "São IX", "10G"), (2, "Nort", "None")]
    counts = D.build_dataset(pages, "routing_prefix_count").collect()
    assert [(r.page_id, r.IPv4_Prefixes, r.Last_Updated) for r in counts] == [(2, "None", "None")]


def test_dates_follow_utc_capture_day(spark):
    import datetime as dt

    pages = pages_frame(
        spark,
        [(1, REG_URL, dt.datetime(2024, 1, 1, 23, 59), REGISTRY_PAGE), (2, REG_URL, dt.datetime(2024, 1, 2, 0, 1), REGISTRY_PAGE)],
    )
    out = D.build_dataset(pages, "registry_prefix_count").orderBy("page_id").collect()
    assert [r.Date for r in out] == ["2024-01-01", "2024-01-02"]
    assert out[0].row_key != out[1].row_key


def test_one_parse_per_page_for_all_datasets(spark):
    pages = pages_frame(spark, [(1, REG_URL, DAY, REGISTRY_PAGE)])
    spec = D.spec_for(D.REGISTRY_DATASETS)
    assert [e.name for e in spec] == ["registry_labels", "registry_exchanges", "registry_facilities"]
    parsed = D.parse_pages(pages, D.REGISTRY_DATASETS)
    # The parse ran once, before the checkpoint; no dataset re-runs it.
    for ds in D.REGISTRY_DATASETS:
        plan = D.dataset_rows(parsed, ds)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan


def test_shape_operators(spark):
    from pagetables.operators.shape import record_to_row, shape_columns, stamp_date

    df = spark.createDataFrame([(1, {"IPv4 Prefixes": "1"}, "x")], "page_id long, m map<string,string>, tmp string")
    wide = record_to_row(df, "m", {"IPv4 Prefixes": "IPv4_Prefixes", "Last Updated": "Last_Updated"}, keep=["page_id"])
    assert wide.first().asDict() == {"page_id": 1, "IPv4_Prefixes": "1", "Last_Updated": None}
    shaped = shape_columns(df, drop=["m"], rename={"tmp": "t"}, order=["t", "page_id"])
    assert shaped.columns == ["t", "page_id"]
    assert stamp_date(df, when="2024-01-05").first().Date == "2024-01-05"


def test_scan_pages_reads_tables_and_html_folders(spark, scratch):
    import os

    from pagetables.sources.captures import ok_pages, scan_captures, scan_pages

    pages = pages_frame(spark, [(1, REG_URL, DAY, REGISTRY_PAGE), (2, REG_URL, DAY, None)])
    table = os.path.join(scratch, "pages")
    pages.write.parquet(table)
    assert scan_pages(spark, table).count() == 2
    folder = os.path.join(scratch, "html")
    os.makedirs(folder)
    with open(os.path.join(folder, "7.html"), "w", encoding="utf-8", newline="") as fh:
        fh.write("<html>\r\n<body>x</body>\r\n</html>")
    (row,) = scan_pages(spark, folder, format="html", fetched_at="2024-01-01 00:00:00").collect()
    assert row.page_id == 7 and row.html == "<html>\r\n<body>x</body>\r\n</html>" and row.file_path.endswith("7.html")
    scanned = scan_captures({"registry": scan_pages(spark, table)})
    assert [r.page_id for r in ok_pages(scanned).collect()] == [1]
