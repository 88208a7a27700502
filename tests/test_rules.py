"""Behaviour rules of the datasets and loads, one case each."""

import glob
import os

import pytest

from pages import DAY, REGISTRY_PAGE, ROUTING_PAGE, pages_frame
from pagetables.plans import datasets as D
from pagetables.plans import jobs

ROU_URL = "https://routes.example.net/AS64500"


def test_v6_section_without_v4_section_gives_v6_rows_only(spark):
    page = ROUTING_PAGE.replace('<div id="prefixes">', '<div id="prefixes6">')
    pages = pages_frame(spark, [(1, ROU_URL, DAY, page)])
    assert D.build_dataset(pages, "routing_prefixes_v4").count() == 0
    assert D.build_dataset(pages, "routing_prefixes_v6").count() == 2


def test_absent_label_is_none_and_later_labels_still_found(spark):
    # The IPv4 row lacks its value element; the next labels are still read.
    page = REGISTRY_PAGE.replace('<div data-edit-name="info_prefixes4">1</div>', "<div>1</div>")
    pages = pages_frame(spark, [(1, "https://registry.example.net/net/1", DAY, page)])
    (row,) = D.build_dataset(pages, "registry_prefix_count").collect()
    assert (row.IPv4_Prefixes, row.IPv6_Prefixes, row.Last_Updated) == ("None", "23", "2023-12-31")


def test_both_prefix_snapshots_survive_and_count_header_has_date_first(spark, scratch):
    v6_page = ROUTING_PAGE.replace("</body>", '<div id="prefixes6"><table><tbody><tr><td><a>2001:db8::/32</a></td><td>x</td></tr></tbody></table></div></body>')
    pages = pages_frame(spark, [(1, ROU_URL, DAY, v6_page)])
    src = os.path.join(scratch, "captures")
    pages.write.parquet(src)
    jobs.run_routing(spark, src, os.path.join(scratch, "csv"), os.path.join(scratch, "history"))
    for name in ("routing_prefixes_v4", "routing_prefixes_v6"):
        assert glob.glob(os.path.join(scratch, "csv", name, "snapshot=01_Jan_2024", "*.csv"))
    (count_csv,) = glob.glob(os.path.join(scratch, "csv", "routing_prefix_count", "snapshot=01_Jan_2024", "*.csv"))
    header = open(count_csv, encoding="utf-8").readline().strip()
    assert header == "Date,IPv4_Prefixes,IPv6_Prefixes,Last_Updated,source_url"


def test_non_key_insert_error_fails_the_load(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from pagetables.sinks import history

    def failing_write(self, *args, **kwargs):
        raise RuntimeError("value too long for column")

    monkeypatch.setattr(history, "_jdbc_table_exists", lambda *a: False)
    monkeypatch.setattr(DataFrameWriter, "jdbc", failing_write)
    pages = pages_frame(spark, [(1, "https://registry.example.net/net/1", DAY, REGISTRY_PAGE)])
    rows = D.build_dataset(pages, "registry_exchanges")
    with pytest.raises(RuntimeError):
        history.jdbc_append_new(rows, "jdbc:example://db", "registry_exchanges", D.REGISTRY_EXCHANGES.columns)
