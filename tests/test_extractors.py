"""The generic extractors over two made-up pages, with rows written by hand."""

import pytest

from pages import DAY, REGISTRY_PAGE, ROUTING_PAGE, pages_frame
from pagetables.plans import extraction, loads

REG, ROU = "https://registry.example.net/net/1", "https://routes.example.net/AS65001"
NETWORK = "net_id long, asn long, name string, aka string, info_type string, registry_url string, routing_url string, created timestamp"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    odd = [(2, REG, DAY.replace(hour=1), None), (3, REG, DAY.replace(hour=2), "<html><body>nothing here</body></html>")]
    pages_frame(spark, [(1, REG, DAY, REGISTRY_PAGE)] * 2 + odd).write.parquet(f"{folder}/registry_captures.parquet")
    bare = "<body><b>Prefixes Originated (v4):</b> 12 <noscript>shown</noscript><div id=&quot;prefixes6&quot;></body> tail"
    pages = [(1, ROU, DAY, ROUTING_PAGE), (2, ROU, DAY.replace(hour=1), None), (3, ROU, DAY.replace(hour=2), bare)]
    pages += [(4, ROU, DAY.replace(hour=3), "<div id='prefix&#101;s6'></div><p title='a>b")]
    pages_frame(spark, pages).write.parquet(f"{folder}/routing_captures.parquet")
    spark.createDataFrame([(1, 65001, "Alpha", None, None, REG, ROU, DAY)], NETWORK).write.parquet(f"{folder}/networks.parquet")
    return folder


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_find_section(spark, root):
    found = {(r.site, r.page_id): r for r in extraction.find_section(spark, root).collect()}
    assert {k: r.found for k, r in found.items()} == {
        ("registry", 1): True, ("registry", 3): False, ("routing", 1): True, ("routing", 3): False, ("routing", 4): False,
    }
    assert found["routing", 1].text.split() == ["Example", "IXFDPort", "Alder", "192.0.2.1192.0.2.2"]
    assert found["routing", 1].markup.startswith('<div id="ix"><table><tbody>')
    assert found["routing", 3].text is None


def test_grid_and_table_rows(spark, root):
    grid = extraction.grid_rows(spark, root).collect()
    assert [(r.page_id, r.row_pos, [c.split() for c in r.cells]) for r in sorted(grid, key=lambda r: r.row_pos)] == [
        (1, 0, [["North", "Hall", "(A,", "B)64500"], ["FreedoniaPort", "Alder"]]),
        (1, 1, [["East", "Hall"], ["Freedonia"]]),
    ]
    assert extraction.table_rows(spark, root).collect() == []


def test_cells(spark, root):
    assert rows(extraction.cell_field(spark, root)) == [(1, 0, None), (1, 1, "")]
    assert rows(extraction.cell_link(spark, root)) == [(1, 0, "AS64501", "/AS64501")]
    assert rows(extraction.cell_lines(spark, root)) == [(1, 0, "192.0.2.1,192.0.2.2,")]


def test_labeled_fields(spark, root):
    [row] = extraction.labeled_fields(spark, root).collect()
    assert row.fields == {"IPv4 Prefixes": "1", "IPv6 Prefixes": "23", "Last Updated": "2023-12-31T08:00:00Z", "ASN": None}


def test_visible_text_and_labeled_numbers(spark, root):
    text = {r.page_id: r.text for r in extraction.visible_text(spark, root).collect()}
    assert text[2] is None
    assert text[3] == "Prefixes Originated (v4): 12 shown\ntail"
    assert text[4] == ""
    assert rows(extraction.labeled_numbers(spark, root)) == [(1, "1", "3"), (3, "12", None), (4, None, None)]


def test_section_ids_with_character_references_are_found(spark, root):
    assert [r.page_id for r in extraction.pages_with_section(spark, root).collect()] == [4]


def test_key_collisions(spark, tmp_path):
    page = REGISTRY_PAGE.replace("10G", "40G")
    pages_frame(spark, [(1, REG, DAY, REGISTRY_PAGE), (2, REG, DAY, page)]).write.parquet(str(tmp_path / "registry_captures.parquet"))
    [row] = loads.key_collisions(spark, str(tmp_path)).collect()
    assert (row.source_url, row.variants, row.rows, row.speeds) == (REG, 2, 2, ["10G", "40G"])
