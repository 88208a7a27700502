"""What the views return over a small warehouse of made-up pages, with the
expected rows written by hand."""

import datetime as dt

import pytest

from pages import registry_page, routing_page
from pagetables.plans import changes, daily, exchanges, graph, loads, quality, routing, store
from pagetables.sinks.history import latest_version
from pagetables.sources.captures import EXCHANGE_HISTORY_SCHEMA, LOADED_KEYS_SCHEMA, NETWORKS_SCHEMA, PAGES_SCHEMA

REG, ROU = "https://registry.example.net", "https://routes.example.net"
N1, N2, N3 = (f"{REG}/net/{i}" for i in (1, 2, 3))
A1, A2, A3 = (f"{ROU}/AS6500{i}" for i in (1, 2, 3))
IX1, IX2, FAC1, FAC2 = f"{REG}/ix/1", f"{REG}/ix/2", f"{REG}/fac/1", f"{REG}/fac/2"
D1, D2, D3 = "2024-01-01", "2024-01-02", "2024-01-03"


def at(day, hour=10):
    return dt.datetime.fromisoformat(f"{day}T{hour:02}:00:00")


REGISTRY = [
    (1, N1, at(D1, 8), registry_page([("Old", 9, "", "", "1G")])),  # not the day's last capture
    (2, N1, at(D1), registry_page([("IX A", 1, " 10.0.0.1 ", "2001:db8::1", "10G"), ("IX B", 2, "10.0.1.1", "", "1.5T")], [("Hall", 1, "FD", "Port")])),
    (3, N1, at(D3), registry_page([("IX A", 1, "10.0.0.1", "2001:db8::1", "100G")], [("Annex", 2, "FD", "City")])),
    (4, N2, at(D1), registry_page([("IX A", 1, "10.0.0.1", "2001:DB8:0::0001", "400M"), ("A IX", 1, "999.0.0.1", "xyz", "fast")], [("Hall", 1, " FD ", "Other")])),
    (5, N3, at(D2), None),
]
ROUTING = [
    (1, A1, at(D1), routing_page(["10.0.0.0/23", "192.0.2.0/24", "0.0.0.0/0"], [("Beta  net ", 65002), ("Wrong", 65003)], [("IX A", "FD", "Port", ["10.0.0.1", "10.0.0.2"])])),
    (2, A2, at(D1), routing_page(["10.0.0.0/24", "192.0.2.0/24", "0.0.0.0/0"], [("Alpha Net", 65001)])),
    (3, A1, at(D2), routing_page(["192.0.2.0/24"])),
]
NETWORKS = [
    (1, 65001, "Alpha Net", None, "NSP", N1, A1, at(D1)),
    (2, 65002, "Beta Net", None, None, N2, A2, at(D1)),
    (3, 65003, "Gamma", None, "NSP", N3, A3, at(D1)),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    for name, rows, schema in (
        ("registry_captures", REGISTRY + REGISTRY[1:2], PAGES_SCHEMA),
        ("routing_captures", ROUTING, PAGES_SCHEMA),
        ("networks", NETWORKS, NETWORKS_SCHEMA),
        ("loaded_keys", [("routing_prefixes_v4", A1, "2023-12-31", "0" * 32, at(D1))] * 2, LOADED_KEYS_SCHEMA),
        ("exchange_history", [], EXCHANGE_HISTORY_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    daily.network_ports_daily: {(N1, D1, 2, 2, 1, 1510.0), (N1, D3, 1, 1, 1, 100.0), (N2, D1, 2, 1, 2, 0.4)},
    daily.exchange_members_daily: {(IX1, D1, "A IX", 2, 3, 10.4), (IX2, D1, "IX B", 1, 1, 1500.0), (IX1, D3, "IX A", 1, 1, 100.0)},
    daily.facility_networks_daily: {(FAC1, D1, 2, " FD ", "Other"), (FAC2, D3, 1, "FD", "City")},
    daily.country_presence: {("FD", D1, 1, 2), ("FD", D3, 1, 1)},
    daily.top_exchanges: {(1, IX1, 2), (2, IX2, 1), (3, f"{REG}/ix/9", 1)},
    daily.ipv6_readiness: {(IX1, 3, 3, 1.0)},
    changes.port_changes: {(N1, D3, D1, "removed", IX2, "10.0.1.1", "")},
    changes.speed_changes: {(N1, D3, D1, IX1, "10.0.0.1", "2001:db8::1", "10G", "100G")},
    changes.facility_changes: {(N1, D3, D1, "removed", FAC1), (N1, D3, D1, "added", FAC2)},
    changes.prefix_changes: {(A1, "v4", D2, D1, "withdrawn", "10.0.0.0/23"), (A1, "v4", D2, D1, "withdrawn", "0.0.0.0/0")},
    changes.port_validity: {
        (N1, IX1, "10.0.0.1", "2001:db8::1", D1, D3, True, "100G"),
        (N1, IX2, "10.0.1.1", "", D1, D1, False, "1.5T"),
        (N2, IX1, "10.0.0.1", "2001:DB8:0::0001", D1, D1, True, "400M"),
        (N2, IX1, "999.0.0.1", "xyz", D1, D1, True, "fast"),
    },
    routing.multi_origin_prefixes: {(D1, "192.0.2.0/24", 2, (A1, A2)), (D1, "0.0.0.0/0", 2, (A1, A2))},
    routing.covering_prefixes: {
        (D1, "10.0.0.0/24", A2, "10.0.0.0/23", A1),
        (D1, "10.0.0.0/24", A2, "0.0.0.0/0", A1),
        (D1, "192.0.2.0/24", A2, "0.0.0.0/0", A1),
        (D1, "10.0.0.0/23", A1, "0.0.0.0/0", A2),
        (D1, "192.0.2.0/24", A1, "0.0.0.0/0", A2),
    },
    routing.address_space_daily: {(A1, D1, 3, 0, 2**32), (A2, D1, 3, 0, 2**32), (A1, D2, 1, 0, 256)},
    routing.exchange_addresses: {(A1, D1, "IX A", "v4", "10.0.0.1"), (A1, D1, "IX A", "v4", "10.0.0.2")},
    routing.mutual_peers: {(D1, 65001, 65002)},
    routing.shared_exchange_pairs: {(D1, N1, N2, 1)},
    routing.address_quarantine: {(4, 1, "ipaddr4", "999.0.0.1"), (4, 1, "ipaddr6", "xyz")},
    graph.peer_components: {(65001, 65001), (65002, 65001), (65003, 65001)},
    graph.heavy_peers: {(65001, 1.0), (65002, 1.0), (65003, 1.0)},
    graph.peer_count_quantiles: {(0.5, 0), (0.9, 1), (0.99, 1)},
    graph.distinct_prefixes_approx: {(D1, "v4", 4.0), (D2, "v4", 1.0)},
    exchanges.address_conflicts: {("v6", "2001:DB8:0::0001", 2, (N1, N2)), ("v4", "10.0.0.1", 2, (N1, N2))},
    exchanges.exchange_lan_leaks: {
        (A1, "10.0.0.0/23", 2, 2, D1, D1),
        (A1, "0.0.0.0/0", 2, 2, D1, D1),
        (A2, "10.0.0.0/24", 1, 1, D1, D1),
        (A2, "0.0.0.0/0", 2, 2, D1, D1),
    },
    exchanges.exchange_directory: {(IX1, "A IX", 2, "IX A", "FD", "Port", 1), (IX2, "IX B", 1, None, None, None, 0), (f"{REG}/ix/9", "Old", 1, None, None, None, 0)},
    exchanges.capacity_timeline: {
        (D1, "NSP", 1, 2, 1510.0), (D2, "NSP", 1, 2, 1510.0), (D3, "NSP", 1, 1, 100.0),
        (D1, None, 1, 2, 0.4), (D2, None, 1, 2, 0.4), (D3, None, 1, 2, 0.4),
    },
}


def plain(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 6) if isinstance(value, float) else value


@pytest.mark.parametrize("view", EXPECTED, ids=lambda f: f.__name__)
def test_view(spark, root, view):
    rows = [tuple(plain(v) for v in row) for row in view(spark, root).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == EXPECTED[view]


def test_extraction_health(spark, root):
    rows = {tuple(r) for r in quality.extraction_health(spark, root).collect()}
    assert {r for r in rows if r[:2] == ("registry", D2)} == {("registry", D2, s, 1, 1, 0) for s in ("list-exchanges", "list-facilities", "view_fields")}
    assert ("registry", D1, "list-facilities", 3, 0, 1) in rows
    assert ("routing", D2, "peers", 1, 0, 1) in rows


def test_store_reconcile(spark, root):
    rows = {(r.dataset, r.Date): tuple(r)[2:] for r in store.store_reconcile(spark, root).collect()}
    assert rows["routing_prefixes_v4", "2023-12-31"] == (0, 1, 0, 1)
    assert rows["routing_prefixes_v4", D1] == (6, 0, 6, 0)
    assert rows["registry_exchanges", D1] == (5, 0, 5, 0)


def test_republished_snapshots_keep_emptied_days(spark, tmp_path):
    whole = registry_page([("IX A", 1, "", "", "1G")])
    pages = [(1, N1, at(D1), whole), (2, N1, at(D2), whole.replace("</html>", "")), (3, N2, at(D2), None)]
    folder, out = str(tmp_path / "warehouse"), str(tmp_path / "out")
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(f"{folder}/registry_captures.parquet")
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{folder}/routing_captures.parquet")
    for _ in range(2):
        rows = {(r.dataset, r.Date): (r.snapshot, r.rows, r.removed) for r in store.snapshot_republish(spark, folder, out).collect()}
        assert rows["registry_exchanges", D1] == ("01_Jan_2024", 1, 0)
        assert rows["registry_exchanges", D2] == ("02_Jan_2024", 0, 1)
        assert len(rows) == 6
    [file] = (tmp_path / "out" / "registry_exchanges" / "snapshot=02_Jan_2024").glob("*.csv")
    assert file.read_text() == "Exchange,Ipaddr4,Ipaddr6,Speed,Url,Date,source_url\n"


def test_stored_state_stays_the_same_over_the_same_captures(spark, root, tmp_path):
    first = {tuple(r) for r in changes.port_validity(spark, root, str(tmp_path / "state")).collect()}
    again = {tuple(r) for r in changes.port_validity(spark, root, str(tmp_path / "state")).collect()}
    assert first == again == EXPECTED[changes.port_validity]
    assert sorted(p.name for p in (tmp_path / "state").iterdir()) == ["version=0", "version=1"]


def test_compaction_replaces_the_history_and_counts(spark, tmp_path):
    row = (D1, "IX A", "", "", "1G", "u", "k" * 32, N1)
    spark.createDataFrame([row, row, (*row[:6], "l" * 32, N1)], EXCHANGE_HISTORY_SCHEMA).write.parquet(str(tmp_path / "exchange_history.parquet"))
    assert loads.history_compaction(spark, str(tmp_path), str(tmp_path / "history")).count() == 2
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "history" / "counts")).collect()] == [(0, 3, 2)]
    assert latest_version(spark, str(tmp_path / "history")) == 0
