"""Queries over the table sets: SQL statements of what some return, laws of
the loads, and brute-force checks of the graph and similarity jobs."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pagetables.plans import graph, jobs, loads, quality, similarity
from pagetables.functions import htmltree as ht

TABLES = ("registry_captures", "routing_captures", "exchange_history", "loaded_keys", "networks")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def same_rows(df, sql_rows):
    got = sorted(tuple(norm(v) for v in r) for r in df.collect())
    want = sorted(tuple(norm(v) for v in r) for r in sql_rows)
    assert got == want


@pytest.mark.parametrize(
    "query,sql",
    [
        (loads.history_compaction, loads.HISTORY_COMPACTION_SQL),
        (loads.history_key_check, loads.HISTORY_KEY_CHECK_SQL),
        (quality.capture_scan, quality.CAPTURE_SCAN_SQL),
        (quality.capture_duplicates, quality.CAPTURE_DUPLICATES_SQL),
    ],
)
def test_matches_sql(spark, root, query, sql):
    same_rows(query(spark, root), duck(root, sql))


def test_registry_load_laws(spark, root, scratch):
    audit = jobs.registry_daily_load(spark, root, out=scratch)
    extracted = sum(
        jobs.D.build_dataset(jobs.tables.registry_captures(spark, root), ds.name).count()
        for ds in jobs.D.REGISTRY_DATASETS
    )
    assert audit.count() == extracted
    inserted = audit.filter(F.col("status") == "inserted")
    assert inserted.count() == inserted.select("dataset", "source_url", "row_key").distinct().count()
    rerun = jobs.registry_daily_load(spark, root, out=scratch)
    assert rerun.filter(F.col("status") == "inserted").count() == 0
    assert rerun.count() == extracted


def _edges(spark, root):
    return [(r.own, r.peer) for r in graph.peer_edges(spark, root).collect()]


def test_components_brute_force(spark, root):
    edges = _edges(spark, root)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = {r.asn: r.component for r in graph.peer_components(spark, root).collect()}
    assert got == want


def test_rank_is_the_stationary_vector(spark, root):
    edges = set(_edges(spark, root))
    rank = {r.asn: r.rank for r in graph.peer_rank(spark, root).collect()}
    if not rank:
        return
    n = len(rank)
    assert math.isclose(sum(rank.values()), 1.0, rel_tol=1e-9)
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    dangling = sum(v for k, v in rank.items() if k not in out)
    incoming = {k: 0.0 for k in rank}
    for a, targets in out.items():
        for b in targets:
            incoming[b] += rank[a] / len(targets)
    for k, v in rank.items():
        assert math.isclose(v, 0.15 / n + 0.85 * (incoming[k] + dangling / n), rel_tol=1e-7, abs_tol=1e-12)


def test_hops_brute_force(spark, root):
    edges = _edges(spark, root)
    start = graph.START_ASN
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for a, b in edges:
            if a in frontier and b not in dist:
                dist[b] = dist[a] + 1
                nxt.append(b)
        frontier = list(set(nxt))
    got = {r.asn: r.hops for r in graph.peer_hops(spark, root).collect()}
    assert got == dist


def test_near_duplicates_brute_force(spark, root):
    pages = {
        r.page_id: r
        for r in jobs.tables.registry_captures(spark, root).filter(F.col("html").isNotNull()).collect()
    }

    def shingles(html):
        words = ht.visible_text(ht.parse(html)).split()
        return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}

    sets = {pid: shingles(r.html) for pid, r in pages.items()}
    got = {(r.page_a, r.page_b): r.similarity for r in similarity.near_duplicate_captures(spark, root).collect()}
    for a in sets:
        for b in sets:
            if a < b and pages[a].source_url == pages[b].source_url and sets[a] and sets[b]:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.9:
                    assert (a, b) in got
                if (a, b) in got:
                    assert j >= 0.7 and abs(got[(a, b)] - j) <= 0.05
