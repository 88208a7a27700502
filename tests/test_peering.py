import random
from collections import defaultdict
from itertools import combinations

import pytest

from pagetables.plans import peering
from pagetables.plans.peering import best_overlaps, clustering, first_meetings


def both(edges):
    return [e for a, b in edges for e in ((a, b), (b, a))]


def plain(presence, taken, count):
    lists = defaultdict(set)
    for asn, url in presence:
        lists[asn].add(url)
    found = []
    for a in lists:
        shared = [(-len(lists[a] & lists[b]), b) for b in lists if b != a and lists[a] & lists[b] and (a, b) not in taken]
        found += [(a, rank, b, -n) for rank, (n, b) in enumerate(sorted(shared)[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_best_overlaps_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(peering, "FIRST", 1)
    monkeypatch.setattr(peering, "BLOCK", 4)
    rng = random.Random(seed)
    urls = [f"/ix/{i}" for i in range(40)]
    # One exchange holds most networks, and one network is nearly everywhere.
    presence = {(a, u) for a in range(120) for u in rng.choices(urls, weights=[60, *[3] * 9, *[1] * 30], k=rng.choice([1, 1, 2, 4, 9]))}
    presence |= {(7, u) for u in urls[:35]} | {(500, "/ix/alone")}
    taken = set(both({tuple(rng.sample(range(120), 2)) for _ in range(300)} | {(7, b) for b in range(50) if b != 7}))
    found = best_overlaps(spark.createDataFrame(sorted(presence), "asn bigint, Url string"), spark.createDataFrame(sorted(taken), "asn bigint, peer bigint"))
    assert sorted(tuple(r) for r in found.collect()) == plain(presence, taken, 10)


def test_networks_meet_once_however_much_they_share(spark):
    lists = {1: [10, 20, 30], 2: [10, 20, 30], 3: [20, 30], 4: [30]}
    places = [(asn, ids, id, len(ids) - i) for asn, ids in lists.items() for i, id in enumerate(ids)]
    members = spark.createDataFrame(places, "candidate bigint, others array<bigint>, id bigint, rest int")

    def met(least, last):
        asked = spark.createDataFrame([(*p, least, last) for p in places if p[0] == 1], "asn bigint, ids array<bigint>, id bigint, reach int, least bigint, last bigint")
        return sorted(tuple(r) for r in first_meetings(asked, members, ["id"]).collect())

    assert met(None, None) == [(1, 2, 3), (1, 3, 2), (1, 4, 1)]
    assert met(2, 4) == [(1, 2, 3), (1, 3, 2)]
    assert met(2, 3) == [(1, 2, 3)]


def test_no_presence(spark):
    empty = best_overlaps(spark.createDataFrame([], "asn bigint, Url string"), spark.createDataFrame([], "asn bigint, peer bigint"))
    assert empty.collect() == []


def test_clustering_matches_a_plain_count(spark):
    rng = random.Random(4)
    edges = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(150)} | {(0, b) for b in range(1, 40)} | {(100, 101)}
    near = defaultdict(set)
    for a, b in both(edges):
        near[a].add(b)
    found = {r.asn: (r.peers, r.triangles, r.clustering) for r in clustering(spark.createDataFrame(both(edges), "asn bigint, peer bigint")).collect()}
    for a, peers in near.items():
        closed = sum(c in near[b] for b, c in combinations(peers, 2))
        pairs = len(peers) * (len(peers) - 1) // 2
        assert found.pop(a) == (len(peers), closed, closed / pairs if pairs else None)
    assert found == {}
