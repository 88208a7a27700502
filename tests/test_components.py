"""Connected components against a plain union-find."""

import random

from pagetables.operators.components import connected_components
from pagetables.plans.graph import hop_distances


def plain(edges):
    label = {}

    def top(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        label[b] = a
    return {x: top(x) for edge in edges for x in edge}


def found(spark, edges):
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r.node: r.component for r in connected_components(table, "a", "b").collect()}


def test_long_path_is_one_component(spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    assert found(spark, edges) == dict.fromkeys(nodes, 0)


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(900, 900), (5, 5)]
    assert found(spark, edges + [(None, 3), (4, None)]) == plain(edges)
    assert found(spark, []) == {}


def test_hops_follow_direction(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 1), (4, 1)], "own bigint, peer bigint")
    assert {tuple(r) for r in hop_distances(edges, 1).collect()} == {(1, 0), (2, 1), (3, 1)}
