import random

from pagetables.plans.critical import cut_nodes

SCHEMA = "asn bigint, peer bigint"


def parts_without(graph, gone):
    """Sizes of the parts that the component of ``gone`` falls into without it."""
    sizes, seen = [], {gone}
    for start in graph[gone]:
        if start in seen:
            continue
        seen.add(start)
        stack, size = [start], 0
        while stack:
            node = stack.pop()
            size += 1
            new = graph[node] - seen
            seen |= new
            stack += new
        sizes.append(size)
    return sizes


def test_equals_removing_every_node_in_turn(spark):
    rng, graph = random.Random(11), {}

    def connect(a, b):
        if a != b:
            graph.setdefault(a, set()).add(b)
            graph.setdefault(b, set()).add(a)

    for part in range(60):  # graphs of all densities side by side
        nodes = rng.randint(2, 14)
        names = rng.sample(range(part * 100, part * 100 + 100), nodes)
        for _ in range(rng.randint(1, 2 * nodes)):
            connect(rng.choice(names), rng.choice(names))
    for place in range(9000, 9012):  # a chain that ends in a ring
        connect(place, place + 1)
    connect(9012, 9007)
    expected = set()
    for node in graph:
        sizes = parts_without(graph, node)
        if len(sizes) > 1:
            expected.add((node, len(graph[node]), len(sizes), sum(sizes) - max(sizes)))
    found = cut_nodes(spark.createDataFrame([(a, b) for a in graph for b in graph[a]], SCHEMA))
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_no_edges(spark):
    assert cut_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
