import numpy as np
import pytest

from pagetables.llm import vectordup
from pagetables.llm.vectordup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string, size string"


def plain(ids, vectors, least=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        lowest = np.minimum(component, np.where(linked, component, np.iinfo(int).max).min(axis=1))
        if (lowest == component).all():
            return {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component, strict=True)}
        component = lowest


@pytest.mark.parametrize("together", [4096, 150])
def test_links_match_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(vectordup, "TOGETHER", together)
    monkeypatch.setattr(vectordup, "CELL", 16)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 24))
    vectors[300:500] = vectors[0]  # a very common vector, at several lengths
    vectors[500:520] = 3 * vectors[0]
    vectors[600:900] = vectors[1] + 0.12 * rng.standard_normal((300, 24))  # a family of near copies
    for i in range(900, 1000):  # chains
        vectors[i] = vectors[i - 1] + 0.2 * rng.standard_normal(24) * (i % 10 > 0)
    vectors, ids = vectors.astype(np.float32), rng.permutation(1500)
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [1.0, None] * 12), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (5005, []), (5006, [1.0])]
    rows = [(int(i), v.tolist(), "x", "y") for i, v in zip(ids, vectors, strict=True)]
    rows += [(i, v, "x", "y") for i, v in odd] + rows[:3] + [(None, [1.0] * 24, "x", "y")]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = plain(ids, vectors.astype(float)) | {i: (0, i, True) for i, _ in odd}
    assert found.keys() == wanted.keys()
    assert sum(n for n, *_ in found.values()) >= 0.999 * sum(n for n, *_ in wanted.values())
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    assert sum(found[i] == wanted[i] for i in wanted) >= 0.99 * len(wanted)


def test_empty_and_tiny_tables(spark):
    table = spark.createDataFrame([(2, [1.0], "", ""), (1, [2.0], "", ""), (3, [-1.0], "", "")], SCHEMA)
    assert [tuple(r) for r in near_duplicate_vectors(table).orderBy("vec_id").collect()] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert near_duplicate_vectors(table.limit(0)).collect() == []
