import numpy as np
import pytest

from pagetables.llm import neighbours
from pagetables.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cell string, score string"


def exact(ids, vectors, query, count):
    score = (vectors * vectors[ids == query]).sum(axis=1)
    order = np.lexsort([ids, -score])
    return [int(i) for i in ids[order] if i != query][:count]


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_against_all_products(spark, monkeypatch, scaled):
    monkeypatch.setattr(neighbours, "CELL", 200)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors *= rng.uniform(0.5, 2, (1500, 1)).astype(np.float32) if scaled else 1
    vectors[700:1000] = vectors[0]  # a very common vector
    odd = [(5000, None), (5001, [0.0] * 16), (5020, [1.0, None] * 8), (5040, [float("nan")] + [1.0] * 15), (5060, [float("inf")] * 16)]
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)] + [(i, v, "x", "y") for i, v in odd] + [(0, vectors[0].tolist(), "x", "y")]
    found = nearest(spark.createDataFrame(rows, SCHEMA), lambda i: i % 20 == 0).orderBy("query_id", "rank").collect()
    ids, double, hits = np.arange(1500), vectors.astype(float), 0
    assert len(found) == 75 * 20
    for query in range(0, 1500, 20):
        own = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(np.isclose(r.score, double[query] @ double[r.vec_id], rtol=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(exact(ids, double, query, 20)))
    assert hits >= 0.95 * 75 * 20
    assert [r.vec_id for r in found if r.query_id == 720] == exact(ids, double, 720, 20)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "", ""), (1, [0.5, 1.0], "", ""), (2, [0.5, 3.0], "", "")], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(table, lambda i: i == 0).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest(table.limit(0), lambda i: i == 0).collect() == []


def test_chi_square_quantile():
    assert np.isclose(chi_square_quantile(0.05, 8), 15.507, atol=1e-3)
