import math
import random
import re

import pytest

from pagetables.llm import ranking
from pagetables.llm.ranking import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(documents, items, count=10):
    """The same ranking, item by item and document by document."""
    split = [(key, terms(text)) for key, text in documents]
    corpus, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    found = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        spread = {t: sum(t in own for _, own in split) for t in asked}
        scored = []
        for key, own in split:
            damping = 10 + 90 * len(own) * corpus // max(total, 1)
            weights = [(own.count(t), math.floor(1000 * math.log((2 * corpus + 2) / (2 * spread[t] + 1)))) for t in asked if t in own]
            scored.append((-sum(w * (10**9 * tf // (1000 * tf + 8 * damping)) for tf, w in weights), key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:count], 1) if score < 0]
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_ranking_matches_a_plain_version(spark, monkeypatch, seed):
    monkeypatch.setattr(ranking, "BLOCK", 60)
    monkeypatch.setattr(ranking, "ITEMS", 15)
    rng = random.Random(seed)
    pool = ["The", "of", "é", "Ünder", "x9"] + [f"w{int(rng.paretovariate(0.6))}" for _ in range(300)]
    documents = [(i, " ".join(rng.choices(pool[: 5 + i % 300], k=rng.randrange(1, 60)))) for i in range(400)]
    documents += [(1000 + i, documents[7][1]) for i in range(30)] + [(5000, None), (5001, ""), (5002, "--"), (5003, "w1 " * 3000)]
    items = [(i, ", ".join(rng.choices(pool, k=12))) for i in range(30)] + [(3, "more of item three"), (90, None), (91, "unheardof"), (92, "the THE of")]
    table = spark.createDataFrame([(k, t, 0, "x") for k, t in documents], "doc_id bigint, text string, row int, item string")
    found = ranked_search(table, spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted([tuple(r) for r in found.collect()], key=str) == plain(documents, items)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a")], "item_id bigint, text string")
    found = ranked_search(documents, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, 1), (None, 2, 1), (7, 1, 1), (7, 2, 1)]
    assert ranked_search(documents.limit(0), items).collect() == []
    assert ranked_search(documents, items.limit(0)).collect() == []
