"""Near-duplicate captures across blocks, against a plain comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

from pagetables.plans import similarity
from pagetables.sources.captures import PAGES_SCHEMA


def test_pairs_across_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 3)
    monkeypatch.setattr(similarity, "COLUMNS", 16)
    words = [f"w{i}" for i in range(100)]
    # Each text changes one word of the first; the last four pages repeat earlier texts.
    texts = {i: " ".join(words[: i % 12] + [f"x{i % 12}"] + words[i % 12 + 1 :]) for i in range(16)}
    texts[16], texts[17] = "quite another text of this network", "short one"
    rows = [(i, "https://a.test/1", None, f"<html><body>{text}</body></html>") for i, text in texts.items()]
    rows.append((18, "https://a.test/2", None, rows[0][3]))
    found = similarity.near_duplicates(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()

    def shingles(text):
        parts = text.split()
        return {tuple(parts[i : i + 3]) for i in range(len(parts) - 2)}

    expected = {}
    for a, b in combinations(range(16), 2):
        one, two = shingles(texts[a]), shingles(texts[b])
        expected[a, b] = len(one & two) / len(one | two)
    assert min(expected.values()) > 0.8
    assert {(r.page_a, r.page_b): r.similarity for r in found} == expected
    assert len(found) == len(expected)
    assert {r.source_url for r in found} == {"https://a.test/1"}
