import random

import numpy as np
import pyarrow as pa

from pagetables.llm.neardup import aligned_similarity, keep_one_of_each, labelled_shingles, near_duplicates
from pagetables.llm.words import words


def text(seed, count):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(count)]


def runs(tokens):
    return labelled_shingles(words(pa.array([" ".join(tokens)])).hashes)


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_equals_the_longest_common_subsequence():
    rng = random.Random(1)
    for seed in range(60):
        a = text(seed, rng.randrange(5, 90)) * rng.choice((1, 1, 2))
        b = list(a)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(b))
            b[at : at + rng.randrange(3)] = text(rng.random(), rng.randrange(4))
        if seed % 5 == 0:
            b = b[len(b) // 10 :] + b[: len(b) // 10]
        one, two = runs(a), runs(b)
        common = longest_common(one.tolist(), two.tolist())
        whole = common / max(1, len(one) + len(two) - common)
        found = aligned_similarity(one, two, 0.8)
        assert np.isclose(found, whole) if whole >= 0.8 else found == 0


def test_texts_cut_to_exactly_the_threshold_are_links():
    for size in range(5, 400, 5):
        whole = np.arange(size, dtype=np.uint64)
        assert np.isclose(aligned_similarity(whole, whole[: size * 4 // 5], 0.8), 0.8), size


def corpus():
    original, other = text("a", 300), text("b", 200)
    edited = original[:150] + ["new"] + original[152:]
    rows = [(3, original), (5, edited), (9, original), (4, other), (8, other[100:] + other[:100]), (7, text("c", 4)), (6, text("c", 4))]
    for i in range(40):  # a group with edits of its own each
        changed = list(original)
        changed[(i * 7) % 300] = f"edit{i}"
        rows.append((100 + i, changed))
    return [(k, " ".join(t)) for k, t in rows] + [(20, None), (21, ""), (22, "..."), (3, " ".join(original)), (30, "x" * 300_000)]


def test_groups(spark):
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in corpus()] + [(None, "lost", 1, "x")], "doc_id bigint, text string, bucket int, key string")
    found = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicates(table).collect()}
    assert {k for k, (group, _) in found.items() if group == 3} == {3, 5, 9, *range(100, 140)}
    assert found[3] == (3, 43)
    assert found[4] == (4, 1) and found[8] == (8, 1)  # same words in another order
    assert found[7] == found[6] == (6, 2)
    assert found[20] == found[21] == found[22] == (20, 3)
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 6, 8, 20, 30]


def test_one_row_stays_of_each_group(spark):
    # Made-up texts, some delivered twice or without a key.
    one, two, three = (" ".join(text(seed, 100)) for seed in "xyz")
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (None, three + " more"), (None, None), (None, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 2]
    assert sum((r.text or "").startswith(three) for r in kept) == 1


def test_pairs_inside_a_family_with_a_common_passage(spark):
    # Made-up texts: all share a passage, which is too little for a link, and
    # each of the last 40 has a twin with which it shares more.
    passage, rows = text("passage", 230), []
    for i in range(400):
        rows.append((i, passage + text(f"own{i}", 36)))
    for i in range(360, 400):
        rows.append((1000 + i, rows[i][1][:-14] + text(f"twin{i}", 14)))
    assert 0 < aligned_similarity(runs(rows[360][1]), runs(rows[400][1]), 0.8) < 0.95
    assert aligned_similarity(runs(rows[360][1]), runs(rows[1][1]), 0.8) == 0
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id bigint, text string")
    found = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicates(table).collect()}
    assert found == {k: (k % 1000, 2 if k >= 360 else 1) for k, _ in rows}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
