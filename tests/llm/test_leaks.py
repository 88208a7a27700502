import random

import numpy as np
import pyarrow as pa

from pagetables.llm.leaks import drop_leaking, edit_distances, find_leaks
from pagetables.llm.words import words


def text(seed, count):
    rng = random.Random(seed)
    return [rng.choice(["the", "of", "and", f"w{rng.randrange(900)}"]) for _ in range(count)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return min(row)


def test_edit_distance_to_a_beginning():
    rng = random.Random(2)
    for _ in range(50):
        a = [rng.randrange(1, 5) for _ in range(12)]
        b = [rng.randrange(1, 5) for _ in range(15)]
        found = edit_distances(np.array([a], np.uint64), np.array([b], np.uint64))
        assert found[0] == distance(a, b)


def test_leaks(spark):
    items = {i: text(f"item{i}", 12 + 3 * i) for i in range(12)}
    rows, wanted = [], {}
    for i, item in items.items():
        edited = list(item)
        for k in range(i % 4 and len(item) // 10):
            edited[5 + 4 * k] = "changed"
        rows.append((i, " ".join(text(i, 50) + edited + text(-i, 70)).upper()))
        wanted[i, i] = i % 4 and len(item) // 10
    rows += [(100 + i, " ".join(text(f"clean{i}", 400))) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " ".join(items[3][:9])), (203, " ".join(items[5])), (203, " ".join(items[5]))]
    table = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id bigint, text string, item string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, ""), (92, "...")], "item_id bigint, text string")
    found = find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == wanted | {(203, 5): 0}
    assert {r.first_word for r in found if r.doc_id < 12} == {50}
    assert sum(r.doc_id == 203 for r in found) == 2
    kept = drop_leaking(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(100, 130), 200, 201, 202]
    assert find_leaks(table, benchmark.limit(0)).collect() == []
    assert find_leaks(table.limit(0), benchmark).collect() == []


def test_rows_are_judged_by_their_own_text(spark):
    items = {i: text(f"item{i}", 20) for i in range(3)}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id bigint, text string")
    leaked, clean = " ".join(text("a", 30) + items[1]), " ".join(text("b", 60))
    rows = [(None, leaked, 1), (None, clean, 2), (7, clean, 3), (7, leaked, 4), (8, None, 5)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _leaking bigint")
    kept = drop_leaking(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r["_leaking"] for r in kept.collect()) == [2, 3, 5]


def test_items_are_found_whatever_else_is_searched(spark):
    items = {i: text(f"item{i}", 15 + 4 * i) for i in range(10)}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id bigint, text string")
    for i in (0, 3, 6):
        table = spark.createDataFrame([(1, " ".join(text("before", 90) + items[i] + text("after", 90)))], "doc_id bigint, text string")
        assert [tuple(r) for r in find_leaks(table, benchmark).collect()] == [(1, i, 90, 0)]


def test_words_cross_no_border():
    assert len(words(pa.array(["ab", "cd"])).hashes) == 2
