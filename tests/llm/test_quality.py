import itertools
import random

import numpy as np
import pyarrow as pa

from pagetables.llm.quality import column_lines, fit_quality, good_lines, held_out, keep_good, score_quality

SCHEMA = "doc_id bigint, text string, score string, label string"


def documents(count):
    """Made-up prose, and made-up junk of shouted or repeated words."""
    rng, rows = random.Random(5), []
    for i in range(count):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 120))]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words for _ in range(5)]
        lines = [" ".join(words[k : k + 15]) for k in range(0, len(words), 15)]
        rows.append((i, "\n".join(lines), "x", "y"))
    return rows


def test_forward_backward_equals_enumeration():
    energy, same = np.array([0.5, -2.0, 1.0, 0.3, -0.4]), 0.9
    found = good_lines(energy, np.array([0, 4, 5]), same)
    total, good = 0.0, np.zeros(4)
    for labels in itertools.product((0, 1), repeat=4):
        weight = np.exp(np.dot(labels, energy[:4]) + same * sum(a == b for a, b in itertools.pairwise(labels)))
        total, good = total + weight, good + weight * np.array(labels)
    assert np.allclose(found[:4], good / total)
    assert np.isclose(found[4], 1 / (1 + np.exp(0.4)))


def test_lines_of_texts():
    texts = ["a b\nccc", "", None, "\n", "é", "last\n"]
    found = [x for _, _, lines in column_lines(pa.array(texts)) for x in [lines]]
    assert np.diff(found[0].first).tolist() == [2, 1, 1, 1, 1, 1]
    assert found[0].length.tolist() == [3, 3, 0, 0, 0, 2, 4]


def test_held_out_accuracy_and_odd_rows(spark):
    rows = documents(600)
    table = spark.createDataFrame([*rows, (1000, None, "x", "y"), (1001, "", "x", "y"), (1001, "", "x", "y")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(1000, None)], "doc_id bigint, quality int")
    field = fit_quality(table, labels.filter(~held_out("doc_id")))
    scores = score_quality(table, field).withColumn("held_out", held_out("doc_id")).collect()
    assert len(scores) == 603 and all(0 <= r.score <= 1 for r in scores)
    tested = [r for r in scores if r.held_out and r.doc_id < 600]
    assert len(tested) > 100
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in tested]) > 0.97
    empty = {r.score for r in scores if r.doc_id >= 1000}
    assert len(empty) == 1
    kept = keep_good(table, field)
    assert kept.columns == table.columns
    assert kept.filter("doc_id < 600").count() == sum(r.score >= 0.7 for r in scores if r.doc_id < 600)


def test_without_examples_and_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    table = spark.createDataFrame(documents(3), SCHEMA)
    field = fit_quality(table, none)
    assert {r.score for r in score_quality(table, field).collect()} == {0.5}
    assert score_quality(table.limit(0), field).collect() == []
    assert keep_good(table, field).count() == 3


def test_a_text_over_the_budget_costs_no_other_example(spark):
    rows = documents(60)
    table = spark.createDataFrame([(-1, "long " * 20_000, "x", "y"), *rows], SCHEMA)
    labels = spark.createDataFrame([(-1, 1)] + [(i, int(i % 3 != 0)) for i in range(60)], "doc_id bigint, quality int")
    field = fit_quality(table, labels, max_chars=90_000)
    assert field.trained and np.allclose(field.weights, fit_quality(table, labels.filter("doc_id >= 0")).weights)
