import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pagetables.llm import likelihood
from pagetables.llm.likelihood import CLASSES, FAR, NEAR, PRIOR, WINDOWS, make_vocabulary, score_likelihood, train_network, window_codes
from pagetables.llm.words import words


def test_windows_end_with_their_text():
    first = np.array([0, 3, 3, 4])
    codes = window_codes(np.array([1, 2, 31, 5]), first)
    left, right, left2, right2 = np.unravel_index(codes, (NEAR, NEAR, FAR, FAR))
    assert left.tolist() == [CLASSES, 1, 2, CLASSES]
    assert right.tolist() == [2, 31, CLASSES, CLASSES]
    assert left2.tolist() == [FAR - 1, FAR - 1, 0, FAR - 1]
    assert right2.tolist() == [3, FAR - 1, FAR - 1, FAR - 1]


def test_classes_have_equal_weight():
    hashes = np.array([5, 3, 9, 1], np.uint64)
    found = make_vocabulary(hashes, np.array([50, 30, 15, 5]), 20)
    assert found.sizes.sum() == 120 and found.sizes[-1] >= 20
    assert found.classes.tolist() == [CLASSES * 195 // 240, CLASSES * 130 // 240, CLASSES * 50 // 240, CLASSES * 175 // 240, CLASSES - 1]
    assert found.entries(np.array([9, 2], np.uint64)).tolist() == [3, 4]


def plain(texts, vocabulary, network):
    """(word, neighbours) -> log-probability of the word there, from first principles."""
    split = [words(pa.array([t])).hashes.tolist() for t in texts]
    classes = dict(zip(vocabulary.hashes.tolist(), vocabulary.classes.tolist()))
    around, usual, size = defaultdict(lambda: np.zeros((2, NEAR))), np.ones((2, NEAR, CLASSES)), Counter()
    places = []
    for text in split:
        own = [classes.get(w, CLASSES - 1) for w in text]
        codes = window_codes(np.array(own, int), np.array([0, len(text)]))
        for i, word in enumerate(text):
            sides = (own[i - 1] if i else CLASSES, own[i + 1] if i + 1 < len(text) else CLASSES)
            for side in (0, 1):
                around[word][side, sides[side]] += 1
                usual[side, sides[side], own[i]] += 1
            size[own[i]] += 1
            places.append((word, own[i], sides, codes[i]))
    usual /= usual.sum(axis=1, keepdims=True)

    def part(word, own, sides, here=0):
        count = around[word][0].sum()
        beside = [(around[word][i, sides[i]] - here + PRIOR * usual[i, sides[i], own]) / (count - here + PRIOR) for i in (0, 1)]
        return count / size[own] * beside[0] * beside[1]

    logs = []
    for word, own, sides, code in places:
        every = sum(part(w, own, sides) for w in around if classes.get(w, CLASSES - 1) == own)
        logs.append(network[code, own] + np.log(part(word, own, sides, 1) / every))
    return [sum(logs[at : at + len(t)]) for at, t in zip(np.cumsum([0, *map(len, split)]), split)]


def test_scores_match_a_direct_calculation(spark, monkeypatch):
    monkeypatch.setattr(likelihood.corpus_vocabulary, "__defaults__", (6,))  # most words are not known
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijklmnop", weights=range(16, 0, -1), k=rng.randrange(1, 30))) for _ in range(40)] + ["", "p"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocabulary = likelihood.corpus_vocabulary(table.select("text"))
    assert len(vocabulary.hashes) == 6
    model, _ = likelihood.fit_model(table.select("text"), vocabulary)
    found = {r.doc_id: r.log_likelihood for r in score_likelihood(table).collect()}
    assert np.allclose([found[i] for i in range(len(texts))], plain(texts, vocabulary, model.network), rtol=1e-4, atol=1e-4)


def test_words_of_one_frequency_differ_by_their_places(spark):
    # Made-up words, all equally frequent: places follow "go", tastes follow "an".
    rng, rows = random.Random(2), []
    for i in range(40):
        rows += [(None, f"we go place{i} today and then") for _ in range(30)] + [(None, f"an taste{i} is good but not") for _ in range(30)]
    rng.shuffle(rows)
    rows += [(i, f"we go place{i} today and then") for i in range(40)] + [(100 + i, f"we go taste{i} today and then") for i in range(40)]
    found = {r.doc_id: r.log_likelihood for r in score_likelihood(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[i] - found[100 + i] > 0.5 for i in range(40)) >= 38


def test_network_learns_both_sides():
    counts = np.zeros((WINDOWS, CLASSES))
    for left in range(4):
        for right in range(4):
            counts[np.ravel_multi_index((left, right, 4, 4), (NEAR, NEAR, FAR, FAR)), 4 * left + right] = 100
    seen = np.flatnonzero(counts.any(axis=1))
    logs = train_network(seen, counts[seen])
    assert np.allclose(np.exp(logs).sum(axis=1), 1, atol=1e-4)
    assert (logs[seen].argmax(axis=1) == counts[seen].argmax(axis=1)).all()


def test_order_matters_and_odd_rows_have_results(spark):
    rng = random.Random(3)
    sentence = ["the cat sat on a mat", "my dog ran to his bed", "we all go home at ten"]
    rows = [(i, " ".join(rng.choice(sentence) for _ in range(20)), 1) for i in range(200)]
    shuffled = rows[0][1].split()
    rng.shuffle(shuffled)
    rows += [(500, " ".join(shuffled), 1), (501, None, 1), (502, "", 1), (503, "!!", 1), (504, "unseen", 1), (504, "unseen", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    found = {r.doc_id: r for r in score_likelihood(table).collect()}
    assert found[0].n_words == found[500].n_words == len(words(pa.array([rows[0][1]])).hashes)
    assert found[0].mean_log_likelihood > found[500].mean_log_likelihood + 0.5
    for key in (501, 502, 503):
        assert (found[key].n_words, found[key].log_likelihood, found[key].mean_log_likelihood) == (0, 0.0, None)
    assert found[504].log_likelihood < -1
    assert score_likelihood(table.limit(0)).collect() == []
