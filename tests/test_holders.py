import random

from pagetables.plans.holders import match_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_matches_equal_a_comparison_of_all_pairs(spark):
    # Made-up names, and descriptions with up to three typing errors.
    rng = random.Random(3)
    names = {"".join(rng.choices("abé ", k=rng.randrange(1, 16))) for _ in range(80)}
    texts = set(names)
    for name in sorted(names):
        for _ in range(4):
            text = list(name)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
            texts.add("".join(text))
    texts.discard("")
    wanted = set()
    for text in texts:
        near = {n: distance(text, n) for n in names}
        near = {n: d for n, d in near.items() if d <= min(2, min(len(text), len(n)) // 5)}
        wanted |= {(text, n, d) for n, d in near.items() if d == min(near.values())}
    found = match_names(spark.createDataFrame([(t,) for t in texts], "description string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in found.collect()} == wanted
