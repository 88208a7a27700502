import random
import re
import zlib
from collections import Counter

from pagetables.llm import variants
from pagetables.llm.variants import one_edit, spelling_variants

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
LETTERS = "abcdeéÉ"


def edits(word):
    """All words one edit away over a small alphabet."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in LETTERS} | {a + c + b for a, b in cuts for c in LETTERS}
    return found - {word}


def plain(rows, noise):
    count = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            drawn = zlib.crc32(f"{key}:{run}".encode())
            if noise and drawn % noise == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            count[run] += 1
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in edits(w) if v in words] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_one_edit():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(5))) for _ in "ab")
        assert one_edit(a, b) == (b in {v for v in edits(a)})


def test_variants_match_a_plain_version(spark, monkeypatch):
    # Made-up words, some of them mistyped on purpose.
    rng = random.Random(5)
    bases = ["".join(rng.choices(LETTERS, k=rng.randrange(5, 9))) for _ in range(120)]
    pool = [w for w in bases for _ in range(rng.choice([1, 6, 60]))] + [rng.choice(sorted(edits(w))) for w in bases for _ in range(3)]
    rows = [(i, " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(pool, k=80))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x" * 100_000), (203, ("y" * 3000 + " ") * 6), (204, "eeeeee " * 9 + "eeeeed " * 60 + "eeeedd " * 400)]
    table = spark.createDataFrame([(k, t, "a", "b") for k, t in rows], "doc_id bigint, text string, word string, run string")
    for together, noise in ((8192, 0), (8192, 7), (40, 7)):
        monkeypatch.setattr(variants, "TOGETHER", together)
        found = spelling_variants(table, noise=noise).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain(rows, noise)
        assert len(found) == len({r.word for r in found}) and any(r.form != r.root for r in found if r.form)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
