import re

import numpy as np
import pyarrow as pa

from pagetables.llm.words import PIECE, shingles, small_batches, words

TEXTS = ["Hello, wörld hello", "", None, "a", "b a", " hello", "x" * (2 * PIECE) + " a " + "y" * 10, "a", "éa", "...", "end a"]


def split(text):
    return [w.lower() for w in re.findall(rb"[A-Za-z0-9\x80-\xff]+", (text or "").encode())]


def test_words_hash_alike_wherever_they_stand():
    for column in (pa.array(TEXTS), pa.array(["first", *TEXTS]).slice(1)):
        found = words(column)
        wanted = [split(t) for t in TEXTS]
        assert np.diff(found.first).tolist() == [len(w) for w in wanted]
        seen = {}
        for word, value in zip([w for row in wanted for w in row], found.hashes, strict=True):
            assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)


def test_shingles_depend_on_order():
    a, b = (words(pa.array([t])).hashes for t in ("a b c d", "a b d c"))
    assert len(shingles(a, 3)) == 2
    assert shingles(a, 3)[0] != shingles(b, 3)[0]
    assert len(shingles(a, 5)) == 0


def test_small_batches_keep_all_rows():
    batch = pa.record_batch({"text": ["abc", None, "d" * 50, "", "e"]})
    parts = list(small_batches([batch], "text", size=4))
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist()
    assert len(parts) > 1
    assert list(small_batches([batch.slice(0, 0)], "text")) == []
