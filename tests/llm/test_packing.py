import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagetables.llm.packing import pack, plan_windows

TEXTS = ["word " * 3000, "Ünïcode 😀 text", "a<|endoftext|>b", "", None, "x", "x", "tab\t\n\n  end ", "z" * 20_000]


def test_every_token_lies_in_one_place(spark):
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame([(i % 8, t, i) for i, t in enumerate(TEXTS * 5)], "doc_id bigint, text string, length int")
    rows = pack(table, with_ids=True).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    sequences = defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    wanted = Counter()
    for i, text in enumerate(TEXTS * 5):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.update((i % 8, at, ids[at : at + 1024].tobytes(), len(ids)) for at in range(0, len(ids), 1024))
    assert Counter((r.doc_id, r.start, bytes(r.ids), r.doc_tokens) for r in rows) == wanted


@pytest.mark.parametrize("count", [1, 7, 500, 200_000])
def test_plan_uses_the_histogram_with_little_padding(count):
    rng = np.random.default_rng(count)
    histogram = Counter(np.minimum(1 + rng.exponential(300, count).astype(int), 1024).tolist())
    plan = plan_windows(histogram)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1024 and times > 0
        for length in lengths:
            used[length] += times
    assert used == histogram
    if count >= 500:
        tokens = sum(k * n for k, n in histogram.items())
        assert 1024 * sum(times for _, times in plan) < 1.02 * tokens


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
