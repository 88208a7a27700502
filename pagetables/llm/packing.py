"""Packing of tokenized documents into training sequences.

Documents are cut into windows of ``window`` tokens; what is left of each, and
every shorter document, is a piece. Pieces are combined into full windows by
length alone:

1. Combinations of two or three lengths that fill a window exactly are listed.
2. Non-negative least squares finds how often to repeat each, so that together
   they use up the histogram of lengths. The counts are rounded down.
3. A greedy search packs the residual: the longest piece first, completed by the
   lengths that fill its window best.

The plan depends on the histogram, which has ``window`` entries however large the
corpus is, so it is made on the driver. Spark ranks the pieces of each length, in
blocks of bounded size, and the rank says which place of the plan a piece takes.
Texts are tokenized once; only piece rows shuffle.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetables.session import checkpoint_root, ship_package

WINDOW = 1024
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# How byte-level BPE vocabularies of this family split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
# Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 20_000
# Steps between the third lengths that are tried in combinations.
GRID = 64

PIECE = "key {key}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file, loaded once per process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """Ids of a text, with the end-of-document id."""
    ids = encoding(ranks_file).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


def filling_combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths that fill a window; 0 stands for none."""
    window = len(counts) - 1
    first = np.arange(1, window)
    found = []
    for third in range(0, window // 3 + 1, GRID):
        second = window - first - third
        found.append(np.column_stack([first, second, np.full(len(first), third)])[(first >= second) & (second >= max(third, 1))])
    rows = np.concatenate(found)
    return rows[(counts[rows[:, 0]] > 0) & (counts[rows[:, 1]] > 0) & ((rows[:, 2] == 0) | (counts[rows[:, 2]] > 0))]


def repeat_counts(combinations: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to ``counts``,
    by accelerated projected gradients."""
    def total(repeats: np.ndarray) -> np.ndarray:
        used = np.bincount(combinations.ravel(), np.repeat(repeats, 3), minlength=len(counts))
        used[0] = 0
        return used

    wanted = counts.astype(float)
    wanted[0] = 0
    probe = np.ones(len(combinations))
    for _ in range(20):  # the largest curvature, by power iteration
        probe = total(probe / np.linalg.norm(probe))[combinations].sum(axis=1)
    rate = 1 / (1.05 * np.linalg.norm(probe))
    repeats = ahead = np.zeros(len(combinations))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead + rate * (wanted - total(ahead))[combinations].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / faster * (new - repeats)
        repeats, pace = new, faster
    return repeats


def plan_windows(histogram: Mapping[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of windows that hold every piece of the histogram."""
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = filling_combinations(left)
    if len(combinations):
        repeats = np.floor(repeat_counts(combinations, left) + 1e-6).astype(int)
        for at in np.argsort(-repeats, kind="stable"):
            lengths = Counter(int(x) for x in combinations[at] if x)
            times = min(int(repeats[at]), *(int(left[x]) // n for x, n in lengths.items()))
            if times > 0:
                for x, n in lengths.items():
                    left[x] -= times * n
                plan.append((tuple(lengths.elements()), times))
    while left.any():
        lengths = _greedy_window(left, window)
        times = min(int(left[x]) // n for x, n in lengths.items())
        for x, n in lengths.items():
            left[x] -= times * n
        plan.append((tuple(lengths.elements()), times))
    return plan


def _greedy_window(left: np.ndarray, window: int) -> Counter:
    """The longest piece, then what fills the rest best: one piece, two, or the
    longest that fits and so on."""
    free = left.copy()
    taken: Counter = Counter()

    def take(length: int) -> int:
        free[length] -= 1
        taken[length] += 1
        return length

    room = window - take(int(np.flatnonzero(free)[-1]))
    while room and free[1 : room + 1].any():
        if free[room]:
            room -= take(room)
            continue
        small = np.arange(1, room // 2 + 1)
        pairs = small[(free[small] > 0) & (free[room - small] > (small == room - small))]
        if len(pairs):
            room -= take(int(pairs[0])) + take(int(room - pairs[0]))
        else:
            room -= take(int(np.flatnonzero(free[: room + 1])[-1]))
    return taken


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """(length, first rank, first sequence, offset) of each slot, sorted: the
    pieces of a length take its slots in the order of their ranks."""
    rows, next_rank, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(documents: DataFrame, key: str, text: str, window: int, ranks_file: str | None, with_ids: bool) -> DataFrame:
    """One row per piece of at most ``window`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
        for batch in batches:
            rows = []
            for row, body in enumerate(batch["text"]):
                ids = token_ids(body.as_py(), file)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    rows.append((row, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None))
            row, *columns = zip(*rows, strict=True) if rows else [()] * 6
            arrays = [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(row, pa.int64())), *arrays], ["key", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, PIECE.format(key=rows.schema["key"].dataType.simpleString()))


def pack(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    ranks_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: key, start (tokens of its document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset in that sequence, and on request ``ids`` themselves.

    Every token lies in exactly one piece, and pieces lie without gaps from 0. A
    null or empty text is one piece with the end-of-document id. Repeated rows
    are packed each. ``ranks_file`` defaults to a byte-level vocabulary in the
    folder that TOKENIZER_DIR names. Other columns are ignored, whatever their
    names. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    pieces = cut_pieces(documents, key, text, window, ranks_file, with_ids).checkpoint()
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most window rows
    places = _places(plan_windows(histogram, window))
    blocks = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("key", "start", "ids_crc32"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocked = pieces.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("length", "block").orderBy("key", "start", "ids_crc32", "doc_tokens")
    ranked = pieces.join(blocked, ["length", "block"]).withColumn("rank", F.col("earlier") + F.row_number().over(inside) - 1)
    order = places[:, 0] << 44 | places[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequence, offset = places[np.searchsorted(order, length << 44 | rank, "right") - 1].T
            columns = [batch[c] for c in ("key", "start", "length", "ids_crc32", "doc_tokens")]
            columns += [pa.array(sequence + rank - first), pa.array(offset), batch["ids"]]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = pieces.schema["key"].dataType.simpleString()
    schema = PIECE.format(key=kind).replace("ids binary", "sequence_id bigint, offset bigint, ids binary")
    found = ranked.drop("block", "earlier").mapInArrow(placed, schema).withColumnRenamed("key", key)
    return found if with_ids else found.drop("ids")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
