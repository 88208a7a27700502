"""Benchmark passages in documents, found by an edit-tolerant hash search.

A benchmark item has leaked into a document if some passage of it equals the
item but for a fifth of its words. Such passages are searched in three steps:

1. An item with n words and at most e edits keeps n - q + 1 - q*e of its runs of
   q words. Windows with fewer known runs cannot match and are skipped, which
   leaves almost nothing of a clean document and loses no match.
2. The CGK embedding turns edit distance into Hamming distance: a random walk
   reads the window, and whether it moves on after a word depends on the word
   and the step. After an edit two walks soon fall into step again, so their
   outputs differ in few places. A hash of some sampled outputs then agrees with
   that of the item; ``WALKS`` independent walks bring the recall to its target.
3. Each (window, item) that agrees is verified by exact edit distance.

Items reach the tasks in blocks of bounded size, and each block is one narrow
pass over the documents, so nothing shuffles and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.words import PRIME, mix, shingles, small_batches, words
from pagetables.session import ship_package

EDIT_SHARE = 0.2
# Random walks, outputs of each that make up one hash, and walks on which a
# window has to agree with an item. At the full number of edits a walk agrees
# about one time in eight, so that one such passage in a hundred is missed.
WALKS = 48
SAMPLED = 3
AGREEING = 2
MAX_ITEMS = 20_000
FILTER_BITS = 20
# Windows that are embedded at once.
WINDOWS = 2048


class Items(NamedTuple):
    """Benchmark items of a block: their words, where each begins, how many
    edits it may have, and the length of the runs that pre-select windows."""

    ids: pa.Array
    hashes: np.ndarray
    first: np.ndarray
    edits: np.ndarray
    run: np.ndarray


def make_items(ids: pa.Array, texts: pa.Array, edit_share: float) -> Items:
    hashes, first = words(texts)
    size = np.diff(first)
    edits = np.floor(size * edit_share + 1e-9).astype(int)
    run = np.ones(len(size), int)
    for q in (2, 3):
        run[size - q + 1 - q * edits >= np.maximum(2, q)] = q
    return Items(ids, hashes, first, edits, run)


def embed(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sampled hash of every walk over every window, shaped (walks, windows)."""
    steps = 3 * int(size.max())
    # A walk's turns depend on the step alone, not on what else is embedded.
    turns = mix(np.arange(WALKS, dtype=np.uint64)[:, None] << np.uint64(32) | np.arange(1, steps + 1, dtype=np.uint64)) | np.uint64(1)
    spots = np.random.default_rng(11).random((SAMPLED, WALKS))
    sampled = (spots[:, :, None] * (3 * size)[None, None, :]).astype(int)
    at = np.zeros((WALKS, len(start)), np.int64)
    found = np.zeros((WALKS, len(start)), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for step in range(steps):
        inside = at < size
        word = padded[np.where(inside, start + at, len(hashes))]
        taken = (sampled == step).sum(axis=0)
        if taken.any():
            found = np.where(taken > 0, (found + word + taken.astype(np.uint64)) * PRIME, found)
        at += inside & ((word * turns[:, step, None]) >> np.uint64(63)).astype(bool)
    return mix(found)


def edit_distances(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each item (a row) into a beginning of the
    passage in the same row. Passages are padded with zeros."""
    slots = np.arange(passages.shape[1] + 1)
    row = np.tile(slots, (len(items), 1))
    for word in items.T:
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (passages != word[:, None]), out=new[:, 1:])
        row = np.minimum.accumulate(new - slots, axis=1) + slots
    return row.min(axis=1)


class Search:
    """Finds the items of one block in batches of documents."""

    def __init__(self, items: Items):
        self.items, self.size = items, np.diff(items.first)
        self.groups = []
        used = np.flatnonzero(self.size > 0)
        for size, run in sorted({(int(self.size[i]), int(items.run[i])) for i in used}):
            own = [i for i in used if self.size[i] == size and items.run[i] == run]
            known = np.zeros(1 << FILTER_BITS, bool)
            for i in own:
                known[self._slot(shingles(items.hashes[items.first[i] : items.first[i + 1]], run))] = True
            edits = int(items.edits[own[0]])
            self.groups.append((size, run, size - run + 1 - run * edits, known))
        self.union = {run: reduce(np.logical_or, [g[3] for g in self.groups if g[1] == run]) for run in {g[1] for g in self.groups}}
        self.codes = embed(items.hashes, items.first[:-1][used], self.size[used]) if len(used) else np.empty((WALKS, 0), np.uint64)
        self.order = np.argsort(self.codes, axis=1)
        self.sorted = np.take_along_axis(self.codes, self.order, axis=1)
        self.used = used

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return (runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def _windows(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of the windows that may hold an item. A
        window may reach over the end of its text, where nothing is known."""
        found = []
        for run, union in self.union.items():
            slots = self._slot(shingles(hashes, run))
            ends = first[1:-1]  # runs across the border of two texts do not count
            cross = np.unique(np.concatenate([ends - k for k in range(1, run)])) if run > 1 else np.empty(0, int)
            hit = union[slots]
            hit[cross[(cross >= 0) & (cross < len(hit))]] = False
            places = np.flatnonzero(hit)
            for size, own, least, known in self.groups:
                if own != run or len(places) < least:
                    continue
                here = places[known[slots[places]]]
                # Enough known runs lie within one window's reach of each other.
                span = size - run + 1
                if len(here) < least:
                    continue
                close = np.flatnonzero(here[least - 1 :] - here[: len(here) - least + 1] < span)
                if not len(close):
                    continue
                starts = np.unique((here[close][:, None] - np.arange(span)[None, :]).ravel())
                starts = starts[starts >= 0]
                count = np.searchsorted(here, starts + span) - np.searchsorted(here, starts)
                good = count >= least
                found.append((starts[good], np.full(int(good.sum()), size)))
        if not found:
            return np.empty(0, int), np.empty(0, int)
        starts, sizes = zip(*found, strict=True)
        return np.concatenate(starts), np.concatenate(sizes)

    def _agreeing(self, hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(windows, items) of the pairs that agree on enough walks."""
        pairs = []
        for at in range(0, len(start), WINDOWS):
            codes = embed(hashes, start[at : at + WINDOWS], size[at : at + WINDOWS])
            for walk in range(WALKS):
                low = np.searchsorted(self.sorted[walk], codes[walk], "left")
                count = np.searchsorted(self.sorted[walk], codes[walk], "right") - low
                window = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                pairs.append((window + at) * len(self.size) + self.used[self.order[walk][place]])
        if not pairs:
            return np.empty(0, int), np.empty(0, int)
        pairs, count = np.unique(np.concatenate(pairs), return_counts=True)
        window, item = np.divmod(pairs[count >= AGREEING], len(self.size))
        fits = self.size[item] == size[window]
        return window[fits], item[fits]

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """(row, item, first word, edits): the best passage of each leaked item."""
        hashes, first = words(texts)
        if not self.groups or not len(hashes):
            return []
        start, size = self._windows(hashes, first)
        window, item = self._agreeing(hashes, start, size)
        begin, row = start[window], np.searchsorted(first, start[window], "right") - 1
        edits = np.full(len(item), -1)
        padded = np.append(hashes, np.uint64(0))
        for length in np.unique(self.size[item]):
            mine = np.flatnonzero(self.size[item] == length)
            allowed = int(self.items.edits[item[mine[0]]])
            own = self.items.hashes[self.items.first[item[mine]][:, None] + np.arange(length)]
            there = begin[mine][:, None] + np.arange(length + allowed)
            there = np.where(there < first[row[mine] + 1][:, None], there, len(hashes))
            edits[mine] = edit_distances(own, padded[there])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for at in np.flatnonzero(edits <= self.items.edits[item]):
            place, found = (int(row[at]), int(item[at])), (int(edits[at]), int(begin[at]))
            best[place] = min(best.get(place, found), found)
        return [(r, i, at - int(first[r]), edits) for (r, i), (edits, at) in sorted(best.items())]


def _searches(items: DataFrame, edit_share: float) -> Iterator[tuple[Search, pa.Array]]:
    """A search for each part of the (item, text) rows, and the part's items."""
    parts = max(1, -(-items.count() // MAX_ITEMS))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids = own["item"].combine_chunks()
        yield Search(make_items(ids, own["text"].combine_chunks(), edit_share)), ids


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """(key, item, first_word, edits): one row for each benchmark item that a
    document contains, with its best passage.

    Words compare without case and punctuation. Null, empty and wordless texts
    and items match nothing. Repeated documents and items are reported each.
    Other columns are ignored, whatever their names. An empty table on either
    side gives an empty result.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word int, edits int"

    def searched(search: Search, ids: pa.Array) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                row, which, start, edits = np.array(search.leaks(batch["text"]), np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(row)), ids.take(pa.array(which)), pa.array(start, pa.int32()), pa.array(edits, pa.int32())],
                    ["key", "item", "first_word", "edits"],
                )

        return rows.mapInArrow(found, schema)

    every = reduce(DataFrame.unionByName, [searched(search, ids) for search, ids in _searches(items, edit_share)])
    return every.withColumnsRenamed({"key": key, "item": item})


def drop_leaking(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", edit_share: float = EDIT_SHARE
) -> DataFrame:
    """``documents`` without the rows whose text contains a benchmark item; their
    columns stay as they are. Each row is judged by its own text, whatever its key."""
    ship_package(documents.sparkSession)
    items = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item_text).alias("text"))
    for search, _ in _searches(items, edit_share):

        def clean(batches: Iterator[pa.RecordBatch], search: Search = search) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text):
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in search.leaks(batch[text])]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table in the texts of the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
