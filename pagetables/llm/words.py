"""Words of text columns as numpy hashes, straight from Arrow buffers.

The language-model, near-duplicate and benchmark operators compare texts word
by word. Making Python strings of the words would cost far more than the
comparison, so words are cut and hashed where the UTF-8 bytes lie.

A word is a run of letters and digits; every byte outside ASCII counts as a
letter. ASCII case is ignored, punctuation and white space only separate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))
# Bytes that are hashed at once, which bounds the memory of a step.
PIECE = 1 << 18


def _folded() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        char = chr(byte)
        if byte >= 128 or char.isalnum():
            table[byte] = ord(char.lower()) if byte < 128 else byte
    return table


FOLDED = _folded()  # 0: no part of a word


class Words(NamedTuple):
    """``hashes`` of all words in order; row i holds those from ``first[i]`` to
    ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash_piece(folded: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word of a piece, the same wherever it stands."""
    size = 1 << max(18, int(len(folded)).bit_length())
    up, down = _powers(int(PRIME), size), _powers(int(INVERSE), size)
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(folded * up[: len(folded)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def small_batches(batches: Iterable[pa.RecordBatch], text: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows with at most ``size`` bytes of text a batch, or one row, so
    that arrays with an entry for each word stay small."""
    for batch in batches:
        reach = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(batch):
            read = int(reach[row - 1]) if row else 0
            stop = max(row + 1, int(np.searchsorted(reach, read + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def words(column: pa.Array) -> Words:
    """The words of a text column; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return Words(np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, places, at = [], [], 0
    while at < len(raw):
        # A piece ends where a row ends or, within a long row, at a separator.
        row = int(np.searchsorted(offsets, at + PIECE, "right")) - 1
        end = int(offsets[row])
        if end <= at:
            end = min(at + PIECE, len(raw), int(offsets[row + 1]))
            while end < offsets[row + 1] and FOLDED[raw[end - 1]]:
                more = np.flatnonzero(FOLDED[raw[end : end + PIECE]] == 0)
                end = min(end + (int(more[0]) + 1 if len(more) else PIECE), int(offsets[row + 1]))
        folded = FOLDED[raw[at:end]]
        inside = np.zeros(len(folded) + 2, bool)
        inside[1:-1] = folded != 0
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        first[cuts] = inside[1:-1][cuts]  # a row's first word starts anew,
        last[cuts - 1] = inside[1:-1][cuts - 1]  # and its last word ends with it
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(_hash_piece(folded, starts, stops))
        places.append(starts + at)
        at = end
    every = np.concatenate(places) if places else np.empty(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.searchsorted(every, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; element i starts at word i."""
    count = max(0, len(hashes) - size + 1)
    sums = np.zeros(count, np.uint64)
    for k in range(size):
        sums = sums * PRIME + hashes[k : k + count]
    return mix(sums)
