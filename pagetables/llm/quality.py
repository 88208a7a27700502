"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line's features describe its
characters and words and those of the lines around it; a transition weight lets
neighbouring labels agree. Forward-backward gives each line's probability of
being good in the context of the whole text, and the average of these,
weighted by line length, is calibrated to the document's score.

The field is trained in numpy on a bounded sample of labelled documents, whose
lines all carry the label of their document. Scoring is one narrow pass over the
texts: nothing shuffles, and a text is worked on line by line as arrays, however
long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.session import checkpoint_root, ship_package

# Character classes that are counted in each line.
LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL, OTHER, BREAK = range(8)
PROPERTIES = 12
# Bytes of text that are turned into features at once.
PIECE = 1 << 21


def _classes() -> np.ndarray:
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = OTHER
    for chars, kind in (("abcdefghijklmnopqrstuvwxyz", LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), ("0123456789", DIGIT), (" \t\r", BLANK), (".,;:?'\"()-", STOP), ("\n", BREAK)):
        table[[ord(c) for c in chars]] = kind
    return table


CLASSES = _classes()


class Lines(NamedTuple):
    """Properties and lengths of the lines of several texts; text i has those
    from ``first[i]`` to ``first[i + 1]``."""

    properties: np.ndarray
    length: np.ndarray
    first: np.ndarray


def line_properties(raw: np.ndarray, offsets: np.ndarray) -> Lines:
    """Lines of the texts that lie between ``offsets`` in UTF-8 ``raw``. Each
    text has one line at least, which may be empty."""
    kinds = CLASSES[raw]
    starts = np.union1d(offsets[:-1], np.flatnonzero(kinds == BREAK) + 1)
    starts = starts[starts < len(raw)]
    text_of = np.searchsorted(offsets, starts, "right") - 1
    empty = np.flatnonzero(np.diff(offsets) == 0)
    line_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(raw))))
    counts = np.bincount(line_of * 8 + kinds, minlength=8 * len(starts)).reshape(-1, 8).astype(np.float64)
    length = np.maximum(counts.sum(axis=1) - counts[:, BREAK], 0)
    inside = (kinds != BLANK) & (kinds != BREAK)
    word_start = inside.copy()
    word_start[1:] &= ~inside[:-1]
    word_start[starts] = inside[starts]
    word_stop = inside.copy()
    word_stop[:-1] &= ~inside[1:] | word_start[1:]
    places, sizes = np.flatnonzero(word_start), np.flatnonzero(word_stop) + 1 - np.flatnonzero(word_start)
    words = np.bincount(line_of[places], minlength=len(starts)).astype(np.float64)
    # A word repeats its predecessor if both have the same length and first bytes.
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    heads = sizes.astype(np.uint64)
    for k in range(8):
        heads = heads * np.uint64(257) + np.where(sizes > k, padded[places + k], 0)
    same = (heads[1:] == heads[:-1]) & (line_of[places[1:]] == line_of[places[:-1]])
    repeats = np.bincount(line_of[places[1:]][same], minlength=len(starts))
    size, count = np.maximum(length, 1), np.maximum(words, 1)
    letters = np.maximum(counts[:, LOWER] + counts[:, UPPER] + counts[:, OTHER], 1)
    properties = np.column_stack([
        np.ones(len(starts)),
        counts[:, UPPER] / letters,
        counts[:, DIGIT] / size,
        counts[:, BLANK] / size,
        counts[:, STOP] / count,
        np.minimum(counts[:, SYMBOL] / count, 4),
        counts[:, OTHER] / size,
        repeats / count,
        np.log1p(words) / 5,
        np.minimum(length / count / 10, 5),
        counts[:, SYMBOL] > 0.3 * count,
        length == 0,
    ])
    order = np.argsort(np.concatenate([text_of, empty]), kind="stable")
    blank = np.zeros((len(empty), PROPERTIES))
    blank[:, [0, -1]] = 1
    text_of = np.concatenate([text_of, empty])[order]
    return Lines(
        np.concatenate([properties, blank])[order],
        np.concatenate([length, np.zeros(len(empty))])[order],
        np.searchsorted(text_of, np.arange(len(offsets))),
    )


def column_lines(column: pa.Array) -> Iterator[tuple[int, int, Lines]]:
    """(from row, to row, their lines), a few megabytes of text at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        yield row, stop, line_properties(raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def neighbour_features(lines: Lines) -> np.ndarray:
    """Each line's properties, then those of the lines before and after it in
    the same text (zeros at its ends)."""
    own = lines.properties
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines.first[:-1]] = 0
    after[lines.first[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1)


class Field(NamedTuple):
    """Weights of the label ``good`` for each feature, reward for a neighbour
    with the same label, and the calibration (slope, shift) of documents.
    ``trained`` is false where there was no example."""

    weights: np.ndarray
    same: float
    calibration: tuple[float, float]
    trained: bool = True


def good_lines(energy: np.ndarray, first: np.ndarray, same: float) -> np.ndarray:
    """Probability of ``good`` for every line by forward-backward.

    ``energy`` is each line's log-odds on its own. With two labels a message
    along the chain is one number, the log-odds that it carries. All texts
    advance by one line per step, so a step costs the same as for one text.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, size = first[:-1][order], lengths[order]
    forward, backward = np.zeros(len(energy)), np.zeros(len(energy))

    def carried(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + same, 0) - np.logaddexp(odds, same)

    for step in range(1, int(size[0]) if len(size) else 0):
        live = int(np.searchsorted(-size, -step, "left"))
        here = begin[:live] + step
        forward[here] = carried(forward[here - 1] + energy[here - 1])
        here = begin[:live] + size[:live] - 1 - step
        backward[here] = carried(backward[here + 1] + energy[here + 1])
    return 1 / (1 + np.exp(-np.clip(forward + backward + energy, -40, 40)))


def weighted_goodness(lines: Lines, good: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines of each text."""
    weight = lines.length + 1
    total = np.add.reduceat(good * weight, lines.first[:-1])
    return total / np.add.reduceat(weight, lines.first[:-1])


def train_field(lines: Lines, labels: np.ndarray, steps: int = 200) -> Field:
    """Fit the field by gradient ascent on the log-likelihood of the lines'
    labels given their neighbours, then calibrate whole documents."""
    features = neighbour_features(lines)
    counts = np.diff(lines.first)
    target = np.repeat(labels.astype(float), counts)
    weight = np.repeat(1 / counts, counts)  # a document counts once, however long
    for label in (0.0, 1.0):
        weight[target == label] /= max(weight[target == label].sum(), 1e-9)
    inner = np.ones(len(target), bool)
    inner[lines.first[:-1]] = False
    agree_before = np.where(inner, np.where(np.roll(target, 1) == 1, 1, -1), 0)
    last = np.ones(len(target), bool)
    last[lines.first[1:] - 1] = False
    around = agree_before + np.where(last, np.where(np.roll(target, -1) == 1, 1, -1), 0)
    weights, same = np.zeros(features.shape[1]), 0.0
    mean, spread = np.zeros(features.shape[1] + 1), np.zeros(features.shape[1] + 1)
    for step in range(1, steps + 1):
        # Each label given its features and true neighbours (pseudo-likelihood).
        error = weight * (target - 1 / (1 + np.exp(-np.clip(features @ weights + same * around, -40, 40))))
        slope = np.append(features.T @ error - 1e-3 * weights, error @ around - 0.05 * same)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, same = weights + move[:-1], max(0.0, same + move[-1])
    share = weighted_goodness(lines, good_lines(features @ weights, lines.first, same))
    return Field(weights, float(same), _calibrated(share, labels))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _calibrated(share: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the label on the log-odds of the good share."""
    inputs = np.column_stack([_log_odds(share), np.ones(len(share))])
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -40, 40)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        found = found + np.linalg.solve(curve, inputs.T @ (labels - chance) - 1e-2 * (found - [1.0, 0.0]))
    return max(0.05, float(found[0])), float(found[1])


def score_lines(field: Field, lines: Lines) -> np.ndarray:
    """Score of each text, 0 to 1."""
    good = good_lines(neighbour_features(lines) @ field.weights, lines.first, field.same)
    slope, shift = field.calibration
    return 1 / (1 + np.exp(-np.clip(slope * _log_odds(weighted_goodness(lines, good)) + shift, -40, 40)))


def _fitting(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Which texts are taken, in order, if each that exceeds the rest of the
    budget is skipped."""
    taken = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        taken[i] = size <= budget
        budget -= size * taken[i]
    return taken


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 5000,
    max_chars: int = 40_000_000,
) -> Field:
    """Train on at most ``max_examples`` labelled documents, drawn by a hash of
    their key, with ``max_chars`` characters together; a text that does not
    fit is skipped. A null label is no example. Without any example every text scores 0.5."""
    chosen = labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(max_examples)
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    checkpoint_root(documents.sparkSession)
    drawn = texts.join(chosen, "key").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Only lengths reach the driver before the budget has chosen the texts.
    sizes = drawn.select("key", "row", F.length("text").alias("chars")).toArrow().sort_by([("key", "ascending"), ("row", "ascending")])
    fitting = sizes["row"].to_numpy()[_fitting(sizes["chars"].to_numpy(), max_chars)].tolist()
    drawn = drawn.filter(F.col("row").isin(fitting)).toArrow().sort_by([("key", "ascending"), ("row", "ascending")])
    if not len(drawn):
        return Field(np.zeros(3 * PROPERTIES), 0.0, (1.0, 0.0), trained=False)
    found, at = [], 0
    for chunk in drawn["text"].chunks:
        for _, _, lines in column_lines(chunk):
            found.append(lines._replace(first=lines.first + at))
            at += len(lines.length)
    first = np.concatenate([x.first[:-1] for x in found] + [[at]])
    lines = Lines(np.concatenate([x.properties for x in found]), np.concatenate([x.length for x in found]), first)
    return train_field(lines, drawn["label"].to_numpy())


def score_quality(documents: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row. A null text scores as an empty one, repeated
    rows score each, other columns are ignored, whatever their names."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_lines(field, lines) for _, _, lines in column_lines(batch["text"])]
            score = pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["key"], score], ["key", "score"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key)


def held_out(key: str | Column) -> Column:
    """A quarter of the documents, which training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % 4 == 2, F.lit(False))


def document_field(spark: SparkSession, root: str) -> Field:
    """The field trained on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").filter(~held_out("doc_id"))
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return fit_quality(documents, labels)


def document_quality(spark: SparkSession, root: str, least: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``least`` on) of every
    document."""
    scores = score_quality(spark.read.parquet(f"{root}/documents.parquet"), document_field(spark, root))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, field: Field, key: str = "doc_id", text: str = "text", least: float = 0.7) -> DataFrame:
    """``documents`` whose score is at least ``least``; columns stay as they are.
    A field that had no example to learn from keeps them all."""
    if not field.trained:
        return documents

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_lines(field, lines) for _, _, lines in column_lines(batch[text])]
            yield batch.filter(pa.array(np.concatenate(scores) >= least, pa.bool_())) if scores else batch

    ship_package(documents.sparkSession)
    return documents.mapInArrow(passed, documents.schema)
