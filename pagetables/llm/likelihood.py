"""Masked pseudo-likelihood of documents under a small bidirectional network.

Every word of a text is predicted from the two words on either side of it, as if
it were masked; the sum of the log-probabilities scores the document. Fluent text
scores high for its length, lists of unrelated words and noise score low.

A word's probability in a window is that of its class, which the network predicts,
times its own share of the class, which depends on the word's neighbours: words that
often stood next to such classes get more of it. Classes hold words of similar
frequency and equal weight in the corpus, so the most frequent words have classes of
their own.

1. Words are counted over all documents. The classes of the most frequent ones are
   known to every task; all others belong to the last class.
2. Windows of classes are counted, and for every word, however rare, which classes
   stood on either side of it.
3. The network is trained in numpy on the counts of windows, on the driver.
4. Each text is scored in one pass. What a task cannot know, the shares of the rarer
   words, lies in a Spark table that grows with the corpus and is joined.

Counts merge in the tasks before they shuffle. What reaches the driver is bounded by
the number of classes and known words, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.words import small_batches, words
from pagetables.session import checkpoint_root, ship_package

VOCABULARY = 20_000
CLASSES = 32
# The outer words of a window are seen as one of a few groups of classes. In both
# numberings the last value stands for the end of the text.
GROUPS = 4
NEAR, FAR = CLASSES + 1, GROUPS + 1
WINDOWS = NEAR * NEAR * FAR * FAR
# Occurrences by which the neighbours of a word count as those of its whole class.
PRIOR = 10
# Bits of a word's hash that make room for its neighbours' classes.
SIDES = 11


class Vocabulary(NamedTuple):
    """Sorted hashes of the known words with their counts and classes, and how many
    words each class has in the corpus; the last class holds all other words too."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes; that after the last for any other word."""
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == hashes, at, len(self.hashes)) if len(self.hashes) else np.zeros(len(hashes), int)


def make_vocabulary(hashes: np.ndarray, counts: np.ndarray, other: int) -> Vocabulary:
    """``hashes`` by falling count; ``other`` counts words outside of them."""
    before = np.cumsum(counts) - counts
    classes = np.minimum((before + counts / 2) * CLASSES // max(counts.sum() + other, 1), CLASSES - 1).astype(int)
    sizes = np.bincount(classes, counts, minlength=CLASSES)
    sizes[CLASSES - 1] += other
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], counts[order], np.append(classes[order], CLASSES - 1), sizes)


def window_codes(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for the classes around each word, within its own text."""
    place = np.arange(len(classes)) + 2 * np.repeat(np.arange(1, len(first)), np.diff(first))
    near = np.full(len(classes) + 2 * len(first) + 2, CLASSES)
    near[place] = classes
    far = near * GROUPS // CLASSES
    return ((near[place - 1] * NEAR + near[place + 1]) * FAR + far[place - 2]) * FAR + far[place + 2]


def train_network(windows: np.ndarray, counts: np.ndarray, steps: int = 150, width: int = 8, hidden: int = 32) -> np.ndarray:
    """Log-probability of each class in each window, shaped (WINDOWS, CLASSES).

    ``counts`` has a row of class counts for each of ``windows``. An embedding
    for each place and class, a hidden layer and a softmax are fitted to the
    whole of them by Adam."""
    rng = np.random.default_rng(3)
    sizes = (NEAR, NEAR, FAR, FAR)
    offsets = np.cumsum((0, *sizes[:-1]))
    every = np.column_stack(np.unravel_index(np.arange(WINDOWS), sizes)) + offsets
    total = counts.sum()
    weights = [
        rng.normal(0, 0.3, (sum(sizes), width)),
        rng.normal(0, 0.3, (4 * width, hidden)),
        np.zeros(hidden),
        rng.normal(0, 0.1, (hidden, CLASSES)),
        np.log((counts.sum(axis=0) + 1) / (total + CLASSES)) if total else np.zeros(CLASSES),
    ]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def forward(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = weights[0][inputs].reshape(len(inputs), -1)
        inner = np.tanh(seen @ weights[1] + weights[2])
        scores = inner @ weights[3] + weights[4]
        scores -= scores.max(axis=1, keepdims=True)
        return seen, inner, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    inputs, wanted = every[windows], counts / max(total, 1)
    share = wanted.sum(axis=1, keepdims=True)
    for step in range(1, steps + 1 if total else 1):
        seen, inner, logs = forward(inputs)
        error = np.exp(logs) * share - wanted
        deep = (error @ weights[3].T) * (1 - inner**2)
        back = (deep @ weights[1].T).reshape(-1, width)
        table = np.column_stack([np.bincount(inputs.ravel(), back[:, k], minlength=sum(sizes)) for k in range(width)])
        slopes = [table, seen.T @ deep, deep.sum(axis=0), inner.T @ error, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            weights[k] = weights[k] - 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-9)
    return np.concatenate([forward(part)[2] for part in np.array_split(every, 8)]).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        kinds, counts = np.unique(words(batch["text"]).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], ["word", "n"])


def corpus_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    """The ``size`` most frequent words of all texts."""
    counts = texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    known = counts.orderBy(F.desc("n"), "word").limit(size).toArrow()
    number = known["n"].to_numpy()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return make_vocabulary(known["word"].to_numpy().view(np.uint64), number, total - int(number.sum()))


def rare_cells(hashes: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """A number for a word and the classes on both sides of it."""
    return (hashes >> np.uint64(SIDES) << np.uint64(SIDES) | sides.astype(np.uint64)).view(np.int64)


def count_neighbours(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(kind, cell, n) over all texts: how often each class stood in each window (kind
    0), each class beside each known word (1), and each pair of classes around each
    other word (2)."""
    known = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, beside = np.zeros(WINDOWS * CLASSES, np.int64), np.zeros((known + 1) * 2 * NEAR, np.int64)
        for batch in small_batches(batches, "text"):
            hashes, first = words(batch["text"])
            entries = vocabulary.entries(hashes)
            classes = vocabulary.classes[entries]
            windows = window_codes(classes, first)
            sides = windows // FAR**2
            cells += np.bincount(windows * CLASSES + classes, minlength=len(cells))
            left, right = np.divmod(sides, NEAR)
            beside += np.bincount(np.concatenate([entries * 2 * NEAR + left, (entries * 2 + 1) * NEAR + right]), minlength=len(beside))
            rare = entries == known
            yield _counted(2, *np.unique(rare_cells(hashes[rare], sides[rare]), return_counts=True))
        for kind, found in ((0, cells), (1, beside[: known * 2 * NEAR])):
            yield _counted(kind, np.flatnonzero(found), found[found > 0])

    def _counted(kind: int, cell: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), kind, np.int32)), pa.array(cell), pa.array(n)], ["kind", "cell", "n"])

    return texts.mapInArrow(count, "kind int, cell bigint, n bigint").groupBy("kind", "cell").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """What every task knows: the network's answers, the logarithms of the known words'
    parts for each class on their left (with their share of their own class) and on
    their right, and of the sums of all parts in a class."""

    vocabulary: Vocabulary
    network: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray


def beside_shares(counts: np.ndarray, usual: np.ndarray, own: int = 0) -> np.ndarray:
    """How likely each class stands beside a word (rows), given how often it did and how
    often it does beside words of its class. With ``own`` 1, for one of these
    occurrences, which does not count itself: a rare word is no evidence of its place."""
    left = np.maximum(counts - own, 0) + PRIOR * usual
    return left / (np.maximum(counts.sum(axis=1, keepdims=True) - own, 0) + PRIOR)


def _rare_parts(counts: DataFrame, size: float, usual: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(kind, cell, part) for all words that are not known: the logarithm of each cell's
    part (kind 1), and sums of parts for each pair of classes (kind 0)."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((NEAR, NEAR))
        for large in batches:
            for at in range(0, len(large), 4096):
                lists = large["cells"].slice(at, 4096)
                word = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                flat = lists.flatten()
                around, n = flat.field("sides").to_numpy(), flat.field("n").to_numpy()
                cell, sides = large["word"].slice(at, 4096).to_numpy()[word] << SIDES | around, np.divmod(around, NEAR)
                counts = [np.bincount(word * NEAR + side, n, minlength=len(lists) * NEAR).reshape(-1, NEAR) for side in sides]
                share = counts[0].sum(axis=1, keepdims=True) / size
                left, right = (beside_shares(c, u) for c, u in zip(counts, usual, strict=True))
                total += (share * left).T @ right
                left, right = (beside_shares(c, u, own=1) for c, u in zip(counts, usual, strict=True))
                part = np.log(share[word, 0] * left[word, sides[0]] * right[word, sides[1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(cell), np.int32)), pa.array(cell), pa.array(part.astype(np.float32))], ["kind", "cell", "part"])
        found = [pa.array(np.zeros(NEAR * NEAR, np.int32)), pa.array(np.arange(NEAR * NEAR)), pa.array(total.ravel().astype(np.float32))]
        yield pa.RecordBatch.from_arrays(found, ["kind", "cell", "part"])

    around = F.col("cell").bitwiseAND((1 << SIDES) - 1).cast("int").alias("sides")
    lists = counts.filter("kind = 2").groupBy(F.shiftright("cell", SIDES).alias("word")).agg(F.collect_list(F.struct(around, "n")).alias("cells"))
    return lists.mapInArrow(parts, "kind int, cell bigint, part float")


def fit_model(texts: DataFrame, vocabulary: Vocabulary) -> tuple[Model, DataFrame]:
    """The model of all texts, and the table (cell, part) of the words beyond it."""
    counts = count_neighbours(texts, vocabulary).checkpoint()
    known = len(vocabulary.hashes)

    def collected(kind: int, size: int) -> np.ndarray:
        rows, found = counts.filter(F.col("kind") == kind).select("cell", "n").toArrow(), np.zeros(size)
        found[rows["cell"].to_numpy()] = rows["n"].to_numpy()
        return found

    cells = collected(0, WINDOWS * CLASSES).reshape(WINDOWS, CLASSES)
    seen = np.flatnonzero(cells.any(axis=1))
    network = train_network(seen, cells[seen])
    around = cells.reshape(NEAR, NEAR, -1, CLASSES).sum(axis=2)
    usual = [(c + 1) / (c.sum(axis=0) + NEAR) for c in (around.sum(axis=1), around.sum(axis=0))]  # by class beside and own class
    rare = _rare_parts(counts, max(vocabulary.sizes[-1], 1), (usual[0][:, -1], usual[1][:, -1])).checkpoint()

    beside = collected(1, known * 2 * NEAR).reshape(known, 2, NEAR)
    own = vocabulary.classes[:known]
    share = (vocabulary.counts / vocabulary.sizes[own])[:, None]
    left, right = (beside_shares(beside[:, i], usual[i][:, own].T) for i in (0, 1))
    sums = np.stack([(share * left)[own == c].T @ right[own == c] for c in range(CLASSES)]).reshape(CLASSES, -1)
    left, right = (beside_shares(beside[:, i], usual[i][:, own].T, own=1) for i in (0, 1))
    more = rare.filter("kind = 0").groupBy("cell").agg(F.sum("part").alias("part")).toArrow()
    sums[-1, more["cell"].to_numpy()] += more["part"].to_numpy()
    logs = [np.log(np.maximum(x, 1e-300)).astype(np.float32) for x in (share * left, right, sums)]
    return Model(vocabulary, network, *logs), rare.filter("kind = 1").select("cell", "part")


def text_likelihoods(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, summed log-probability) of each text, without the parts of the words that
    are not known, and these: (text, cell) of each."""
    hashes, first = words(column)
    entries = model.vocabulary.entries(hashes)
    classes = model.vocabulary.classes[entries]
    windows = window_codes(classes, first)
    sides = windows // FAR**2
    known = entries < len(model.left)
    logs = model.network[windows, classes].astype(float) - model.sums[classes, sides]
    left, right = np.divmod(sides[known], NEAR)
    logs[known] += model.left[entries[known], left] + model.right[entries[known], right]
    sums = np.append(0.0, np.cumsum(logs))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[~known]
    return np.diff(first), sums[first[1:]] - sums[first[:-1]], text, rare_cells(hashes[~known], sides[~known])


def score_likelihood(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, log_likelihood, mean_log_likelihood) of every row, under a
    network that is trained on all of them.

    A null, empty or wordless text has the sum 0 and the mean null. Repeated rows
    count and score each. Other columns are ignored, whatever their names. An
    empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    model, rare = fit_model(rows.select("text"), corpus_vocabulary(rows.select("text")))
    names = ["row", "key", "n_words", "log_likelihood", "cell", "times"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            count, total, place, cells = text_likelihoods(batch["text"], model)
            row = batch["row"].to_numpy()
            # A text's own row meets no word: no two neighbours have this number.
            own = row << SIDES | (1 << SIDES) - 1
            yield pa.RecordBatch.from_arrays([batch["row"], batch["key"], pa.array(count), pa.array(total), pa.array(own), pa.nulls(len(row), pa.int64())], names)
            pairs, times = np.unique(np.column_stack([place, cells]), axis=0, return_counts=True) if len(cells) else (np.empty((0, 2), int), np.empty(0, int))
            none = [pa.nulls(len(pairs), kind) for kind in (batch["key"].type, pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(row[pairs[:, 0]]), *none, pa.array(pairs[:, 1]), pa.array(times)], names)

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(scored, f"row bigint, key {kind}, n_words bigint, log_likelihood double, cell bigint, times bigint")
    # Whole millionths add up to the same sum in any order.
    parts = F.sum(F.round(F.col("part") * 1_000_000).cast("bigint") * F.col("times")) / 1_000_000
    summed = found.join(rare, "cell", "left").groupBy("row").agg(
        F.first("key", ignorenulls=True).alias(key),
        F.max("n_words").alias("n_words"),
        (F.max("log_likelihood") + F.coalesce(parts, F.lit(0.0))).alias("log_likelihood"),
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return summed.select(key, "n_words", "log_likelihood", mean.alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every text of the ``documents`` table."""
    return score_likelihood(spark.read.parquet(f"{root}/documents.parquet"))
