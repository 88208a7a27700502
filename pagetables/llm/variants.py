"""Spelling variants of words, found through a trie of letter counts.

Letters fall into ``GROUPS`` groups, and a word becomes the vector of how often it
has letters of each. One inserted letter raises one count by one, one deleted letter
lowers one, and a replaced letter does both at most. So words that are one edit
apart have vectors that differ by a surplus and a deficit of one each at most.

A trie holds the vectors, one count a level. Its top levels are shuffle keys: every
word is sent to the subtrees that its budget can reach. In a task, a depth-first
search spends the rest of the budgets, for all words that are still alive at a node
together, and the words at a leaf are compared letter by letter. A subtree with many
words is dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.skew import deal
from pagetables.session import checkpoint_root, ship_package

GROUPS = 12
# Words of each side that meet in a task.
TOGETHER = 8192
# Words in a leaf of the trie, words that search a leaf at once, and letters up to
# which words are compared in arrays.
LEAF = 32
ABREAST = 2048
WIDTH = 24
LETTERS = "A-Za-z\\u00C0-\\u00FF"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(word * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class Letters(NamedTuple):
    """The letters of words that are not long, aligned at both ends."""

    left: np.ndarray
    right: np.ndarray
    size: np.ndarray


def aligned(words: list[str]) -> Letters:
    short = [w.encode("latin-1") if len(w) <= WIDTH else b"" for w in words]
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, WIDTH) for x in ([w.ljust(WIDTH, b"\0") for w in short], [w.rjust(WIDTH, b"\0") for w in short]))
    return Letters(left, right[:, ::-1], np.array([len(w) for w in words], int))


def verified(tree: list[str], asked: list[str], own: Letters, wanted: Letters, w: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Which of the pairs of places are one edit apart: from both ends, they must agree
    in all letters but the edited one."""
    longer, shorter = np.maximum(own.size[w], wanted.size[q]), np.minimum(own.size[w], wanted.size[q])
    ends = [np.minimum((a[w] != b[q]).argmax(axis=1), shorter) for a, b in ((own.left, wanted.left), (own.right, wanted.right))]
    good = np.where(longer == shorter, ends[0] + ends[1] == shorter - 1, (longer == shorter + 1) & (ends[0] + ends[1] >= shorter))
    good &= (own.left[w] != wanted.left[q]).any(axis=1)
    for at in np.flatnonzero(longer > WIDTH):
        good[at] = one_edit(tree[w[at]], asked[q[at]])
    return good


def search_trie(tree: list[str], asked: list[str], level: int) -> list[tuple[int, int]]:
    """(place in ``asked``, place in ``tree``) of all words one edit apart, through the
    levels of the trie from ``level`` on."""
    if not tree or not asked:
        return []
    own, wanted, found = letter_counts(tree), letter_counts(asked), []
    letters, others = aligned(tree), aligned(asked)
    order = np.lexsort(own.T[::-1])
    own = own[order]

    def visit(low: int, high: int, level: int, alive: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        """The node over rows ``low`` to ``high``, with what each word has spent."""
        if level == GROUPS or high - low <= LEAF:
            for at in range(0, len(alive), ABREAST):
                part = slice(at, at + ABREAST)
                more = own[None, low:high, level:] - wanted[alive[part], None, level:]
                over, under = surplus[part, None] + np.maximum(more, 0).sum(axis=2), deficit[part, None] + np.maximum(-more, 0).sum(axis=2)
                query, word = np.nonzero((over <= 1) & (under <= 1))
                query, word = alive[part][query], order[low + word]
                good = verified(tree, asked, letters, others, word, query)
                found.extend(zip(query[good].tolist(), word[good].tolist(), strict=True))
            return
        counts, first = np.unique(own[low:high, level], return_index=True)
        for count, start, stop in zip(counts, first, [*first[1:], high - low], strict=True):
            more = count - wanted[alive, level]
            over, under = surplus + (more > 0), deficit + (more < 0)
            left = (np.abs(more) <= 1) & (over <= 1) & (under <= 1)
            if left.any():
                visit(low + int(start), low + int(stop), level + 1, alive[left], over[left], under[left])

    # The shuffle keys have spent what the top levels cost.
    top = own[:1, :level] - wanted[:, :level]
    visit(0, len(tree), level, np.arange(len(asked)), (top > 0).sum(axis=1), (top < 0).sum(axis=1))
    return found


def near_pairs(words: DataFrame) -> DataFrame:
    """(id, near): all pairs of the distinct values of ``word`` that are one edit
    apart, in both orders."""
    spark = words.sparkSession
    ship_package(spark)
    levels = min(GROUPS, max(1, ceil(log(max(1, words.count() / TOGETHER)) / log(3))))
    # A pair is searched from the word whose key is smaller, so half of the steps do.
    steps = [s for s in product((0, 1, -1), repeat=levels) if s.count(1) <= 1 and s.count(-1) <= 1 and s >= (0,) * levels]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            top = letter_counts(batch["id"].tolist())[:, :levels]
            for step in steps:
                there = top + np.array(step)
                known = (there >= 0).all(axis=1)
                keys = [" ".join(map(str, key)) for key in there[known].tolist()]
                yield pd.DataFrame({"id": batch["id"][known], "subtree": keys, "home": not any(step)})

    def searched(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        words, queries, home = tree["id"].tolist(), asked["id"].tolist(), asked["home"].tolist()
        pairs = [(queries[q], words[w]) for q, w in search_trie(words, queries, levels) if not home[q] or queries[q] < words[w]]
        return pd.DataFrame(pairs, columns=["id", "near"], dtype=str)

    every = words.select(F.col("word").alias("id")).mapInPandas(placed, "id string, subtree string, home boolean").checkpoint()
    tree, asked = deal(every.filter("home").drop("home"), every, "subtree", TOGETHER)
    place = ("subtree", "side", "turn")
    pairs = tree.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(searched, "id string, near string").checkpoint()
    return pairs.unionByName(pairs.select(F.col("near").alias("id"), F.col("id").alias("near")))


def word_counts(documents: DataFrame, key: str, text: str, least: int, noise: int) -> DataFrame:
    """(word, n) of the runs of ``least`` or more letters.

    With ``noise``, about one in so many (document, run) pairs loses a letter, drawn
    by a hash, as if it were mistyped."""
    run = F.translate("run", CAPITALS, CAPITALS.lower())
    runs = documents.select(F.col(key).alias("key"), F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))).alias("run"))
    word = run
    if noise:
        drawn = F.crc32(F.concat(F.col("key").cast("string"), F.lit(":"), run).cast("binary"))
        at = (drawn % F.length("run")).cast("int")
        word = F.when(drawn % noise == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length("run")))).otherwise(run)
    return runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.length("word") >= least)


def _roots(words: DataFrame) -> DataFrame:
    """(word, root): where the forms lead. Each round doubles the steps taken."""
    at = words.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next")).filter("root != next")
        moved = at.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        at = moved.drop("moved")


def spelling_variants(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 6, occurs: int = 5, times: int = 5, noise: int = 0
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with ``least`` letters or
    more that occurs at least ``occurs`` times.

    A word is a run of Latin letters; ASCII case does not count. ``n_near`` counts the
    words one edit away. The most frequent of them (of several, the smallest) is the
    word's ``form`` if it occurs ``times`` as often, else that is null; ``root`` is
    where the forms lead from word to word. Null and empty texts have no words, and
    repeated rows count each. Other columns are ignored, whatever their names. An
    empty table gives an empty result. ``noise`` is explained at ``word_counts``.
    """
    checkpoint_root(documents.sparkSession)
    words = word_counts(documents, key, text, least, noise).filter(F.col("n") >= occurs).checkpoint()
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    found = near.groupBy(F.col("id").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    every = words.join(found, "word", "left").withColumn("form_n", F.when(-F.col("best.order") >= times * F.col("n"), -F.col("best.order")))
    every = every.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))).checkpoint()
    return every.join(_roots(every), "word").select("word", "form", "root", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants in the ``documents`` table, with one in 199 words mistyped."""
    return spelling_variants(spark.read.parquet(f"{root}/documents.parquet"), noise=199)
