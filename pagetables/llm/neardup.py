"""Near-duplicate documents by order min-hash and banded alignment.

Texts are compared by their runs of five words, each labelled with how often it
has occurred before. An order min-hash sample takes the few runs with the
smallest hashes and keeps them in text order, so two texts agree on a sample
only if they share those runs *in the same order*: the chance falls with edit
distance, not just with the number of shared words. ``SAMPLES`` independent
samples are taken per text.

1. Texts with equal words form one class, found by an aggregation. Only one
   member of each goes on, however many copies there are.
2. Texts that agree on a sample meet in a bucket. Each is paired with two hubs
   of its bucket, the member with the smallest key and one drawn by hash, so a
   bucket of n texts gives 2n pairs, not n squared.
3. A pair is a link if alignment finds enough of the runs in common. The
   alignment is banded: positions may drift apart only as far as texts that
   similar allow.
4. A bucket whose members are connected by now needs no further pair. The texts
   of all others meet again at their rarest runs: two texts that are similar
   enough share one of these, so every pair that does not is ruled out, and a
   passage that thousands of texts share brings none of them together. The
   pairs left over are compared too, all of them.
5. Connected components of the links are the groups.

A pair at the threshold agrees on some sample with a probability over 0.9998.
From there on no link between two groups is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.llm.skew import join_groups
from pagetables.llm.words import mix, shingles, small_batches, words
from pagetables.operators.components import connected_components
from pagetables.session import checkpoint_root, ship_package

SHINGLE = 5
SAMPLES = 14
PER_SAMPLE = 3
# Elements of the hash matrix that are worked on at once.
CELLS = 1 << 20

FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(hashes: np.ndarray) -> np.ndarray:
    """The five-word runs of a text in order; repeats differ by their count."""
    runs = shingles(hashes, SHINGLE) >> np.uint64(24)
    order = np.argsort(runs, kind="stable")
    ranked, at = runs[order], np.arange(len(runs))
    fresh = np.ones(len(runs), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    labels = np.empty(len(runs), np.uint64)
    labels[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return runs << np.uint64(24) | labels


def order_samples(runs: np.ndarray) -> np.ndarray:
    """One hash per sample: its smallest runs, in text order."""
    if not len(runs):
        return np.empty(0, np.uint64)
    keys, found, step = mix(runs), [], max(1, CELLS // len(runs))
    for at in range(0, SAMPLES, step):
        ranks = keys[None, :] * FACTORS[at : at + step, None]
        least = min(PER_SAMPLE, len(runs))
        places = np.argpartition(ranks, least - 1, axis=1)[:, :least] if least < len(runs) else np.tile(np.arange(least), (len(ranks), 1))
        places.sort(axis=1)
        sample = FACTORS[at : at + step].copy()
        for k in range(least):
            sample = mix(sample + keys[places[:, k]])
        found.append(sample)
    return np.concatenate(found)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of the runs of two texts that an alignment matches, 0 if it is
    below ``least``: matched / (all runs of both - matched).

    Runs are unique within a text, so the longest alignment is the longest
    increasing subsequence of matching positions. Texts similar enough leave at
    most ``band`` runs unmatched, so no matched position can drift further.
    """
    both = len(a) + len(b)
    needed = least * both / (1 + least) - 1e-9  # a whole number may come out a little higher
    if min(len(a), len(b)) < needed or not both:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = both - 2 * needed
    near = np.abs(in_a - in_b) <= band + 1
    path = in_b[near][np.argsort(in_a[near])]
    matched = len(path)
    if matched >= needed and np.any(path[1:] < path[:-1]):
        tails: list[int] = []
        for place in path.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    return matched / (both - matched) if matched >= needed else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, first = words(batch["text"])
        samples, contents = [], []
        for start, stop in zip(first[:-1], first[1:], strict=True):
            own = hashes[start:stop]
            place = mix(np.arange(1, len(own) + 1, dtype=np.uint64))
            contents.append(np.array([np.sum(own * place), np.sum(mix(own ^ place)), len(own)], np.uint64).tobytes())
            samples.append(order_samples(labelled_shingles(own)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(contents, pa.binary()), pa.array(samples, pa.list_(pa.int64()))], ["key", "content", "samples"]
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, first = words(batch["text"])
        runs = [labelled_shingles(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(runs, pa.binary())], ["key", "runs"])


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            runs = [np.frombuffer(r.as_buffer(), np.int64) for r in part["runs"]]
            size = np.array([len(r) for r in runs])
            row = pa.array(np.repeat(np.arange(len(part)), size))
            yield pa.RecordBatch.from_arrays(
                [part["key"].take(row), part["component"].take(row), pa.array(np.repeat(size, size)), pa.array(np.concatenate(runs))],
                ["key", "component", "size", "run"],
            )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those (key, hub) of ``pairs`` that an alignment finds similar enough."""
    sides = pairs.join(texts, "key").join(texts.select(F.col("key").alias("hub"), F.col("runs").alias("hub_runs")), "hub")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                aligned_similarity(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), similarity) > 0
                for a, b in zip(batch["runs"], batch["hub_runs"], strict=True)
            ]
            yield batch.select(["key", "hub"]).filter(pa.array(kept, pa.bool_()))

    return sides.select("key", "hub", "runs", "hub_runs").mapInArrow(verified, "key bigint, hub bigint")


def _rare_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """(key, hub) of all texts of different components that may be similar enough.

    The runs of each text are ordered by how many texts have them, rarest first.
    ``tail`` counts those from a run on that any other text has. At the first run
    that two texts share, neither tail can be shorter than what they must have in
    common. That is at least ``similarity`` of the longer text and a larger part
    of the shorter one, so a run is listed for the two roles apart.
    """
    single = texts.mapInArrow(_single_runs, "key bigint, component bigint, size bigint, run bigint").checkpoint()
    shared = single.groupBy("run").agg(F.count("*").alias("texts")).filter("texts > 1")
    order = Window.partitionBy("key").orderBy(F.desc("texts"), F.desc("run"))
    ranked = single.join(shared, "run").withColumn("tail", F.row_number().over(order))
    longer = F.col("tail") >= similarity * F.col("size") - 1e-6
    shorter = F.col("tail") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-6
    listed = ranked.filter(longer).select("run", "key", "component", "size", "tail", shorter.alias("shorter")).checkpoint()
    # Members of a run's main component are connected and need not meet each other.
    mixed = listed.groupBy("run").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    roles = F.explode(F.when(F.col("shorter"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))
    ends = listed.join(mixed.filter("low != high").select("run", "main"), "run").withColumn("shorter", roles).checkpoint()
    one, two = ends.filter("component != main").alias("one"), ends.withColumn("shorter", ~F.col("shorter")).alias("two")
    met = one.join(two, ["run", "shorter"]).filter(
        (F.col("one.component") != F.col("two.component"))
        & ((F.struct("one.size", "one.key") < F.struct("two.size", "two.key")) == F.col("shorter"))
        & (F.least("one.tail", "two.tail") >= similarity / (1 + similarity) * (F.col("one.size") + F.col("two.size")) - 1e-6)
    )
    return met.select(F.greatest("one.key", "two.key").alias("key"), F.least("one.key", "two.key").alias("hub")).distinct()


def _links(documents: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(key, hub) pairs that connect what is similar among one text of each class."""
    members = sketches.select("key", F.explode("samples").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("key").alias("first"), F.min_by("key", F.xxhash64("key", "bucket")).alias("drawn")
    )
    met = members.join(hubs.filter("size > 1"), "bucket").checkpoint()
    pairs = met.select("key", F.explode(F.array("first", "drawn")).alias("hub")).filter("key != hub")
    pairs = pairs.select(F.greatest("key", "hub").alias("key"), F.least("key", "hub").alias("hub")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("key", "hub")).alias("key")).distinct()
    texts = documents.join(wanted, "key", "left_semi").mapInArrow(_runs, "key bigint, runs binary").checkpoint()
    groups = connected_components(_verified(pairs, texts, similarity), "key", "hub").checkpoint()

    # A bucket of two is settled by its only pair.
    placed = met.filter("size > 2").select("key", "bucket").join(groups.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "key"))
    parted = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    unsettled = placed.join(parted, "bucket", "left_semi").select("key", "component").distinct()
    rest = _rare_pairs(texts.join(unsettled, "key"), similarity).join(pairs, ["key", "hub"], "left_anti")
    return groups.toDF("key", "hub").unionByName(_verified(rest, texts, similarity))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document: its integer key, ``group_id`` (the smallest key of
    its group) and ``group_size``.

    A document without near-duplicates is a group of its own. Texts under five
    words group only with equal ones; null, empty and wordless texts are equal.
    Case and punctuation do not count. Rows that share a key are one document;
    rows without a key are left out. Other columns are ignored, whatever their
    names. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).filter("key is not null")
    sketches = rows.mapInArrow(_sketch, "key bigint, content binary, samples array<bigint>").checkpoint()
    classes = sketches.groupBy("content").agg(
        F.min("key").alias("leader"), F.min_by("samples", "key").alias("samples"), F.count("*").alias("copies")
    )
    classes = classes.checkpoint()
    heads = classes.select(F.col("leader").alias("key"), "samples")
    groups = connected_components(_links(rows, heads, similarity), "key", "hub").checkpoint()
    places = classes.join(groups, classes.leader == groups.node, "left").select("content", "copies", F.coalesce("component", "leader").alias("group_id"))
    members = join_groups(sketches.select("key", "content"), places, "content", "copies")
    found = members.groupBy("key").agg(F.min("group_id").alias("group_id")).checkpoint()
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_groups(found, sizes, "group_id", "group_size").select(F.col("key").alias(key), "group_id", "group_size")


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``documents`` without near-duplicates: of each group one row stays, of the
    document with the smallest key. Rows without a key are compared like all
    others and stay only where no document with a key resembles them."""
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))  # so no name can clash
    own, words_ = F.col("row")[key], F.coalesce(F.col("row")[text], F.lit(""))
    # A row without a key is known by its text, above all usual keys.
    named = F.shiftrightunsigned(F.xxhash64(words_), 2) + F.lit(1 << 62)
    rows = row.withColumn("place", F.coalesce(own.cast("bigint"), named))
    groups = near_duplicates(rows.select("place", words_.alias("text")), "place", "text", similarity)
    copies = groups.filter("place != group_id").select("place")
    # Different texts without a key stay apart even if their hashes are equal.
    kept = rows.join(copies, "place", "left_anti").withColumn("unnamed", F.when(own.isNull(), words_))
    return kept.dropDuplicates(["place", "unnamed"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
