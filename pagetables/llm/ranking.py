"""Ranked lexical search by pipelined term partitioning.

Query items are scored against every document with integer weights: rare terms
weigh more, repeats count less and less, and long documents are damped.

The terms of the items belong to successive owners, the rarest terms to the first.
A bundle of items visits the owners in turn, once for each block of documents, and
carries a sparse accumulator: the score so far of each item and document. An owner
adds what its own terms contribute. What the later owners can add at most is known
for each item, so a document that can no longer reach the ten best so far leaves
the bundle, and one without a rare term need not enter it. That loses nothing:
the bound is the largest contribution that occurs in the corpus.

Documents are read once for each bundle. Only occurrences of the items' terms
leave the scan, and a group holds a block of documents, not a term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.llm.words import small_batches, words
from pagetables.session import checkpoint_root, ship_package

# Items that travel together, documents in a block, and the shares of all
# documents up to which the terms of each owner but the last occur.
ITEMS = 1024
BLOCK = 2048
OWNERS = (0.001, 0.01, 0.1)

POSTINGS = "row bigint, doc bigint, term int, tf bigint, n bigint"
SCORES = "block bigint, item int, row bigint, doc bigint, score bigint"


class Bundle(NamedTuple):
    """Items and their terms. Term t (by sorted hash) belongs to the items
    ``item[first[t]:first[t + 1]]``."""

    ids: pa.Array
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray


def make_bundle(ids: pa.Array, texts: pa.Array) -> Bundle:
    """A bundle of the distinct ``ids``; texts that share one add up."""
    names = ids.unique()
    number = ids.dictionary_encode("encode").indices.to_numpy() if len(ids) else np.empty(0, int)
    hashes, first = words(texts)
    pairs = np.unique(np.column_stack([hashes, np.repeat(number, np.diff(first)).astype(np.uint64)]), axis=0)
    kinds, start = np.unique(pairs[:, 0], return_index=True)
    return Bundle(names, kinds, np.append(start, len(pairs)), pairs[:, 1].astype(np.int64))


def contribution(tf: np.ndarray, n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``tf`` occurrences in a document of ``n`` terms count, without the
    term's weight; the corpus has ``terms`` terms in ``documents`` documents."""
    damping = 10 + (90 * n * documents) // terms
    return (1_000_000_000 * tf) // (1000 * tf + 8 * damping)


def _occurrences(documents: DataFrame, bundle: Bundle) -> DataFrame:
    """(row, doc, term, tf, n) for the terms of the bundle. Rows with term -1 hold,
    in tf and n, how many documents and terms a part of the corpus has."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms = 0, 0
        for batch in small_batches(batches, "text"):
            hashes, first = words(batch["text"])
            size = np.diff(first)
            documents, terms = documents + int((size > 0).sum()), terms + len(hashes)
            at = np.minimum(np.searchsorted(bundle.hashes, hashes), len(bundle.hashes) - 1)
            known = bundle.hashes[at] == hashes
            pairs = np.repeat(np.arange(len(size)), size)[known] * len(bundle.hashes) + at[known]
            pairs, tf = np.unique(pairs, return_counts=True)
            place, term = np.divmod(pairs, len(bundle.hashes))
            where = pa.array(place)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(where), batch["doc"].take(where), pa.array(term, pa.int32()), pa.array(tf), pa.array(size[place])],
                ["row", "doc", "term", "tf", "n"],
            )
        totals = [pa.array([x], kind) for x, kind in ((0, pa.int64()), (0, pa.int64()), (-1, pa.int32()), (documents, pa.int64()), (terms, pa.int64()))]
        yield pa.RecordBatch.from_arrays(totals, ["row", "doc", "term", "tf", "n"])

    return documents.mapInArrow(scan, POSTINGS)


def _search(documents: DataFrame, bundle: Bundle, count: int) -> DataFrame:
    """(item, row, doc, score): the ``count`` best documents of each item."""
    spark = documents.sparkSession
    found = _occurrences(documents, bundle).checkpoint()
    corpus, total = found.filter("term < 0").agg(F.coalesce(F.sum("tf"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = 1 + corpus // BLOCK
    gain = F.expr(f"(1000000000L * tf) div (1000L * tf + 8L * (10L + (90L * n * {corpus}L) div {max(total, 1)}L))")
    found = found.filter("term >= 0").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    terms = found.groupBy("term").agg(F.count("*").alias("df"), F.max(gain).alias("most")).toArrow()

    known = terms["term"].to_numpy()
    spread, most, weight = (np.zeros(len(bundle.hashes), np.int64) for _ in range(3))
    spread[known], most[known] = terms["df"].to_numpy(), terms["most"].to_numpy()
    weight[known] = [math.floor(1000 * math.log((2 * corpus + 2) / (2 * df + 1))) for df in spread[known].tolist()]
    owner = np.searchsorted(np.array(OWNERS) * corpus, spread)
    # What each item can still gain from the owners after a given one.
    gains = np.zeros((len(OWNERS) + 1, len(bundle.ids)), np.int64)
    np.add.at(gains, (np.repeat(owner, np.diff(bundle.first)), bundle.item), np.repeat(weight * most, np.diff(bundle.first)))
    after = gains.sum(axis=0) - np.cumsum(gains, axis=0)

    owners = spark.createDataFrame(pa.table({"term": pa.array(np.arange(len(owner)), pa.int32()), "owner": owner}))
    found = found.join(F.broadcast(owners), "term")
    carried = spark.createDataFrame([], SCORES)
    needed = np.ones(len(bundle.ids), np.int64)  # a score of 0 is no result
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc", "row")
    for stage in range(len(OWNERS) + 1):
        own = found.filter(F.col("owner") == stage)
        add = _owner(bundle, weight, needed, after[stage], corpus, total)
        carried = carried.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(add, SCORES).checkpoint()
        if stage < len(OWNERS):
            top = carried.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == count).select("item", "score").toArrow()
            needed[top["item"].to_numpy()] = np.maximum(needed[top["item"].to_numpy()], top["score"].to_numpy())
    return carried.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def _owner(bundle: Bundle, weight: np.ndarray, needed: np.ndarray, after: np.ndarray, corpus: int, total: int):
    """The visit of a bundle to one owner, for one block of documents."""
    needed = needed.copy()

    def visit(carried: pa.Table, own: pa.Table) -> pa.Table:
        old, new = carried["row"].to_numpy(), own["row"].to_numpy()
        rows, first, place = np.unique(np.concatenate([old, new]), return_index=True, return_inverse=True)
        docs = np.concatenate([carried["doc"].to_numpy(), own["doc"].to_numpy()])[first]
        scores = np.zeros((len(bundle.ids), len(rows)), np.int64)
        scores[carried["item"].to_numpy(), place[: len(old)]] = carried["score"].to_numpy()
        term, order = own["term"].to_numpy(), np.argsort(own["term"].to_numpy(), kind="stable")
        gain = weight[term] * contribution(own["tf"].to_numpy(), own["n"].to_numpy(), corpus, total)
        kinds, start = np.unique(term[order], return_index=True)
        for kind, there in zip(kinds, np.split(order, start[1:]) if len(kinds) else [], strict=True):
            items = bundle.item[bundle.first[kind] : bundle.first[kind + 1]]
            scores[items[:, None], place[len(old) + there]] += gain[there]
        item, at = np.nonzero((scores > 0) & (scores + after[:, None] >= needed[:, None]))
        block = (carried if len(old) else own)["block"][0].as_py() if len(rows) else 0
        columns = [np.full(len(item), block), item.astype(np.int32), rows[at], docs[at], scores[item, at]]
        return pa.table(columns, names=["block", "item", "row", "doc", "score"])

    return visit


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    count: int = 10,
) -> DataFrame:
    """(item, rank, key, score): the ``count`` documents that match each item best,
    fewer where fewer match at all; equal scores by ascending key.

    A term is a run of ASCII letters and digits and of characters outside ASCII,
    without regard to ASCII case. Null and empty texts have none. Items that share
    an id, or have none, are one item with the terms of all their texts. Documents
    without a key take no part; documents that share a key rank each. Other columns
    are ignored, whatever their names. An empty table on either side gives an empty
    result.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    rows = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    kind = asked.schema["item"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, rank int, doc bigint, score bigint")]
    parts = max(1, -(-asked.select("item").distinct().count() // ITEMS))
    for part in range(parts):
        own = asked.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(own):
            continue
        bundle = make_bundle(own["item"].combine_chunks(), own["text"].combine_chunks())
        if not len(bundle.hashes):
            continue
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(bundle.ids)), pa.int32()), "item_id": bundle.ids}))
        best = _search(rows, bundle, count).join(F.broadcast(names), "item")
        found.append(best.select(F.col("item_id").cast(kind), "rank", "doc", "score"))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"item_id": item, "doc": key})


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each item of the
    ``benchmark`` table best."""
    return ranked_search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
