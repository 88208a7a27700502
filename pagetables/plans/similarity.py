"""Near-duplicate captures of the same network by word-shingle Jaccard.

MinHash signatures and LSH banding find candidate pairs without comparing
every pair of a network's captures; each candidate's Jaccard similarity is then
computed exactly from the two shingle sets. A network's sets are dealt over
blocks of bounded size, and a task compares two blocks that have a candidate:
sets travel once for each such pair of blocks, not once for each candidate, of
which a network with many captures has very many. Signatures and comparisons
are numpy arithmetic on Arrow batches; everything else is built-in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.extract import extract_visible_text
from pagetables.plans import tables
from pagetables.session import checkpoint_root

SHINGLE_WORDS = 3
BANDS = 16
ROWS_PER_BAND = 4
THRESHOLD = 0.8
# About how many shingles and how many sets a block holds.
BLOCK_SHINGLES = 3_000_000
BLOCK_SETS = 1_500
# Shingles that are looked at together when two blocks are compared.
COLUMNS = 4096


def _signature_batch(texts, k: int, size: int, seed: int):
    """Shingle hashes and MinHash signature of each text (numpy inside the
    task): shingles hashed with xxh64; signature value i is the minimum of
    ``(a_i * x + b_i) mod p`` over the shingles' low 31 bits ``x``."""
    import numpy as np
    import pyarrow as pa
    import xxhash

    prime = (1 << 31) - 1
    rng = np.random.default_rng(seed)
    a = rng.integers(1, prime, size=size, dtype=np.uint64)[:, None]
    b = rng.integers(0, prime, size=size, dtype=np.uint64)[:, None]
    sets, sigs = [], []
    for text in texts:
        words = (text.as_py() or "").split()
        if len(words) < k:
            sets.append(None)
            sigs.append(None)
            continue
        shingles = {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}
        hashes = np.fromiter((xxhash.xxh64_intdigest(s) for s in shingles), dtype=np.uint64, count=len(shingles))
        x = (hashes & np.uint64(prime))[None, :]
        sig = ((a * x + b) % np.uint64(prime)).min(axis=1)
        sets.append(hashes.view(np.int64))
        sigs.append(sig.astype(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(sets, type=pa.list_(pa.int64())), pa.array(sigs, type=pa.list_(pa.int64()))],
        names=["sh", "sig"],
    )


def shingle_signature(text: Column, k: int = SHINGLE_WORDS, size: int = BANDS * ROWS_PER_BAND, seed: int = 7) -> Column:
    """``struct(sh, sig)``: distinct 64-bit hashes of the runs of ``k``
    consecutive words, and a ``size``-value MinHash signature; null for texts
    of fewer than ``k`` words. Arrow-batched; the arithmetic is numpy."""

    def batch(texts):
        return _signature_batch(texts, k, size, seed)

    return F.arrow_udf(batch, "struct<sh: array<bigint>, sig: array<bigint>>")(text)


def _compare_blocks(rows, threshold: float):
    """The candidates among the sets of two blocks (or within one, if both are the
    same) whose similarity is at least ``threshold``, with the pages of each side."""
    import numpy as np
    import pyarrow as pa

    rows = rows.combine_chunks()
    block, own, other = (rows[name].to_numpy() for name in ("block", "block_a", "block_b"))
    left, right = np.flatnonzero(block == own), np.flatnonzero(block == other)
    buckets = np.stack(rows["buckets"].to_numpy())
    met = np.zeros((len(left), len(right)), dtype=bool)
    for band in buckets.T:
        met |= band[left][:, None] == band[right][None, :]
    if own[0] == other[0]:
        met = np.triu(met, 1)
    some = met.any(axis=1), met.any(axis=0)
    met, left, right = met[some[0]][:, some[1]], left[some[0]], right[some[1]]

    # Shingles as columns, numbered in order; those of a single set are never shared.
    sets = rows["sh"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    holders = np.repeat(np.arange(len(sizes)), sizes)[order]
    _, count = np.unique(shingles[order], return_counts=True)
    holders, count = holders[np.repeat(count > 1, count)], count[count > 1]
    column = np.repeat(np.arange(len(count)), count)
    shared = np.zeros(met.shape)
    for first in range(0, len(count) if met.size else 0, COLUMNS):
        start, stop = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        holds[holders[start:stop], column[start:stop] - first] = 1
        shared += holds[left] @ holds[right].T
    similarity = shared / (sizes[left][:, None] + sizes[right][None, :] - shared)
    a, b = np.nonzero(met & (similarity >= threshold))
    pages = rows["pages"].combine_chunks().cast(pa.list_(pa.field("element", pa.int64())))
    return pa.table(
        {
            "source_url": pa.repeat(rows["source_url"][0], len(a)),
            "pages_a": pages.take(pa.array(left[a])),
            "pages_b": pages.take(pa.array(right[b])),
            "similarity": similarity[a, b],
        }
    )


def near_duplicates(pages: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``(source_url, page_a, page_b, similarity)`` for pairs of captures of one
    network whose shingle sets have Jaccard similarity at least ``threshold``.

    With ``bands`` x ``rows`` signature values a pair of similarity 0.9 fails
    to become a candidate with probability ``(1 - 0.9**rows)**bands`` (about
    4e-8 with the defaults); candidates are verified exactly.
    """
    text = extract_visible_text(pages.filter(F.col("html").isNotNull()), keep=("page_id", "source_url"))
    # The shingle sets feed both the signatures and the exact check, so they
    # are materialised once (and lineage to the parse cut).
    checkpoint_root(pages.sparkSession)
    signed = (
        text.filter("source_url is not null")
        .select("page_id", "source_url", shingle_signature(F.col("text"), size=bands * rows).alias("s"))
        .filter("s.sh is not null")
        .select("page_id", "source_url", "s.sh", "s.sig")
        .checkpoint()
    )
    # Captures of a network with equal shingle sets are one class: each pair of
    # different sets is compared once, however many captures hold them.
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
    classed = signed.select(
        "source_url", F.sha2(F.array_join(F.array_sort("sh"), ","), 256).alias("set"), "page_id", F.size("sh").alias("size"), buckets.alias("buckets")
    )
    sets = classed.groupBy("source_url", "set").agg(
        F.min("page_id").alias("first"), F.collect_list("page_id").alias("pages"), F.max("size").alias("size"), F.max("buckets").alias("buckets")
    )
    count = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS))
    blocks = sets.groupBy("source_url").agg(count.alias("blocks"))
    dealt = sets.join(blocks, "source_url").withColumn("block", F.pmod(F.xxhash64("set"), "blocks")).drop("set", "blocks").checkpoint()
    # Pairs of blocks that have sets in one bucket.
    banded = dealt.select("source_url", "block", F.posexplode("buckets").alias("band", "bucket"))
    met = banded.groupBy("source_url", "band", "bucket").agg(F.collect_set("block").alias("met"), F.count("*").alias("sets")).filter("sets > 1")
    met = met.select("source_url", "met", F.explode("met").alias("block_a")).select("source_url", "block_a", F.explode("met").alias("block_b"))
    met = met.filter("block_a <= block_b").distinct().withColumn("block", F.explode(F.array_distinct(F.array("block_a", "block_b"))))
    held = signed.select(F.col("page_id").alias("first"), "sh")
    compared = dealt.join(met, ["source_url", "block"]).join(held, "first").groupBy("source_url", "block_a", "block_b")
    alike = compared.applyInArrow(
        lambda rows: _compare_blocks(rows, threshold), "source_url string, pages_a array<bigint>, pages_b array<bigint>, similarity double"
    )
    alike = alike.withColumn("page_a", F.explode("pages_a")).withColumn("page_b", F.explode("pages_b"))
    copies = dealt.filter(F.size("pages") > 1).select("source_url", "first", F.explode("pages").alias("page_a"))
    equal = copies.join(copies.select("first", F.col("page_a").alias("page_b")), "first").filter("page_a < page_b").withColumn("similarity", F.lit(1.0))
    ordered = ("source_url", F.least("page_a", "page_b").alias("page_a"), F.greatest("page_a", "page_b").alias("page_b"), "similarity")
    return alike.select(*ordered).unionByName(equal.select(*ordered))


def near_duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Near-identical registry captures of the same network."""
    return near_duplicates(tables.registry_captures(spark, root))
