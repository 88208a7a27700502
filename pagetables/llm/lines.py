"""Removal of boilerplate lines, found by the number of sites that carry them.

A line that stands on ``min_sites`` different sites is boilerplate: a licence
notice, a banner, a syndicated passage. Its spread is estimated with HyperLogLog
sketches, one per line hash: tasks sketch the sites of the lines they read and
the sketches merge in the shuffle, so a line that stands in a third of all
documents still sends one small row per task. Estimates near the threshold are
settled by an exact distinct count over just those lines.

Every boilerplate line stays once, in the document with the smallest key, so no
content disappears from the corpus; all its other occurrences go. A document is
known by its key and the hashes of its text, so texts that share a key, or have
none, never lose each other's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.spans import let
from pagetables.session import checkpoint_root

# Relative standard deviation of the sketches (128 registers), and how many
# deviations around the threshold are counted exactly.
SKETCH_ERROR = 0.1
NEAR = 4
# Tasks over which the occurrences of one line are dealt.
SALTS = 32


def _identity(key: Column, text: Column) -> Column:
    return F.struct(key.alias("key"), F.xxhash64(text).alias("print"), F.crc32(text.cast("binary")).alias("check"))


def _lines(documents: DataFrame, key: str, text: str, site: str, min_chars: int) -> DataFrame:
    """(hash, document, site, place) of every line long enough to be judged."""
    rows = documents.select(_identity(F.col(key), F.col(text)).alias("document"), F.col(site).alias("site"), F.col(text).alias("text"))
    rows = rows.select("document", "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim(F.regexp_replace("line", r"[\s ]+", " "))
    return rows.filter(F.length(line) >= min_chars).select(F.xxhash64(line).alias("hash"), "document", "site", "place")


def _occurrences(lines: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``lines`` joined to ``chosen`` hashes. The occurrences of a line are dealt over
    ``SALTS`` tasks, and each chosen hash goes to all of them: a line that stands in
    a third of all documents does not gather in one."""
    dealt = lines.withColumn("salt", F.pmod(F.xxhash64("document", "place"), F.lit(SALTS)).cast("int"))
    copies = chosen.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(copies, ["hash", "salt"], how).drop("salt")


def boilerplate_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 5,
    min_chars: int = 25,
) -> DataFrame:
    """(hash, kept): lines on at least ``min_sites`` different
    sites, with the document and place of their first occurrence, by key. A null
    site counts for none."""
    lines = _lines(documents, key, text, site, min_chars)
    spread = lines.groupBy("hash").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min(F.struct("document", "place")).alias("kept")
    )
    width = NEAR * SKETCH_ERROR
    spread = spread.filter(F.col("sites") >= min_sites * (1 - width)).checkpoint()
    near = spread.filter(F.col("sites") <= min_sites * (1 + width))
    sites = _occurrences(lines, near.select("hash"), "left_semi").select("hash", "site").distinct()
    exact = sites.groupBy("hash").agg(F.count("site").alias("exact"))
    counted = spread.join(exact, "hash", "left")
    wide = counted.filter(F.coalesce("exact", "sites") >= min_sites)
    return wide.select("hash", "kept")


def _without(lines: Column, places: Column) -> Column:
    """The lines at all other places, joined. A mark sorts just before the line
    that it removes, so one pass over the sorted list is enough."""
    kept = F.transform(lines, lambda line, place: F.struct(place.alias("place"), F.lit(True).alias("is_line"), line.alias("line")))
    marks = F.transform(places, lambda place: F.struct(place.alias("place"), F.lit(False).alias("is_line"), F.lit("").alias("line")))
    left = let(
        F.array_sort(F.concat(kept, marks)),
        lambda every: F.filter(every, lambda x, i: x["is_line"] & F.coalesce(F.get(every, i - 1)["is_line"], F.lit(True))),
    )
    return F.array_join(F.transform(left, lambda x: x["line"]), "\n")


def drop_boilerplate(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 5,
    min_chars: int = 25,
) -> DataFrame:
    """``documents`` with boilerplate lines removed from ``text``; all rows and
    columns stay, and ``lines_removed`` is added.

    Lines compare after runs of white space shrink to one blank. Lines under
    ``min_chars`` characters recur by chance and always stay. Null and empty
    texts, and documents without boilerplate, come back unchanged; a text made
    of boilerplate alone becomes empty. Rows that share key and text count as one
    document and come back equal; different texts under one key, or without a
    key, are different documents. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    found = boilerplate_lines(documents, key, text, site, min_sites, min_chars).checkpoint()
    lines = _occurrences(_lines(documents, key, text, site, min_chars), found, "inner")
    again = lines.filter(F.struct("document", "place") != F.col("kept"))
    places = again.groupBy("document").agg(F.collect_set("place").alias("places"))
    columns = [c for c in documents.columns if c != "lines_removed"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))  # so no name can clash
    whole = F.col("row")[text]
    marked = rows.join(places, _identity(F.col("row")[key], whole) == F.col("document"), "left")
    shorter = F.when(F.col("places").isNull(), whole).otherwise(_without(F.split(whole, "\n"), F.col("places")))
    return marked.select(
        *[(shorter if c == text else F.col("row")[c]).alias(c) for c in columns],
        F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without lines that recur across sites."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))
