"""Prefix descriptions linked to the networks that they name, despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions import columns as C
from pagetables.plans import tables
from pagetables.plans.routing import prefix_rows
from pagetables.session import checkpoint_root

# Most edits between a description and a name, and letters for each edit.
EDITS = 2
PER_EDIT = 5


def folded(text: str) -> Column:
    """Text as it is compared: trimmed, white space collapsed, case folded."""
    return C.casefold(C.collapse_spaces(C.strip_text(text)))


def _edits(length: Column) -> Column:
    """How many edits a text of some length may have."""
    return F.least(F.floor(length / PER_EDIT), F.lit(EDITS)).cast("int")


def _cut(length: Column, piece: Column) -> Column:
    """Where a piece of a text begins that is cut into one piece more than the edits it
    may have: one of the pieces then stays intact."""
    return F.floor(length * piece / (_edits(length) + 1)).cast("int")


def match_names(descriptions: DataFrame, names: DataFrame) -> DataFrame:
    """``(description, name, edits)``: for each distinct description the distinct names
    with the fewest edits, if these are few enough for the shorter text.

    Descriptions are cut into up to three pieces. A name looks for each piece where it
    can stand for the lengths and shifts that the edits allow, so only texts with a
    common piece in nearly the same place are compared letter by letter."""
    length = F.length("description")
    pieces = descriptions.select("description", length.alias("length"), F.explode(F.sequence(F.lit(0), _edits(length))).alias("piece"))
    start = _cut(F.col("length"), F.col("piece"))
    size = _cut(F.col("length"), F.col("piece") + 1) - start
    pieces = pieces.select("description", "length", "piece", F.substring("description", start + 1, size).alias("part"))

    own = F.length("name")
    looked = names.select("name", F.explode(F.sequence(F.greatest(own - EDITS, F.lit(1)), own + EDITS)).alias("length"))
    looked = looked.select("*", F.explode(F.sequence(F.lit(0), _edits(F.col("length")))).alias("piece"))
    looked = looked.select("*", F.explode(F.sequence(-_edits(F.col("length")), _edits(F.col("length")))).alias("shift"))
    at = start + F.col("shift")
    looked = looked.filter((at >= 0) & (at + size <= F.length("name")))
    looked = looked.select("name", "length", "piece", F.substring("name", at + 1, size).alias("part")).distinct()

    pairs = pieces.join(looked, ["length", "piece", "part"]).select("description", "name").distinct()
    most = _edits(F.least(F.length("description"), F.length("name")))
    found = pairs.withColumn("edits", F.levenshtein("description", "name", EDITS)).filter((F.col("edits") >= 0) & (F.col("edits") <= most)).checkpoint()
    least = found.groupBy("description").agg(F.min("edits").alias("edits"))
    return found.join(least, ["description", "edits"]).select("description", "name", "edits")


def prefix_holders(spark: SparkSession, root: str) -> DataFrame:
    """Networks that the descriptions of announced prefixes name, with the number of
    prefixes that carry each description."""
    checkpoint_root(spark)
    rows = prefix_rows(spark, root).select("Prefix", "Description").distinct()
    texts = rows.select("Description").distinct().select("Description", folded("Description").alias("description_"))
    texts = texts.filter("description_ != ''").checkpoint()  # folded once for each text
    carried = rows.join(texts, "Description").groupBy(F.col("description_").alias("description")).agg(F.count_distinct("Prefix").alias("prefixes")).checkpoint()
    names = tables.networks(spark, root).select("net_id", folded("name").alias("name")).filter("name != ''").checkpoint()
    found = match_names(carried.select("description"), names.select("name").distinct())
    return found.join(names, "name").join(carried, "description").select("description", "net_id", "edits", "prefixes")
