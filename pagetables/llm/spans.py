"""Column expressions that find regular expression matches with their positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,stop:bigint,value:string,before:string>"

# Code points of the text before a match that are kept with it.
CONTEXT = 24
# Spans that gather in one list before it is set aside.
BLOCK = 256


def all_matches(pattern: str, text: str = "text") -> Column:
    """The matches of ``pattern`` alone: leftmost, non-overlapping, in text order."""
    return F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def with_positions(matches: str, pattern: str, text: str = "text") -> Column:
    """``array<struct<start,stop,value,before>>`` for a column of matches that
    ``all_matches`` found. Positions count code points, the stop is exclusive,
    ``before`` is the text just before the match.

    The text between two matches comes from splitting at the same pattern, so a
    position is the summed length of all that stands before it. Spans gather in
    blocks: appending to one long list would copy it for every span.
    """
    gaps = F.split(F.col(text), pattern, -1)
    zipped = F.arrays_zip(F.col(matches).alias("value"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, here: Column) -> Column:
        start = done["at"] + F.length(here["gap"])
        stop = start + F.length(here["value"])
        before = F.substring(here["gap"], -CONTEXT, CONTEXT)
        span = F.struct(start.alias("start"), stop.alias("stop"), here["value"].alias("value"), before.alias("before"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def located(pairs: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), none.alias("spans"))
            own = F.aggregate(F.slice(pairs, first, F.lit(BLOCK)), start, step)
            return let(own, lambda o: F.struct(o["at"].alias("at"), F.concat(done["blocks"], F.array(o["spans"])).alias("blocks")))

        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), start, block, lambda done: F.flatten(done["blocks"]))

    return F.when(F.size(matches) > 0, let(zipped, located)).otherwise(none)


def digits(value: Column) -> Column:
    """The ASCII digits of a text."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text satisfy the Luhn checksum of card numbers."""
    number = F.reverse(digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(number, at, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(at % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(text, ",")
