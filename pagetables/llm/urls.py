"""URL filter: site rules first, then a weighted vocabulary of unwanted terms.

``judge_urls`` decides for every URL whether its page may enter a corpus. A rule
fits a host with all its subdomains and a path prefix; the longest fitting rule
decides. URLs without a rule are searched for vocabulary terms with an
Aho-Corasick automaton, which finds all terms in one pass over the URL. A term
counts only as a word of its own (no letter on either side, so ``essex`` does
not hit ``sex``). One strict term rejects, and so do ``min_soft`` different
soft ones.

Nothing shuffles: host, path and rule are column expressions, and the
vocabulary search is an Arrow-batched function of the URL alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.session import ship_package

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Terms that reject a URL on their own.
STRICT_TERMS = (
    "porn", "porno", "pornstar", "xxx", "xvideos", "hentai", "camgirl", "camgirls", "escort", "escorts",
    "milf", "blowjob", "gangbang", "bestiality", "incest", "sexcam", "sexcams", "warez", "keygen",
)
# Terms that are common on unwanted sites and also occur on good ones.
SOFT_TERMS = (
    "sex", "sexy", "nude", "nudes", "naked", "adult", "erotic", "fetish", "lingerie", "dating", "hookup",
    "x", "casino", "casinos", "poker", "bet", "bets", "betting", "win", "jackpot", "slots", "viagra", "cialis", "pills", "payday",
    "torrent", "torrents", "crack", "cracked", "replica", "free", "download", "bonus", "cheap",
    "spam", "farm",
)


class Rule(NamedTuple):
    """``site`` is a host and the beginning of a path, such as ``example.org/en/``."""

    verdict: str
    site: str


CORPUS_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Occurrences of strict terms and number of different soft terms in a URL."""
    if not url or not (strict or soft):
        return 0, 0
    text, n_strict, softs = url.lower(), 0, set()
    for last, (term, is_strict) in _automaton(strict, soft).iter(text):
        first = last - len(term) + 1
        if (first and text[first - 1].isalpha()) or text[last + 1 : last + 2].isalpha():
            continue
        if is_strict:
            n_strict += 1
        else:
            softs.add(term)
    return n_strict, len(softs)


def _longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    found = F.lit(None).cast("struct<verdict:string,site:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):  # the longest is tried first
        site, slash, rest = rule.site.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.site).alias("site"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    rules: Sequence[Rule] = CORPUS_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = 2,
) -> DataFrame:
    """One row per row of ``pages``: the key, host, path, rule (null: none fits),
    verdict (``allow`` or ``block``), strict_hits and soft_hits.

    A null URL, or one without ``://``, has an empty host and path, so no rule
    fits; a null URL has no hits and is allowed. Repeated rows are judged each.
    Other columns are ignored, whatever their names. An empty table gives an
    empty result.
    """
    ship_package(pages.sparkSession)
    terms = tuple(t.lower() for t in strict), tuple(t.lower() for t in soft)

    @F.pandas_udf("strict int, soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(u, *terms) for u in urls], columns=["strict", "soft"])

    address = F.col("url")
    rest = F.when(address.contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).select(
        "key",
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
        hits("url").alias("hits"),
    )
    judged = parts.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules))
    unwanted = (F.col("hits.strict") >= 1) | (F.col("hits.soft") >= min_soft)
    return judged.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("fit.site").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"),
        F.col("hits.soft").alias("soft_hits"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
