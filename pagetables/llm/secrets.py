"""Secret scan that links the parts of multipart credentials.

Three kinds of span are reported wherever they stand: assignments to a
password-like name, cloud access identifiers and long hexadecimal strings. Three
weaker kinds mean little alone: account names, 40-character mixed keys and
endpoints. They are reported only when a part that completes them lies in the
same scope, which reaches ``reach`` characters around the candidate: an account
name or an endpoint next to a secret, a key next to an identifier or endpoint.

The scan reads each text once, with built-in expressions. Linking is an interval
join of the small span table: both sides are cut into blocks of ``reach``
characters, equal blocks of a document meet, and a semi join keeps candidates
without emitting pairs. A block holds few spans, so no key grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.spans import all_matches, listed, with_positions
from pagetables.session import checkpoint_root

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kinds in the order in which they are listed, with what finds them.
STRONG = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
WEAK = {
    "account": r"""(?i:client_?id|user(?:_?name)?|account|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"(?i:https?|s3|jdbc:[a-z]+|postgres|mysql|redis|mongodb|amqp)://[A-Za-z0-9._~:/@%-]++",
}
KINDS = {**STRONG, **WEAK}
ROLE = {
    "assign": "secret", "hex": "secret", "key": "secret",
    "access": "identifier", "account": "identifier", "endpoint": "endpoint",
}
COMPLETED_BY = {"account": ("secret",), "key": ("identifier", "endpoint"), "endpoint": ("secret",)}

LISTED = "array<struct<start:bigint,place:int,stop:bigint,kind:string>>"


def _kept(kind: str, span: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(span["value"], ASSIGNED, 1)) >= 6
    if kind == "key":  # long words and file paths lack one of the three
        return span["value"].rlike("[0-9]") & span["value"].rlike("[a-z]") & span["value"].rlike("[A-Z]")
    return F.lit(True)


def _scan(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, a row number and the spans of each kind."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    found = rows.select("*", *[all_matches(pattern).alias(f"m_{kind}") for kind, pattern in KINDS.items()])

    def spans(place: int, kind: str) -> Column:
        kept = F.filter(with_positions(f"m_{kind}", KINDS[kind]), lambda s: _kept(kind, s))
        return F.transform(
            kept,
            lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["stop"].alias("stop"), F.lit(kind).alias("kind")),
        ).alias(kind)

    return found.select("row", "id", *[spans(i, kind) for i, kind in enumerate(KINDS)])


def _blocks(start: Column, stop: Column, reach: int) -> Column:
    return F.explode(F.sequence(F.floor(start / reach), F.floor(stop / reach)))


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """The weak spans that a complementary part in reach completes, by row."""
    roles = F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])
    wanted = F.create_map(*[x for k, v in COMPLETED_BY.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    several = found.filter(sum((F.size(k) for k in WEAK), F.lit(0)) > 0).filter(sum((F.size(k) for k in KINDS), F.lit(0)) > 1)
    weak = several.select("row", F.explode(F.concat(*WEAK)).alias("span"))
    weak = weak.select("row", "span", F.explode(wanted[F.col("span.kind")]).alias("role"))
    weak = weak.select("*", _blocks(F.greatest(F.col("span.start") - reach, F.lit(0)), F.col("span.stop") + reach, reach).alias("block"))
    parts = several.select("row", F.explode(F.concat(*KINDS)).alias("part"))
    parts = parts.select("row", roles[F.col("part.kind")].alias("role"), "part", _blocks(F.col("part.start"), F.col("part.stop"), reach).alias("block"))
    gap = F.greatest(F.col("part.start") - F.col("span.stop"), F.col("span.start") - F.col("part.stop"))
    same = (weak.row == parts.row) & (weak.role == parts.role) & (weak.block == parts.block)
    kept = weak.join(parts, same & gap.between(0, reach), "left_semi")
    return kept.groupBy("row").agg(F.collect_set("span").alias("linked"))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """One row per document: key, n_assign, n_access, n_hex, n_linked,
    base_sha256 (of the strong spans) and spans (all of them, as
    ``kind:start:stop`` by start, then kind, comma-joined).

    A null text counts as empty: no spans. Repeated rows are scanned each, and
    overlapping spans of different kinds are all reported. Other columns are
    ignored, whatever their names. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    found = _scan(documents, key, text).checkpoint()  # the texts are read once
    linked = F.coalesce("linked", F.array().cast(LISTED))
    strong = F.array_sort(F.concat(*STRONG))
    return found.join(_linked(found, reach), "row", "left").select(
        F.col("id").alias(key),
        *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in STRONG],
        F.size(linked).cast("bigint").alias("n_linked"),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(strong, linked))).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
