"""Personal data search: pattern candidates ranked by gradient-boosted trees.

Four kinds are reported wherever they stand: e-mail addresses, IPv4 addresses,
payment card numbers and international phone numbers, each checked for its own
form (octets, Luhn checksum, digit counts). Two looser generators propose more
spans, which may overlap those: ``mail`` (also written-out ``name (at) host``)
and ``number`` (any long group of digits). Boosted trees score the proposals by
their format.

The trees learn from evidence in the corpus. Examples of personal data are the
checked spans, numbers that follow a word such as ``call`` and written-out
addresses that end in a domain. Examples of other data are numbers that follow a
word such as ``order`` or are dates, decimals or too long, and names ``at`` no
domain. A number without evidence is no example, so a form that the checks miss
is learnt from the places where it is announced and found at all others; only
numbers that fail as cards must be announced to be reported. The
score above which a proposal is reported is calibrated on examples that the
trees have not seen: at each score above it, at least ``precision`` of them are
personal data.

Texts are read once by built-in expressions. Training and calibration use every
example: the trees see only the format of a span, so examples of one format are
counted and enter as one weighted row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.llm.spans import all_matches, digits, listed, passes_luhn, with_positions
from pagetables.session import checkpoint_root

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Checked kinds in the order in which they are listed. A run of characters is
# searched from its start or from the end of the last match, which finds the
# same matches as a search from each character and stays linear on long runs.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9.-]{3,}+",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().\-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])",
}
PATTERNS = {**CHECKED, **PROPOSED}

# Words before a number that announce contact or payment data, or other data.
CONTACT_WORDS = r"(?i)\b(?:e-?mail|phone|telephone|call|tel|fax|mobile|cell|contact|card|account|iban|ssn|reach|whatsapp)\b"
OTHER_WORDS = r"(?i)\b(?:order|invoice|item|part|serial|model|version|isbn|issn|doi|page|ref|reference|ticket|build|sku|patent|id)\b"
# Dates and decimals; and more digits than any number of a person has.
OTHER_NUMBERS = r"^(?:[12][0-9]{3}([-./ ]?)[01][0-9]\1[0-3][0-9](?![0-9]).*|[0-9]+\.[0-9]+)$"
MOST_DIGITS = 19
DOMAIN = r"\.[A-Za-z]{2,}[.-]*$"

LISTED = "array<struct<place:int,start:bigint,stop:bigint,kind:string>>"


def _features() -> dict[str, Column]:
    """What the trees see of a proposed span: its format, not the words that announce it."""
    return {
        "length": F.length("value"),
        "digits": F.length(digits(F.col("value"))),
        "groups": F.size(F.split("value", r"[^0-9A-Za-z]+")),
        "dots": F.size(F.split("value", r"\.")),
        "dashes": F.size(F.split("value", "-")),
        "spaces": F.size(F.split("value", " ")),
        "plus": F.col("value").startswith("+"),
        "bracket": F.col("value").contains("("),
        "at": F.col("value").contains("@"),
        "domain": F.col("value").rlike(DOMAIN),
        "after_letter": F.col("before").rlike(r"[A-Za-z]\s*$"),
        "after_digit": F.col("before").rlike(r"[0-9]\s*$"),
    }


def _evidence() -> Column:
    """1 for a proposed span that is personal data, 0 for one that is not, null
    where nothing tells."""
    other = (F.length(digits(F.col("value"))) > MOST_DIGITS) | F.col("value").rlike(OTHER_NUMBERS)
    number = F.when(other, 0).when(F.col("before").rlike(CONTACT_WORDS), 1).when(F.col("before").rlike(OTHER_WORDS), 0)
    return F.when(F.col("known"), 1).when(F.col("kind") == "mail", F.col("value").rlike(DOMAIN).cast("int")).otherwise(number)


def _passes(kind: str, value: Column) -> Column:
    count = F.length(digits(value))
    return {
        "ip": value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"),
        "card": F.when(count.between(13, 19), passes_luhn(value)).otherwise(False),
        "phone": count.between(9, 15),
    }.get(kind, F.lit(True))


def _scan(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, a row number, checked and proposed spans."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    found = rows.select("*", *[all_matches(pattern).alias(f"m_{kind}") for kind, pattern in PATTERNS.items()])

    def checked(place: int, kind: str) -> Column:
        return F.transform(
            F.filter(with_positions(f"m_{kind}", CHECKED[kind]), lambda s: _passes(kind, s["value"])),
            lambda s: F.struct(F.lit(place).alias("place"), s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind")),
        ).alias(kind)

    return found.select(
        "row",
        "id",
        *[checked(i, kind) for i, kind in enumerate(CHECKED)],
        *[with_positions(f"m_{kind}", PROPOSED[kind]).alias(kind) for kind in PROPOSED],
    )


def _proposals(found: DataFrame) -> DataFrame:
    """One row per proposed span with its features, label and fold;
    ``known`` ones overlap a checked span."""
    rows = []
    for place, kind in enumerate(PROPOSED, len(CHECKED)):
        span = found.select("row", F.explode(kind).alias("span"))
        rows.append(span.select("row", F.lit(place).alias("place"), F.lit(kind).alias("kind"), "span.*"))
    checked = found.select("row", F.explode(F.concat(*CHECKED)).alias("span")).select("row", "span.start", "span.stop", F.lit(True).alias("checked"))
    every = rows[0].unionByName(rows[1]).unionByName(checked, allowMissingColumns=True)
    # A span overlaps a checked one that begins before it and reaches into it, or
    # one that begins after it and before its end.
    before, after = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    reach = F.max(F.when(F.col("checked"), F.col("stop"))).over(before)
    next_ = F.min(F.when(F.col("checked"), F.col("start"))).over(after)
    overlaps = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(next_ < F.col("stop"), F.lit(False))
    # A number as long as a card's that is none is only a candidate if announced.
    failed = (F.col("kind") == "number") & F.length(digits(F.col("value"))).between(13, 19) & ~F.col("before").rlike(CONTACT_WORDS)
    every = every.withColumn("known", overlaps).filter("checked is null").filter(F.col("known") | ~failed)
    every = every.withColumn("label", _evidence().cast("double")).withColumn("order", F.xxhash64("value", "before", "row"))
    features = _features()
    inputs = [column.cast("double").alias(name) for name, column in features.items()]
    named = every.select("row", "place", "kind", "start", "stop", "known", "label", "order", F.col("place").cast("double").alias("sort"), *inputs)
    return VectorAssembler(inputCols=["sort", *features], outputCol="features").transform(named).drop("sort", *features)


def _threshold(scored: DataFrame, precision: float) -> float:
    """The lowest score, in hundredths, above which every hundredth has enough
    personal data; above 1 if none has."""
    right = F.sum(F.col("label") * F.col("weight")).alias("right")
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(right, F.sum("weight").alias("all"))
    best = 2.0
    for row in sorted(bins.collect(), key=lambda r: -r.bin):  # at most 101 rows
        if row.right < precision * (row["all"] + 1):  # a handful of examples proves nothing
            break
        best = row.bin / 100
    return best


def _examples(proposals: DataFrame) -> DataFrame:
    """``(features, label, held, weight)``: all labelled proposals, counted by their
    format; ``held`` ones are kept from the trees."""
    held = (F.col("order") % 4 == 0).alias("held")
    return proposals.filter("label is not null").groupBy("features", "label", held).agg(F.count("*").cast("double").alias("weight"))


def _selected(found: DataFrame, precision: float) -> DataFrame | None:
    """Proposals, apart from checked spans, that the trees take for personal
    data; None where the corpus has no examples of both classes."""
    proposals = _proposals(found).checkpoint()
    examples = _examples(proposals).checkpoint()
    learn, held = examples.filter("not held"), examples.filter("held")
    if learn.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(learn)

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("score", vector_to_array("probability")[1])

    least = _threshold(scored(held), precision)
    chosen = scored(proposals.filter("not known and coalesce(label, 1) = 1")).filter(F.col("score") >= least)
    return chosen.groupBy("row").agg(F.collect_set(F.struct("place", "start", "stop", "kind")).alias("added"))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.98) -> DataFrame:
    """One row per document: key, n_email, n_ip, n_card, n_phone, n_added,
    base_sha256 (of the checked spans) and spans (all, as ``kind:start:stop`` by
    kind, then start, comma-joined).

    A null text counts as empty: no spans. Repeated rows are searched each.
    Without examples of both classes to learn from, only checked spans are
    reported. Other columns are ignored, whatever their names. An empty table
    gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    found = _scan(documents, key, text).checkpoint()  # the texts are read once
    added = _selected(found, precision)
    if added is None:
        every = found.withColumn("added", F.array().cast(LISTED))
    else:
        every = found.join(added, "row", "left").withColumn("added", F.coalesce("added", F.array().cast(LISTED)))
    return every.select(
        F.col("id").alias(key),
        *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in CHECKED],
        F.size("added").cast("bigint").alias("n_added"),
        F.sha2(listed(F.concat(*CHECKED)), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(*CHECKED, "added"))).alias("spans"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
