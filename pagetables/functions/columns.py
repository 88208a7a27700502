"""Column functions: text cleaning, dates, counts, keys and address checks.

All of them are built-in Spark expressions (column in, column out), so they run
inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() holds, in code point order:
# tab, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, no-break space, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MISSING = "None"  # how a missing value is written in keys, loads and most CSVs
_MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stringify(col) -> Column:
    """Text of a value; a missing value becomes the text ``None``."""
    return F.coalesce(_c(col).cast("string"), F.lit(MISSING))


def remove_newlines(col) -> Column:
    """Delete every line feed and nothing else; null stays null."""
    return F.replace(_c(col), F.lit("\n"), F.lit(""))


def strip_text(col) -> Column:
    """Strip Unicode whitespace from both ends (``trim`` only removes spaces)."""
    return F.btrim(_c(col), F.lit(UNICODE_WHITESPACE))


def site_origin(url) -> Column:
    """Scheme and host of a URL, e.g. ``https://registry.example.net``."""
    return F.regexp_extract(_c(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def prefix_url(href, origin) -> Column:
    """Origin followed by the href: plain concatenation, null stays null."""
    return F.concat(_c(origin), _c(href))


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def labeled_number(text, label: str) -> Column:
    """Digits right after the first ``<label>: ``: null without the label, empty
    when no digit follows; ``1,234`` gives ``1``."""
    pattern = _quote(label + ": ") + "([0-9]*)"
    return F.get(F.regexp_extract_all(_c(text), F.lit(pattern), 1), 0)


def iso_date_part(col) -> Column:
    """Text before the first ``T`` (no validation, no zone shift)."""
    return F.substring_index(_c(col), "T", 1)


def footer_date(text) -> Column:
    """Whitespace-separated tokens 2 to 4 read as day, English short month and
    year; null when absent, too short or not a real date."""
    tokens = F.regexp_extract_all(_c(text), F.lit(r"(?U)\S+"), 0)
    day_text = F.array_join(F.slice(tokens, 2, 3), " ")
    ok = (F.size(tokens) >= 4) & day_text.rlike(r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$")
    return F.when(ok, F.try_to_date(day_text, "d MMM yyyy"))


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp as ``YYYY-MM-DD``, whatever the session
    time zone."""
    micros = F.unix_micros(_c(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")).cast("string")


def snapshot_name(date_text) -> Column:
    """``2018-07-16`` as ``16_Jul_2018``: the day label of a CSV snapshot."""
    return F.date_format(F.to_date(_c(date_text), "yyyy-MM-dd"), "dd_MMM_yyyy")


def row_key(*cols, sep: str = "") -> Column:
    """Lowercase hex MD5 of the UTF-8 text of the stringified columns joined by
    ``sep``. The default empty separator lets ``(1, 23)`` and ``(12, 3)``
    collide; pass a separator to tell them apart (this changes every key)."""
    return F.md5(F.concat_ws(sep, *[stringify(c) for c in cols]))


def digits_to_long(col) -> Column:
    """A text of ASCII digits only as a number, else null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def asn_of_url(url) -> Column:
    """AS number at the end of a routing report URL (``.../AS<asn>``)."""
    return F.regexp_extract(_c(url), r"AS([0-9]+)$", 1).try_cast("bigint")


def asn_of_peer(peer) -> Column:
    """AS number of a peer link text ``AS<asn>``; null for other forms."""
    c = _c(peer)
    return F.when(c.rlike(r"^AS[0-9]+$"), F.substring(c, 3, 32).try_cast("bigint"))


def speed_gbps(speed) -> Column:
    """Port speed text such as ``10G``, ``1.5T`` or ``100M`` in Gbit/s; other
    text gives null."""
    c = strip_text(speed)
    pattern = r"^([0-9]+(?:\.[0-9]+)?)([GgTtMm])$"
    number = F.regexp_extract(c, pattern, 1).try_cast("double")
    unit = F.upper(F.regexp_extract(c, pattern, 2))
    scaled = (
        F.when(unit == "G", number)
        .when(unit == "T", number * 1000.0)
        .when(unit == "M", number / 1000.0)
    )
    return F.when(c.rlike(pattern), scaled)


_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}$"


def _ipv6_pattern() -> str:
    h = "[0-9A-Fa-f]{1,4}"
    v4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
    forms = [rf"({h}:){{7}}{h}", rf"({h}:){{6}}{v4}"]
    # One '::' standing for at least one group; k groups before it, m after.
    for k in range(0, 8):
        for m in range(0, 8 - k):
            if k + m > 7:
                continue
            left = ":".join([h] * k)
            right = ":".join([h] * m)
            forms.append(f"{left}::{right}")
            if k + m <= 5:
                tail = f"{right}:{v4}" if m else v4
                forms.append(f"{left}::{tail}")
    return "^(" + "|".join(f"({f})" for f in forms) + ")$"


IPV6_PATTERN = _ipv6_pattern()


def valid_ipv4(col) -> Column:
    return _c(col).rlike(IPV4_PATTERN)


def valid_ipv6(col) -> Column:
    return _c(col).rlike(IPV6_PATTERN)


def ipv4_to_long(col) -> Column:
    """Dotted quad as an unsigned 32-bit number (input assumed valid)."""
    parts = F.split(_c(col), r"\.")
    return (
        F.get(parts, 0).cast("bigint") * 16777216
        + F.get(parts, 1).cast("bigint") * 65536
        + F.get(parts, 2).cast("bigint") * 256
        + F.get(parts, 3).cast("bigint")
    )


def _casefold_batch(values):
    import pyarrow as pa

    return pa.array([None if v is None else v.casefold() for v in values.to_pylist()], type=pa.large_string())


def casefold(col) -> Column:
    """Unicode case folding (``ß`` folds to ``ss``), which ``lower`` does not
    do; an Arrow-batched Python helper."""
    from pyspark.sql.types import StringType

    return F.arrow_udf(_casefold_batch, StringType())(_c(col))


def collapse_spaces(col) -> Column:
    """Unicode whitespace runs as one space, ends stripped."""
    return strip_text(F.regexp_replace(_c(col), r"(?U)\s+", " "))
