"""Column functions against known values."""

import datetime as dt

from pyspark.sql import functions as F

from pagetables.functions import columns as C


def one(spark, col, schema="s string", value=None):
    return spark.createDataFrame([(value,)], schema).select(col.alias("v")).first()["v"]


def test_row_key_vectors(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "1", "23", "2023-12-31"), ("2024-01-01", "12", "3", "2023-12-31")], "d string, a string, b string, u string"
    )
    keys = [r[0] for r in df.select(C.row_key("d", "a", "b", "u")).collect()]
    assert keys == ["a7f23e653d43edbd0beeed148d6224a0"] * 2
    with_sep = [r[0] for r in df.select(C.row_key("d", "a", "b", "u", sep="|")).collect()]
    assert with_sep[0] != with_sep[1]
    missing = spark.createDataFrame([("2024-01-01", "São IX", "192.0.2.1", None)], "d string, e string, a string, b string")
    assert missing.select(C.row_key("d", "e", "a", "b")).first()[0] == "0ffd053bc10e91a65fd4a6f5fec0648a"


def test_strip_text_removes_all_unicode_whitespace(spark):
    value = "　 \u001c x  y\t\n\u0085"
    assert one(spark, C.strip_text("s"), value=value) == "x  y"
    assert one(spark, C.remove_newlines("s"), value="\n  a\n b ") == "  a b "
    assert one(spark, C.stringify("s"), value=None) == "None"


def test_labeled_number(spark):
    label = "Prefixes Originated (v4)"
    assert one(spark, C.labeled_number("s", label), value="x Prefixes Originated (v4): 1,234 y") == "1"
    assert one(spark, C.labeled_number("s", label), value="Prefixes Originated (v4): none") == ""
    assert one(spark, C.labeled_number("s", label), value="nothing here") is None


def test_footer_date(spark):
    assert one(spark, C.footer_date("s"), value=" Updated 6 Jan 2024 10:00 UTC") == dt.date(2024, 1, 6)
    assert one(spark, C.footer_date("s"), value="Updated 31 Feb 2024 10:00") is None
    assert one(spark, C.footer_date("s"), value="Updated 6 Jan") is None
    assert one(spark, C.footer_date("s"), value=None) is None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),)], "t timestamp")
        utc = df.select(F.to_utc_timestamp("t", "America/Los_Angeles").alias("t"))
        assert utc.select(C.utc_date("t")).first()[0] == "2024-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_speed_and_addresses(spark):
    assert one(spark, C.speed_gbps("s"), value="  400G ") == 400.0
    assert one(spark, C.speed_gbps("s"), value="1.5t") == 1500.0
    assert one(spark, C.speed_gbps("s"), value="100M") == 0.1
    assert one(spark, C.speed_gbps("s"), value="fast") is None
    assert one(spark, C.valid_ipv4("s"), value="192.0.2.255") is True
    assert one(spark, C.valid_ipv4("s"), value="192.0.02.1") is False
    assert one(spark, C.valid_ipv6("s"), value="2001:DB8::1") is True
    assert one(spark, C.valid_ipv6("s"), value="2001:db8:::1") is False


def test_casefold_and_snapshot_name(spark):
    assert one(spark, C.casefold("s"), value="Straße IX") == "strasse ix"
    assert one(spark, C.snapshot_name("s"), value="2018-07-16") == "16_Jul_2018"


def test_capture_status(spark):
    from pagetables.sources.captures import capture_status

    # Made-up page texts: null, blank (no-break space included), cut, closed in upper case.
    values = [None, " \n ", "<html><body>cut", "<HTML><body>x</body></HTML>"]
    df = spark.createDataFrame([(v,) for v in values], "html string")
    assert [r[0] for r in df.select(capture_status("html")).collect()] == ["missing", "missing", "cut", "ok"]
