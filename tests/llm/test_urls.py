import pytest

from pagetables.llm.urls import Rule, count_terms, judge_urls

URLS = [
    (1, "https://M.Example.org/en/2?x=1", "m.example.org", "/en/2", "org/", "allow"),
    (2, "https://m.example.org/en/1#top", "m.example.org", "/en/1", "example.org/en/1", "block"),
    (3, "http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    (4, "http://example.com", "example.com", "", None, "allow"),
    (5, "http://sub.example.com/de/x?q#f", "sub.example.com", "/de/x", "com/de/", "block"),
    (6, "http://porn.example.net/", "porn.example.net", "/", None, "block"),
    (7, "http://essex.example.net/sextant", "essex.example.net", "/sextant", None, "allow"),
    (8, "http://casino-win.example.net/", "casino-win.example.net", "/", None, "block"),
    (9, "http://casino.example.net/casino", "casino.example.net", "/casino", None, "allow"),
    (10, None, "", "", None, "allow"),
    (11, "no scheme/porn", "", "", None, "block"),
    (11, "no scheme/porn", "", "", None, "block"),
    (12, "", "", "", None, "allow"),
    (13, "http://a?b://c/d", "a", "", None, "allow"),
    (14, "http://É.example.net/" + "y" * 100_000, "É.example.net", "/" + "y" * 100_000, None, "allow"),
]


def test_verdicts(spark):
    # The URLs are made up. The extra columns bear the names of results.
    pages = spark.createDataFrame([(k, u, "x", None) for k, u, *_ in URLS], "page_id bigint, url string, verdict string, hits string")
    found = [tuple(r)[:5] for r in judge_urls(pages).orderBy("page_id").collect()]
    assert found == [(k, host, path, rule, verdict) for k, _, host, path, rule, verdict in URLS]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string")).collect() == []


@pytest.mark.parametrize(
    ("url", "hits"),
    [("http://a.b/bad", (1, 0)), ("http://badly.b/", (0, 0)), ("x-soft.soft/mild", (0, 2)), ("bad bad", (2, 0)), (None, (0, 0))],
)
def test_terms_count_as_words(url, hits):
    assert count_terms(url, ("bad",), ("soft", "mild")) == hits


def test_longest_rule_wins_in_any_order(spark):
    pages = spark.createDataFrame([(1, "http://x.io/a/b")], "page_id bigint, url string")
    for rules in ([Rule("allow", "io/"), Rule("block", "io/a/")], [Rule("block", "io/a/"), Rule("allow", "io/")]):
        assert judge_urls(pages, rules=rules).first().rule == "io/a/"
