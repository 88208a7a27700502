import random

from pagetables.llm.lines import drop_boilerplate

NOTICE = "All rights reserved by the made-up publisher."
WIDE = "\t This line stands on   exactly four sites only."
SCHEMA = "doc_id bigint, text string, source string, places string, row string"


def run(spark, rows):
    table = spark.createDataFrame([(k, t, s, "x", "y") for k, t, s in rows], SCHEMA)
    return {(r.doc_id, r.source): r for r in drop_boilerplate(table).collect()}


def test_boilerplate_stays_once(spark):
    rows = [(i, f"own text {i}\n{NOTICE}\n\nend", f"site{i % 6}") for i in range(12)]
    rows += [(20 + i, f"{WIDE}\nrest", f"site{i % 4}") for i in range(40)]
    rows += [(100, NOTICE, "site1"), (101, None, "site1"), (102, "", None), (103, "short\nshort", None)]
    found = run(spark, rows)
    assert len(found) == len(rows)
    assert found[0, "site0"].text == f"own text 0\n{NOTICE}\n\nend"
    assert found[7, "site1"].text == "own text 7\n\nend"
    assert found[7, "site1"].lines_removed == 1
    assert found[7, "site1"].places == "x"
    assert all(found[20 + i, f"site{i % 4}"].text == f"{WIDE}\nrest" for i in range(40))
    assert found[100, "site1"].text == ""
    assert found[101, "site1"].text is None
    assert found[103, None].text == "short\nshort"


def test_null_sites_do_not_count_and_repeats_in_a_text_go(spark):
    rows = [(i, f"{NOTICE}\n{NOTICE}", None if i > 3 else f"s{i}") for i in range(9)]
    assert all(r.lines_removed == 0 for r in run(spark, rows).values())
    found = run(spark, [(i, f"{NOTICE}\n{NOTICE}", f"s{i}") for i in range(9)])
    assert found[0, "s0"].text == NOTICE
    assert found[5, "s5"].text == ""


def test_empty_table(spark):
    assert run(spark, []) == {}


def test_texts_that_share_a_key_or_have_none_keep_their_own_lines(spark):
    own = "This line belongs to one text alone, at place one."
    rows = [(i, f"first {i}\n{NOTICE}", f"site{i}") for i in range(6)]
    rows += [(50, f"top\n{NOTICE}", "siteA"), (50, f"top\n{own}", "siteB"), (None, f"x\n{NOTICE}", "siteC"), (None, f"x\n{own}", "siteD")]
    found = run(spark, rows)
    assert found[0, "site0"].text == f"first 0\n{NOTICE}" or found[None, "siteC"].text == f"x\n{NOTICE}"
    assert sum(NOTICE in r.text for r in found.values()) == 1
    assert found[50, "siteB"].text == f"top\n{own}"
    assert found[None, "siteD"].text == f"x\n{own}"


def test_removal_matches_a_plain_version(spark):
    rng = random.Random(3)
    pool = [f"{'A shared line of some length, number'} {i}" for i in range(40)] + ["tiny", "", "  "]
    rows = [(i, "\n".join(rng.choices(pool[: 5 + i % 40], k=rng.randrange(1, 9))), rng.choice(["a", "b", "c", "d", "e", "f", None])) for i in range(120)]
    sites, first = {}, {}
    for key, text, site in rows:
        for place, line in enumerate(text.split("\n")):
            if len(line) >= 25:
                sites.setdefault(line, set()).add(site)
                first.setdefault(line, (key, place))
    wide = {line for line, at in sites.items() if len(at - {None}) >= 5}
    found = run(spark, rows)
    for key, text, site in rows:
        kept = [line for place, line in enumerate(text.split("\n")) if line not in wide or first[line] == (key, place)]
        assert found[key, site].text == "\n".join(kept)
