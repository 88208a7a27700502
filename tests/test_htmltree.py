"""The page tree and its selectors, without Spark."""

import gc
import weakref

import pytest

from pagetables.functions import htmltree as ht


def classes(root, **kw):
    return [el.attrs.get("class") for el in ht.find_all(root, ht.matcher(**kw))]


def test_class_with_space_matches_whole_attribute_only():
    root = ht.parse(
        '<div class="row item">a</div><div class="item row">b</div>'
        '<div class="row item odd">c</div><div class="row  item">d</div>'
    )
    assert classes(root, tag="div", cls="row item") == ["row item"]


def test_one_word_class_matches_any_token_and_substring_search():
    root = ht.parse('<div class="col-xs-4 x">a</div><div class="speed big">b</div><div class="colour">c</div>')
    assert classes(root, tag="div", cls="speed") == ["speed big"]
    assert classes(root, tag="div", cls_contains="col") == ["col-xs-4 x", "colour"]


def test_text_joins_descendants_and_decodes_entities():
    root = ht.parse("<div id=s><a>S&atilde;o &amp; <b>IX</b></a>&lt;x&gt;</div>")
    assert ht.text(ht.find(root, ht.matcher(id="s"))) == "São & IX<x>"


def test_cut_off_final_tag_is_ignored_and_open_elements_close_at_end():
    root = ht.parse('<div id="s"><table><tbody><tr><td>1</td><td> Example <a hre')
    rows = ht.table_body_rows(ht.find(root, ht.matcher(id="s")))
    assert len(rows) == 1
    assert [ht.text(c) for c in ht.element_children(rows[0], "td")] == ["1", " Example "]


def test_implied_end_tags_of_cells_rows_and_paragraphs():
    root = ht.parse("<table><tbody><tr><td>a<td>b<tr><td>c</tbody></table><p>x<div>y</div>")
    rows = ht.table_body_rows(root)
    assert [[ht.text(c) for c in ht.element_children(r, "td")] for r in rows] == [["a", "b"], ["c"]]
    p = ht.find(root, ht.matcher(tag="p"))
    assert ht.text(p) == "x"


def test_stray_and_malformed_end_tags_do_not_break_structure():
    root = ht.parse('<div id="h"><ul><li>x</li</ul></div></span><div id="after">y</div>')
    after = ht.find(root, ht.matcher(id="after"))
    assert after.parent.tag == "#document"
    assert ht.text(after) == "y"


def test_rows_outside_tbody_are_left_out():
    root = ht.parse("<div id=t><table><thead><tr><td>h</td></tr></thead><tbody><tr><td>b</td></tr></tbody></table></div>")
    rows = ht.table_body_rows(ht.find(root, ht.matcher(id="t")))
    assert [ht.text(r) for r in rows] == ["b"]


def test_split_lines_keeps_empty_pieces():
    root = ht.parse("<td id=c>a<br>b<br/></td>")
    assert ",".join(ht.split_lines(ht.find(root, ht.matcher(id="c")))) == "a,b,"
    root = ht.parse('<td id=c><span>a</span><br/><i>b</i></td>')
    assert ht.split_lines(ht.find(root, ht.matcher(id="c"))) == ["a", "b"]


def test_visible_text_skips_script_style_and_comments():
    page = (
        "<html><head><title>T</title><script>var s='Prefixes Originated (v4): 99999';</script>"
        "<style>.a{}</style></head><body><!-- hidden --><div>Prefixes Originated (v4): 12<br>"
        "Prefixes   Originated (v6): 3</div><script>x='</p>'</script><p>end</body></html>"
    )
    text = ht.visible_text(ht.parse(page))
    assert "99999" not in text and "hidden" not in text
    assert text.split("\n") == ["Prefixes Originated (v4): 12", "Prefixes Originated (v6): 3", "end"]


def test_own_text_selector_needs_a_single_text_child():
    root = ht.parse("<div>Value</div><div>Value<b>x</b></div>")
    assert len(ht.find_all(root, ht.matcher(tag="div", own_text="^Value$"))) == 1


def test_deep_nesting_does_not_recurse():
    root = ht.parse("<div>" * 5000 + "x" + "</div>" * 5000)
    assert ht.text(root) == "x"
    assert len(ht.outer_html(root.children[0])) > 5000


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("speed 3 < 5 and more", "speed 3 < 5 and more"),
        ("<p>a</p><div title=\"a>b", "a"),
        ("<p>a</p><div title=\"a<b", "a"),
        ("<div>ok</div><im", "ok"),
        ("<p>x</p><!-- cut <b> c", "x"),
        ("<a title='1>2'>l</a> don't", "l don't"),
        ("<body><b>Count:</b> 12<br>y<noscript> n</noscript></body> tail", "Count: 12\ny n tail"),
    ],
)
def test_only_markup_that_was_cut_off_is_left_out(page, text):
    assert ht.visible_text(ht.parse(page)) == text


def test_a_tree_is_freed_without_the_garbage_collector():
    gc.disable()
    try:
        root = ht.parse("<div><p>a<p>b</div>")
        known = weakref.ref(ht.find(root, ht.matcher(tag="p")))
        assert known() is not None
        del root
        assert known() is None
    finally:
        gc.enable()


def test_plain_and_odd_tags_give_the_same_tree():
    plain = ht.parse('<DIV id="a" data-x="1 &amp; 2"><b class="">x</b></DIV><title>a <b></title>')
    odd = ht.parse("<DIV  id='a' data-x = '1 &amp; 2' ><b class='' >x</b ></DIV ><title >a <b></title >")
    assert ht.outer_html(plain) == ht.outer_html(odd)


def test_plain_reading_goes_on_after_odd_markup():
    # A made-up page with a broken end tag and a single-quoted value between plain tags.
    page = "<!DOCTYPE html><style>p{}</style><ul><li>a &amp; b</li</ul><p class='x'>c</p><!-- d --><b>e</b></div>"
    builder = ht._Builder()
    assert builder.read_plain(page) == len(page)
    root, elements = ht.parse_elements(page)
    assert [e.tag for e in elements] == [e.tag for e in ht.iter_elements(root)] == ["style", "ul", "li", "p", "b"]
    assert ht.visible_text(root).split() == ["a", "&", "b", "c", "e"]
