from pagetables.functions import htmltree as ht
from pagetables.operators.discovery import repeated_records
from pagetables.operators.extract import Matchers, record_elements
from pagetables.plans import datasets as D

PAGE = """<html><head><p>a<p>b</head><body class="main page"><ul id=menu><li>one<li>two<li> <li><script>x</script></ul>
<div id="list-exchanges"><div class="row item header"><b>H</b></div><div class="row item"><i>1</i><i>2</i></div>
<div class="row item"><i>3</i></div></div><div class="note">n</div><!-- <p>c</p><p>d</p> --><div class="note">m"""


def test_repeated_records():
    found = {path: (records, read) for path, records, read in repeated_records(PAGE, D.spec_for(D.REGISTRY_DATASETS))}
    assert found == {
        "body.main page>ul#menu>li": (2, 0),
        "body.main page>div#list-exchanges>div.row item": (2, 2),
        "body.main page>div#list-exchanges>div.row item>i": (2, 2),
        "body.main page>div.note": (2, 0),
    }
    assert repeated_records(None) == repeated_records("") == repeated_records("<p>a<p>b") == []


def test_a_page_is_walked_once_for_all_sections(monkeypatch):
    root, walked = ht.parse(PAGE), []
    walk = ht.iter_elements
    monkeypatch.setattr(ht, "iter_elements", lambda node: walked.append(node is root) or walk(node))
    assert len(record_elements(root, D.spec_for(D.REGISTRY_DATASETS), Matchers())) == 2
    assert sum(walked) == 1
