"""Discovery of repeated records on pages, without selectors."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetables.functions import htmltree as ht
from pagetables.operators.extract import Extract, Matchers, page_by_page, record_elements, register_by_value

_BODY = ht.matcher(tag="body")


def _step(node: ht.Node) -> str:
    if "id" in node.attrs:
        return f"{node.tag}#{node.attrs['id']}"
    return f"{node.tag}.{node.attrs['class']}" if "class" in node.attrs else node.tag


def repeated_records(html: str | None, spec: tuple[Extract, ...] = (), matchers: Matchers | None = None) -> list[tuple[str, int, int]]:
    """``(path, records, read)`` of every repeated structure in a page's body.

    A path names the elements from the body down, each with its id or class. Elements
    with text that have a sibling of the same path are records. ``read`` counts those
    that an extract of ``spec`` turns into a row, and those inside of such rows. Pages of
    a batch share their ``matchers``."""
    body = ht.find(ht.parse(html), _BODY) if html is not None else None
    if body is None:
        return []
    rows = {id(row) for row in record_elements(body, spec, Matchers() if matchers is None else matchers)}
    # Long paths are written once and then known by their number.
    numbers: dict[str, int] = {_step(body): 0}
    texts, steps = list(numbers), {}

    def path(parent: int, step: str) -> int:
        if (parent, step) not in steps:
            text = f"{texts[parent]}>{step}"
            if text not in numbers:
                numbers[text] = len(texts)
                texts.append(text)
            steps[parent, step] = numbers[text]
        return steps[parent, step]

    # Elements level by level with their parent's place, path and whether rows hold them.
    nodes, parents, paths, read = [body], [-1], [0], [False]
    filled, at = [False], 0
    while at < len(nodes):
        for child in nodes[at].children:
            if isinstance(child, str):
                filled[at] = filled[at] or not child.isspace() and child != ""
            elif child.tag not in ("script", "style"):
                nodes.append(child)
                parents.append(at)
                paths.append(path(paths[at], _step(child)))
                read.append(read[at] or id(child) in rows)
                filled.append(False)
        at += 1
    for place in range(len(nodes) - 1, 0, -1):  # parents stand before their children
        filled[parents[place]] = filled[parents[place]] or filled[place]
    alike = Counter((parents[i], paths[i]) for i in range(1, len(nodes)) if filled[i])
    records, known = Counter(), Counter()
    for place in range(1, len(nodes)):
        if filled[place] and alike[parents[place], paths[place]] > 1:
            records[paths[place]] += 1
            known[paths[place]] += read[place]
    return [(texts[number], count, known[number]) for number, count in records.items()]


def discover(html: Column | str, spec: tuple[Extract, ...]) -> Column:
    """:func:`repeated_records` of a column of pages, as an array of structs."""

    def batch(pages):
        import pyarrow as pa

        kind = pa.list_(pa.struct([("path", pa.string()), ("records", pa.int64()), ("read", pa.int64())]))
        matchers = Matchers()

        def records(page):
            return [dict(zip(("path", "records", "read"), r, strict=True)) for r in repeated_records(page, spec, matchers)]

        return page_by_page(records, pages, kind)

    register_by_value()
    udf = F.arrow_udf(batch, "array<struct<path:string,records:bigint,read:bigint>>")
    return udf(F.col(html) if isinstance(html, str) else html)
