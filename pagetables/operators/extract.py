"""Extraction of sections, records, fields and text from a column of pages.

Every extractor is declared as data (an :class:`Extract`), and any set of them
runs through one scalar Arrow UDF that parses each page once and returns one
struct with a field per extract. Everything after that -- exploding records,
naming cells, cleaning, keys -- is built-in Spark expressions, so the only
Python in a plan is the single ``ArrowEvalPython`` node of the parse.

Only the fields named in the spec are computed and shipped back to the JVM,
which is the column pruning Catalyst cannot do inside a UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions import htmltree as ht


# -- declarative spec ----------------------------------------------------------
@dataclass(frozen=True)
class Sel:
    """Element selector: tag plus id, class token / exact class, or class
    substring (see :func:`htmltree.matcher`)."""

    tag: str | None = None
    id: str | None = None
    cls: str | None = None
    cls_contains: str | None = None
    attr: tuple | None = None
    own_text: str | None = None

    def matcher(self):
        return ht.matcher(
            tag=self.tag,
            id=self.id,
            cls=self.cls,
            cls_contains=self.cls_contains,
            attr=self.attr,
            own_text=self.own_text,
        )


# Record layouts inside a section.
GRID = "grid"  # repeated elements matching ``row``; cells are descendants matching ``cell``
TABLE = "table"  # ``tr`` of the section's first ``tbody``; cells are ``td`` children


@dataclass(frozen=True)
class Field:
    """One value read from a record cell.

    kind: ``text`` (cell text), ``link_text`` / ``link_href`` (first ``a``),
    ``find`` (text of the first descendant matching ``sel``) or ``lines``
    (cell split at ``br`` and joined with ``sep``).
    """

    cell: int
    kind: str = "text"
    sel: Sel | None = None
    sep: str = ","


@dataclass(frozen=True)
class Extract:
    """One output of the page parse.

    kind:
      ``records``  list of records, each a list of field values (null when the
                   section is absent, empty when it has no records). With no
                   ``fields`` each record is the text of all its cells.
      ``count``    number of records (null when the section is absent).
      ``labels``   values of labelled rows, aligned with ``labels``.
      ``section``  struct(found, text, markup) of the first ``section`` match.
      ``has``      whether the section exists.
      ``visible``  the page's visible text.
    """

    name: str
    kind: str
    section: Sel | None = None
    layout: str = TABLE
    row: Sel | None = None
    cell: Sel | None = None
    fields: tuple = ()
    labels: tuple = ()  # (label, Sel of the value element)


def spark_type(ex: Extract) -> T.DataType:
    if ex.kind == "records":
        return T.ArrayType(T.ArrayType(T.StringType()))
    if ex.kind == "labels":
        return T.ArrayType(T.StringType())
    if ex.kind == "section":
        return T.StructType(
            [
                T.StructField("found", T.BooleanType()),
                T.StructField("text", T.StringType()),
                T.StructField("markup", T.StringType()),
            ]
        )
    if ex.kind == "has":
        return T.BooleanType()
    if ex.kind == "count":
        return T.IntegerType()
    if ex.kind == "visible":
        return T.StringType()
    raise ValueError(f"unknown extract kind {ex.kind!r}")


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.large_string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.ArrayType):
        return pa.large_list(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


# Pages whose results are held as Python objects at a time.
PAGES_AT_ONCE = 32


def page_by_page(function, batch: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` of each page's value in ``batch``. Results turn into Arrow data every
    few pages, so a task's memory does not grow with its batch's Python objects."""
    parts = [pa.array([], type=kind)]
    for first in range(0, len(batch), PAGES_AT_ONCE):
        some = batch.slice(first, PAGES_AT_ONCE)
        parts.append(pa.array([function(value.as_py()) for value in some], type=kind))
    return pa.concat_arrays(parts)


# -- per-page evaluation (runs in Python workers) -----------------------------
class Matchers(dict):
    """The predicate of each selector, compiled when it is first asked for."""

    def __missing__(self, sel: Sel):
        self[sel] = sel.matcher()
        return self[sel]


def _rows(section, ex: Extract, matchers: Matchers):
    if ex.layout == GRID:
        return ht.find_all(section, matchers[ex.row])
    return ht.table_body_rows(section)


def record_elements(root, spec: tuple, matchers: Matchers) -> list:
    """The elements that the extracts of ``spec`` read as records or labelled rows."""
    found = []
    elements = list(ht.iter_elements(root))  # walked once for all sections
    for ex in spec:
        if ex.kind not in ("records", "count", "labels"):
            continue
        section = next(filter(matchers[ex.section], elements), None)
        found += ht.find_all(section, matchers[ex.row]) if ex.kind == "labels" else _rows(section, ex, matchers)
    return found


def _records(section, ex: Extract, matchers: Matchers):
    out = []
    for row in _rows(section, ex, matchers):
        if ex.layout == GRID:
            cells = ht.find_all(row, matchers[ex.cell])
        else:
            cells = ht.element_children(row, "td")
        if not ex.fields:
            out.append([ht.text(c) for c in cells])
            continue
        values = []
        for f in ex.fields:
            cell = cells[f.cell] if 0 <= f.cell < len(cells) else None
            values.append(_field(cell, f, matchers))
        out.append(values)
    return out


def _field(cell, f: Field, matchers: Matchers):
    if cell is None:
        return None
    if f.kind == "text":
        return ht.text(cell)
    if f.kind in ("link_text", "link_href"):
        link = ht.find(cell, _A)
        if link is None:
            return None
        return ht.text(link) if f.kind == "link_text" else link.attrs.get("href")
    if f.kind == "find":
        return ht.text(ht.find(cell, matchers[f.sel]))
    if f.kind == "lines":
        return f.sep.join(ht.split_lines(cell))
    raise ValueError(f"unknown field kind {f.kind!r}")


_A = ht.matcher(tag="a")


def _labels(section, ex: Extract, matchers: Matchers):
    rows = ht.find_all(section, matchers[ex.row])
    row_texts = [ht.text(r) for r in rows]
    values = []
    for label, value_sel in ex.labels:
        match = matchers[value_sel]
        value = None
        for row, row_text in zip(rows, row_texts):
            if label in row_text:
                el = ht.find(row, match)
                if el is not None:
                    value = ht.text(el)
                    break
        values.append(value)
    return values


def evaluate(html: str | None, spec: tuple, matchers: Matchers | None = None) -> dict:
    """All extracts of ``spec`` for one page; every value null for null html.
    Pages of a batch share their ``matchers``."""
    matchers = Matchers() if matchers is None else matchers
    if html is None:
        return {ex.name: None for ex in spec}
    root, elements = ht.parse_elements(html)
    found = {}

    def section(sel):
        if sel not in found:
            found[sel] = next(filter(matchers[sel], elements), None)
        return found[sel]

    out = {}
    for ex in spec:
        if ex.kind == "visible":
            out[ex.name] = ht.visible_text(root)
            continue
        sec = section(ex.section)
        if ex.kind == "has":
            out[ex.name] = sec is not None
        elif ex.kind == "section":
            out[ex.name] = (
                {"found": False, "text": None, "markup": None}
                if sec is None
                else {"found": True, "text": ht.text(sec), "markup": ht.outer_html(sec)}
            )
        elif sec is None:
            out[ex.name] = None
        elif ex.kind == "records":
            out[ex.name] = _records(sec, ex, matchers)
        elif ex.kind == "count":
            out[ex.name] = len(_rows(sec, ex, matchers))
        elif ex.kind == "labels":
            out[ex.name] = _labels(sec, ex, matchers)
    return out


# -- Spark side ----------------------------------------------------------------
def register_by_value():
    """Pickle this package by value so Python workers need not import it."""
    import pagetables
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(pagetables)
    except ValueError:
        pass


def parse_column(html: Column | str, spec: tuple) -> Column:
    """A struct column with one field per extract of ``spec``."""
    names = [ex.name for ex in spec]
    if len(set(names)) != len(names):
        raise ValueError("extract names must be unique")
    stype = T.StructType([T.StructField(ex.name, spark_type(ex)) for ex in spec])
    atype = _arrow_type(stype)
    register_by_value()

    def parse_batch(pages: pa.Array) -> pa.Array:
        matchers = Matchers()
        return page_by_page(lambda page: evaluate(page, spec, matchers), pages, atype)

    udf = F.arrow_udf(parse_batch, stype)
    return udf(F.col(html) if isinstance(html, str) else html)


def with_parse(pages: DataFrame, spec: tuple, name: str = "parsed", html: str = "html") -> DataFrame:
    """``pages`` plus the parse struct, with the html column dropped: the page
    text is not carried past the parse, so later shuffles move only results.

    Pages are parsed where they lie. A table stored in fewer splits than the
    cluster has cores can be repartitioned by the caller first."""
    return pages.withColumn(name, parse_column(html, spec)).drop(html)


# -- DataFrame operators -------------------------------------------------------
def _parsed_once(pages: DataFrame, spec: tuple, keep=("page_id",)) -> DataFrame:
    """Parse, drop html, then keep each page_id once (copies are identical, so
    the parse results are too; the shuffle moves results, not pages)."""
    cols = list(dict.fromkeys([*keep, "page_id", "html"]))
    return with_parse(pages.select(*cols), spec).dropDuplicates(["page_id"])


def extract_section(pages: DataFrame, section: Sel, keep=("page_id",)) -> DataFrame:
    """First element matching ``section`` per page: ``found``, ``text``,
    ``markup`` (null when absent). Pages with null html give no row."""
    ex = Extract(name="_section", kind="section", section=section)
    parsed = _parsed_once(pages.filter(F.col("html").isNotNull()), (ex,), keep)
    return parsed.select(
        *keep, *[F.col("parsed._section." + f).alias(f) for f in ("found", "text", "markup")]
    )


def extract_records(pages: DataFrame, ex: Extract, names=None, keep=("page_id",)) -> DataFrame:
    """One row per record of ``ex``, with ``row_pos`` and either one column per
    field (``names``) or the array of cell texts ``cells``."""
    parsed = _parsed_once(pages, (ex,), keep).select(*keep, F.col("parsed." + ex.name).alias("_recs"))
    exploded = parsed.select(*keep, F.posexplode("_recs").alias("row_pos", "_rec")).withColumn(
        "row_pos", F.col("row_pos").cast("int")
    )
    if names is None:
        return exploded.withColumnRenamed("_rec", "cells")
    return exploded.select(
        *keep, "row_pos", *[F.get(F.col("_rec"), i).alias(n) for i, n in enumerate(names)]
    )


def extract_grid_rows(pages: DataFrame, section: Sel, row: Sel, cell: Sel, keep=("page_id",)) -> DataFrame:
    """Repeated ``row`` elements inside ``section``; ``cells`` are the texts of
    their descendants matching ``cell``, by position."""
    ex = Extract(name="_grid", kind="records", section=section, layout=GRID, row=row, cell=cell)
    return extract_records(pages, ex, keep=keep)


def extract_table_rows(pages: DataFrame, section: Sel, keep=("page_id",)) -> DataFrame:
    """``tr`` rows of the first ``tbody`` in ``section``; ``cells`` are the texts
    of their ``td`` children and ``n_cells`` their count."""
    ex = Extract(name="_table", kind="records", section=section, layout=TABLE)
    rows = extract_records(pages, ex, keep=keep)
    return rows.withColumn("n_cells", F.size("cells").cast("int"))


def extract_field(pages: DataFrame, records: Extract, field: Field, name="value", keep=("page_id",)) -> DataFrame:
    """One value per record: ``field`` read from its cell (null when the cell or
    element is absent, empty when present but empty)."""
    ex = Extract(
        name="_field", kind="records", section=records.section, layout=records.layout,
        row=records.row, cell=records.cell, fields=(field,),
    )
    return extract_records(pages, ex, [name], keep=keep)


def extract_link(pages: DataFrame, records: Extract, cell: int, keep=("page_id",)) -> DataFrame:
    """Text and ``href`` of the first link in a record cell; both null without
    one."""
    ex = Extract(
        name="_link", kind="records", section=records.section, layout=records.layout,
        row=records.row, cell=records.cell,
        fields=(Field(cell, "link_text"), Field(cell, "link_href")),
    )
    return extract_records(pages, ex, ["text", "href"], keep=keep)


def extract_cell_lines(pages: DataFrame, records: Extract, cell: int, sep: str = ",", keep=("page_id",)) -> DataFrame:
    """A multi-line cell flattened: pieces between ``br`` elements joined with
    ``sep``, empty pieces kept."""
    return extract_field(pages, records, Field(cell, "lines", sep=sep), keep=keep)


def extract_labeled_fields(pages: DataFrame, section: Sel, row: Sel, fields: tuple, keep=("page_id",)) -> DataFrame:
    """``fields`` maps each label to the text of the first ``row`` that contains
    the label and holds the value element; null when no row qualifies. One row
    per page that has the section."""
    ex = Extract(name="_labels", kind="labels", section=section, row=row, labels=tuple(fields))
    parsed = _parsed_once(pages, (ex,), keep).filter(F.col("parsed._labels").isNotNull())
    labels = F.array(*[F.lit(label) for label, _ in fields])
    return parsed.select(*keep, F.map_from_arrays(labels, F.col("parsed._labels")).alias("fields"))


def extract_visible_text(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """Visible text per page (null for null html)."""
    ex = Extract(name="_visible", kind="visible")
    return _parsed_once(pages, (ex,), keep).select(*keep, F.col("parsed._visible").alias("text"))


def filter_has_section(pages: DataFrame, section: Sel) -> DataFrame:
    """Pages that contain ``section``, with all their columns; each page_id once."""
    ex = Extract(name="_has", kind="has", section=section)
    candidates = pages.filter(F.col("html").isNotNull())
    flagged = candidates.withColumn("_has", parse_column("html", (ex,)).getField("_has"))
    kept = flagged.filter(F.col("_has")).drop("_has")
    return kept.dropDuplicates(["page_id"])
