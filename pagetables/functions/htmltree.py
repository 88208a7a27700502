"""Small element tree over the standard library's HTML tokenizer.

Runs inside Spark tasks (one call per page, from the extraction UDF). It
recovers the malformed markup captured pages carry: void elements, implied end
tags of ``p``, ``li``, ``td``/``th``, ``tr`` and table sections, stray end
tags, raw ``script``/``style`` text, elements left open at the end of the
document and a final tag cut off mid-way. All walks are iterative, so deep
pages cannot exhaust the Python stack.
"""

from __future__ import annotations

import re
import weakref
from html import escape, unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that implicitly close an open <p> (HTML block-level elements).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
        "ol p pre section summary table ul li dd dt"
    ).split()
)
# Elements that hold no text for readers.
HIDDEN = frozenset(("script", "style", "head"))
# Elements that start a new line in rendered text.
BLOCK = CLOSES_P | frozenset(
    "br tr td th li body html tbody thead tfoot caption option".split()
)
NO_TEXT = frozenset(("script", "style", "template"))
# Elements after whose start tag a tokenizer may read markup as text.
_RAW_TEXT = frozenset("script style textarea title iframe noembed noframes noscript xmp plaintext".split())
_WS_RUN = re.compile(r"\s+")
# A tag, comment or declaration, and the quoted values within a tag.
_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
_TAG_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
# Tags in their usual form, which need none of the tokenizer's care for odd ones.
_PLAIN_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z0-9:_-]*="[^"]*")*)>')
_ANY_TAG = re.compile(r"<(/?)[a-zA-Z]")
_PLAIN_ATTR = re.compile(r' ([a-zA-Z][a-zA-Z0-9:_-]*)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
# Text and the plain tag that ends it: an end tag, or a start tag with its attributes.
_PLAIN_STEP = re.compile(r'([^<]*)<(?:/([a-zA-Z][a-zA-Z0-9]*)|([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z0-9:_-]*="[^"]*")*))>')
# What a raw text element holds up to its end tag, if any tokenizer reads it alike.
_PLAIN_RAW = re.compile(r"([^<&]*)</([a-zA-Z][a-zA-Z0-9]*)>")
# Text before a document type or a comment without dashes, which leave nothing in the tree.
_PLAIN_SKIP = re.compile(r"([^<]*)<!(?:[dD][oO][cC][tT][yY][pP][eE] [^<>]*|--[^<>-]+--)>")


class Node:
    """An element: tag name, attribute dict, children (``Node`` or ``str``).

    A node does not keep its parent alive, so a tree is freed as soon as its root is
    let go, and pages do not pile up until the garbage collector runs."""

    __slots__ = ("tag", "attrs", "children", "_parent", "__weakref__")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self._parent = None if parent is None else weakref.ref(parent)

    @property
    def parent(self):
        return None if self._parent is None else self._parent()

    def get(self, name, default=None):
        return self.attrs.get(name, default)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.elements = []  # in document order

    # -- tokens --------------------------------------------------------------
    def read_plain(self, html: str) -> int:
        """Read a page's tags and text from its start, tags in other than the plain form
        by the tokenizer's own methods; returns where the rest begins that needs its
        full care: other markup, raw text, or the text after the last tag."""
        at, step = 0, _PLAIN_STEP.match
        while True:
            plain = step(html, at)
            if plain is None:
                skipped = _PLAIN_SKIP.match(html, at)
                if skipped is None:
                    at, more = self.read_odd_tag(html, at)
                    if more:
                        continue
                    return at
                if skipped[1]:
                    self.handle_data(unescape(skipped[1]))
                at = skipped.end()
                continue
            data, closed, tag, attrs = plain.groups()
            raw = None
            if tag is not None and (tag := tag.lower()) in _RAW_TEXT:
                raw = _PLAIN_RAW.match(html, plain.end())
                if raw is None or raw[2].lower() != tag:
                    return at  # the tokenizer knows where such text ends
            if data:
                self.handle_data(unescape(data) if "&" in data else data)
            at = plain.end()
            if closed is not None:
                self.handle_endtag(closed.lower())
                continue
            found = _PLAIN_ATTR.findall(attrs) if attrs else ()
            self.handle_starttag(tag, [(name.lower(), unescape(value) if "&" in value else value) for name, value in found])
            if raw is not None:
                if raw[1]:
                    self.handle_data(raw[1])
                self.handle_endtag(tag)
                at = raw.end()

    def read_odd_tag(self, html: str, at: int) -> tuple[int, bool]:
        """Read the text up to the next tag and that tag, whatever its form; returns where
        reading stopped and whether plain reading may go on there."""
        start = html.find("<", at)
        odd = _ANY_TAG.match(html, start) if start >= 0 else None
        if odd is None:
            return at, False
        if start > at:
            self.handle_data(unescape(html[at:start]))
        self.rawdata = html
        end = self.parse_endtag(start) if odd[1] else self.parse_starttag(start)
        self.rawdata = ""
        return (start, False) if end < 0 else (end, self.cdata_elem is None)

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        tag, attrs = plain[1].lower(), plain[2]
        if tag in _RAW_TEXT:
            return super().parse_starttag(i)
        self.lasttag = tag
        found = _PLAIN_ATTR.findall(attrs) if attrs else ()
        self.handle_starttag(tag, [(name.lower(), unescape(value) if "&" in value else value) for name, value in found])
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    # -- helpers -------------------------------------------------------------
    def _close_to(self, names, stop=()):
        """Pop up to and including the innermost open element in ``names``,
        unless an element in ``stop`` is met first."""
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in names:
                del stack[i:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_to(("li",), ("ul", "ol", "table"))
        elif tag in ("td", "th"):
            self._close_to(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._close_to(("tr",), ("table", "tbody", "thead", "tfoot"))
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_to(("tbody", "thead", "tfoot"), ("table",))
        elif tag in ("dd", "dt"):
            self._close_to(("dd", "dt"), ("dl",))
        elif tag == "option":
            self._close_to(("option",), ("select",))
        if tag in CLOSES_P:
            self._close_to(("p",), ("table", "td", "th", "button", "caption", "template"))
        parent = self.stack[-1]
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(node)
        self.elements.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag in ("body", "html"):
            return  # what follows them still belongs to the body
        self._close_to((tag,))

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def without_cut_tag(html: str) -> str:
    """The page up to a final tag or comment that was cut off. A ``<`` that
    starts no tag is text, and a ``>`` in a quoted value does not end its tag."""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0:
        html = html[:comment]
    start = html.rfind("<")
    while start >= 0:
        if _MARKUP.match(html, start):
            if _TAG_END.match(html, start + 1):
                return html
            html = html[:start]
        start = html.rfind("<", 0, start)
    return html


def parse(html: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    return parse_elements(html)[0]


def parse_elements(html: str) -> tuple[Node, list]:
    """The tree of :func:`parse` and all its elements in document order."""
    builder = _Builder()
    html = without_cut_tag(html)
    builder.feed(html[builder.read_plain(html) :])
    builder.close()
    return builder.root, builder.elements


# -- traversal ----------------------------------------------------------------
def iter_elements(node: Node):
    """Descendant elements of ``node`` in document order (not ``node`` itself)."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Node):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def text(node: Node) -> str:
    """All descendant text joined with no separator (script/style left out)."""
    if node is None:
        return None
    parts = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag not in NO_TEXT:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


def outer_html(node: Node) -> str:
    """Serialise an element and its subtree."""
    out = []

    def open_tag(n):
        attrs = "".join(f' {k}="{escape(v, quote=True)}"' for k, v in n.attrs.items())
        return f"<{n.tag}{attrs}>"

    out.append(open_tag(node))
    stack = [(node, iter(node.children))]
    while stack:
        parent, it = stack[-1]
        for child in it:
            if isinstance(child, str):
                out.append(child if parent.tag in NO_TEXT else escape(child, quote=False))
            else:
                out.append(open_tag(child))
                if child.tag not in VOID:
                    stack.append((child, iter(child.children)))
                    break
        else:
            stack.pop()
            out.append(f"</{parent.tag}>")
    return "".join(out)


def visible_text(root: Node) -> str:
    """Text as a reader sees it: hidden elements and comments skipped, a new line
    at block elements and ``br``, whitespace runs collapsed within a line."""
    start = next((e for e in iter_elements(root) if e.tag == "body"), root)
    lines, cur = [], []
    stack = [(start, iter(start.children))]
    while stack:
        for child in stack[-1][1]:
            if isinstance(child, str):
                cur.append(child)
            elif child.tag in HIDDEN:
                continue
            else:
                if cur and child.tag in BLOCK:
                    lines.append("".join(cur))
                    cur = []
                stack.append((child, iter(child.children)))
                break
        else:
            if stack.pop()[0].tag in BLOCK and cur:
                lines.append("".join(cur))
                cur = []
    lines.append("".join(cur))
    out = (_WS_RUN.sub(" ", line).strip() for line in lines)
    return "\n".join(line for line in out if line)


# -- selectors ----------------------------------------------------------------
def matcher(tag=None, id=None, cls=None, cls_contains=None, attr=None, own_text=None):
    """Predicate for an element.

    ``cls`` with one word matches any class token; with a space it must equal
    the whole class attribute. ``cls_contains`` is a substring search of the
    class attribute. ``attr`` is a ``(name, value)`` pair. ``own_text`` is a
    regex searched in the text of an element whose only child is one string.
    """
    whole = cls is not None and " " in cls
    own = re.compile(own_text) if own_text is not None else None

    def match(node: Node) -> bool:
        if tag is not None and node.tag != tag:
            return False
        if id is not None and node.attrs.get("id") != id:
            return False
        if cls is not None:
            value = node.attrs.get("class")
            if value is None:
                return False
            if whole:
                if value != cls:
                    return False
            elif cls not in value.split():
                return False
        if cls_contains is not None and cls_contains not in node.attrs.get("class", "\0"):
            return False
        if attr is not None and node.attrs.get(attr[0]) != attr[1]:
            return False
        if own is not None:
            kids = node.children
            if len(kids) != 1 or not isinstance(kids[0], str) or not own.search(kids[0]):
                return False
        return True

    return match


def find(node: Node, match) -> Node:
    """First descendant matching ``match``, or None."""
    if node is None:
        return None
    for el in iter_elements(node):
        if match(el):
            return el
    return None


def find_all(node: Node, match) -> list:
    if node is None:
        return []
    return [el for el in iter_elements(node) if match(el)]


def element_children(node: Node, tag: str) -> list:
    return [c for c in node.children if isinstance(c, Node) and c.tag == tag]


def table_body_rows(section: Node) -> list:
    """``tr`` rows of the first ``tbody`` inside ``section``; [] without either."""
    body = find(section, matcher(tag="tbody"))
    if body is None:
        return []
    return find_all(body, matcher(tag="tr"))


def split_lines(node: Node) -> list:
    """Text of the pieces of ``node`` between ``br`` elements, in order."""
    pieces, cur = [], []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                cur.append(child)
            elif child.tag == "br":
                pieces.append("".join(cur))
                cur = []
            elif child.tag not in NO_TEXT:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    pieces.append("".join(cur))
    return pieces
