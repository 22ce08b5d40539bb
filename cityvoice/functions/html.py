"""A small HTML reader: one pass of ``html.parser`` per page, facts out as JSON.

Markup is not repaired: no end tag is implied, so an unclosed ``li`` holds
everything up to the end tag of an enclosing element; an end tag with no open
element of its name is ignored; void elements hold nothing. Entities are
decoded in text and attribute values. The reader returns only the structure
the page jobs need (title span, infobox rows, links, headings with their next
list, first data table); every rule that picks a field runs later in Spark.
"""

from __future__ import annotations

import json
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice.functions._util import as_col

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TEXT_TAGS = frozenset(["script", "style"])


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag, attrs, parent, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.order = order

    def strings(self):
        """Text fragments of the node and its descendants, in document order."""
        ahead = self.children[::-1]
        while ahead:
            child = ahead.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in SKIPPED_TEXT_TAGS:
                ahead += child.children[::-1]

    def text(self) -> str:
        return "".join(self.strings())

    def joined(self, sep: str) -> str:
        """Fragments stripped, empty ones dropped, joined by ``sep``."""
        return sep.join(s.strip() for s in self.strings() if s.strip())

    def iter(self, tag=None):
        """Descendant elements in document order."""
        ahead = self.children[::-1]
        while ahead:
            child = ahead.pop()
            if isinstance(child, Node):
                if tag is None or child.tag == tag:
                    yield child
                ahead += child.children[::-1]

    def first(self, tag):
        return next(self.iter(tag), None)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None, 0)
        self.stack = [self.root]
        self.count = 0
        self.elements = []

    def handle_starttag(self, tag, attrs):
        self.count += 1
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1], self.count)
        self.stack[-1].children.append(node)
        self.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.count += 1
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1], self.count)
        self.stack[-1].children.append(node)
        self.elements.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> tuple[Node, list[Node]]:
    """The document tree and its elements in document order."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root, builder.elements


def _inside(node: Node, test) -> bool:
    p = node.parent
    while p is not None:
        if test(p):
            return True
        p = p.parent
    return False


def page_facts(
    html: str,
    container_tag: str = "table",
    container_attr: str = "role",
    container_value: str = "presentation",
) -> dict:
    """The structural facts of one page, as plain Python values."""
    root, elements = parse_html(html)
    title = next(
        (e for e in elements if e.tag == "span" and "mw-page-title-main" in e.classes()), None
    )

    def is_container(n: Node) -> bool:
        return n.tag == container_tag and n.attrs.get(container_attr) == container_value

    links = [
        {"title": a.attrs["title"], "href": a.attrs["href"]}
        for a in elements
        if a.tag == "a" and "href" in a.attrs and "title" in a.attrs and _inside(a, is_container)
    ]

    infobox = next(
        (e for e in elements if e.tag == "table" and e.attrs.get("class") == "infobox geography vcard"), None
    )
    rows = []
    if infobox is not None:
        for tr in infobox.iter("tr"):
            th, td = tr.first("th"), tr.first("td")
            rows.append(
                {
                    "text": tr.joined(" "),
                    "th": th.text() if th is not None else None,
                    "td": td.text() if td is not None else None,
                }
            )

    uls = [e for e in elements if e.tag == "ul"]
    sections = []
    for e in elements:
        if e.tag in ("h2", "h3"):
            nxt = next((u for u in uls if u.order > e.order), None)
            items = [li.joined("") for li in nxt.iter("li")] if nxt is not None else []
            sections.append({"tag": e.tag, "text": e.text(), "items": items})

    table = next((e for e in elements if e.tag == "table" and "wikitable" in e.classes()), None)
    wikitable = None
    if table is not None:
        headers = [th.text().strip() for th in table.iter("th")][1:6]
        body = []
        for tr in list(table.iter("tr"))[1:]:
            cells = [td.text().strip() for td in tr.iter("td")]
            if cells:
                body.append(cells)
        wikitable = {"headers": headers, "rows": body}

    return {
        "title": title.text() if title is not None else None,
        "links": links,
        "infobox": rows if infobox is not None else None,
        "sections": sections,
        "wikitable": wikitable,
    }


FACTS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField(
            "links",
            T.ArrayType(T.StructType([T.StructField("title", T.StringType()), T.StructField("href", T.StringType())])),
        ),
        T.StructField(
            "infobox",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("text", T.StringType()),
                        T.StructField("th", T.StringType()),
                        T.StructField("td", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "sections",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("tag", T.StringType()),
                        T.StructField("text", T.StringType()),
                        T.StructField("items", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "wikitable",
            T.StructType(
                [
                    T.StructField("headers", T.ArrayType(T.StringType())),
                    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
                ]
            ),
        ),
    ]
)


def _facts_udf(container: tuple[str, str, str]):
    @F.pandas_udf(T.StringType())
    def facts_json(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: json.dumps(page_facts(h, *container), ensure_ascii=False))

    return facts_json


def html_facts(html, container: tuple[str, str, str] = ("table", "role", "presentation")) -> Column:
    """Struct of page facts (see ``FACTS_SCHEMA``) parsed from an HTML column.

    The parse runs once per page in an Arrow-batched pandas UDF and travels to
    the JVM as JSON text, where ``from_json`` gives it its typed shape.
    """
    return F.from_json(_facts_udf(container)(as_col(html)), FACTS_SCHEMA)
