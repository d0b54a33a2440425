"""Review extraction from stored product pages.

Each page is parsed once, per Arrow batch on the executors, with the standard
library's ``html.parser`` and a small element stack that tolerates unclosed
and stray tags (an end tag closes the nearest open element of that name, or
is ignored). Extraction rules:

* product id -- ``value`` of the first ``input`` whose ``id`` and ``name`` are
  both ``ASIN``; ``""`` when there is none or it has no value;
* blocks -- ``li`` elements whose class attribute is exactly
  ``review aok-relative``;
* per block, the first match of each field, else null: reviewer name (span
  with class token ``a-profile-name``), date (span with class token
  ``review-date``), text (first span of the first div whose class attribute
  is exactly the review-text class list), title (last span of the first
  ``a`` with ``data-hook="review-title"``);
* name, date and text strip every text node and join them with nothing; the
  title joins its text and strips the ends; entities are decoded;
* a text div or title link without a span ends the page's list of reviews.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_CLASS = "review aok-relative"
PAGES_AT_ONCE = 50
TEXT_DIV_CLASS = "a-expander-content reviewText review-text-content a-expander-partial-collapse-content"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

REVIEW_TYPE = pa.struct([("customer_name", pa.string()), ("review_date", pa.string()),
                         ("review_text", pa.string()), ("review_title", pa.string())])
PAGE_TYPE = pa.struct([("asin", pa.string()), ("reviews", pa.list_(REVIEW_TYPE))])
PAGE_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviews", T.ArrayType(T.StructType([
        T.StructField(name, T.StringType())
        for name in ("customer_name", "review_date", "review_text", "review_title")]))),
])


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def walk(self):
        """Descendant elements and strings in document order, however deep they lie."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            yield child
            if isinstance(child, _Node):
                waiting.extend(reversed(child.children))

    def iter(self):
        return (child for child in self.walk() if isinstance(child, _Node))

    def strings(self):
        return (child for child in self.walk() if not isinstance(child, _Node))

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: v for k, v in reversed(attrs)})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: v for k, v in reversed(attrs)}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _stripped_join(node: _Node | None) -> str | None:
    if node is None:
        return None
    return "".join(s.strip() for s in node.strings())


def _first(node: _Node, pred) -> _Node | None:
    return next((n for n in node.iter() if pred(n)), None)


def extract_page(html: str | None) -> dict | None:
    """{asin, reviews} of one page; None for empty html."""
    if not html:
        return None
    root = parse_html(html)
    asin = ""
    product = _first(root, lambda n: n.tag == "input" and n.attrs.get("id") == "ASIN"
                     and n.attrs.get("name") == "ASIN")
    if product is not None and product.attrs.get("value") is not None:
        asin = product.attrs["value"]
    reviews = []
    for block in (n for n in root.iter() if n.tag == "li" and n.attrs.get("class") == BLOCK_CLASS):
        name = _first(block, lambda n: n.tag == "span" and "a-profile-name" in n.classes())
        date = _first(block, lambda n: n.tag == "span" and "review-date" in n.classes())
        text_div = _first(block, lambda n: n.tag == "div" and n.attrs.get("class") == TEXT_DIV_CLASS)
        text = None
        if text_div is not None:
            span = _first(text_div, lambda n: n.tag == "span")
            if span is None:
                break
            text = _stripped_join(span)
        link = _first(block, lambda n: n.tag == "a" and n.attrs.get("data-hook") == "review-title")
        title = None
        if link is not None:
            spans = [n for n in link.iter() if n.tag == "span"]
            if not spans:
                break
            title = "".join(spans[-1].strings()).strip()
        reviews.append({"customer_name": _stripped_join(name), "review_date": _stripped_join(date),
                        "review_text": text, "review_title": title})
    return {"asin": asin, "reviews": reviews}


@F.arrow_udf(PAGE_SCHEMA)
def _extract_pages(html: pa.Array) -> pa.Array:
    # Few pages at a time are Python objects, however many a batch has.
    parts = [pa.array([extract_page(h) for h in html.slice(start, PAGES_AT_ONCE).to_pylist()], type=PAGE_TYPE)
             for start in range(0, len(html), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=PAGE_TYPE)


def extract_pages(html: Column | str) -> Column:
    """struct(asin, reviews) of each page, one parse per page; null for empty html."""
    return _extract_pages(F.col(html) if isinstance(html, str) else html)
