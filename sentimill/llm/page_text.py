"""The main text of web pages, by what the pages of a host agree on.

Every page's containers are scored by the running text they hold. From the best
one the search climbs to the part that holds the whole article, headline and
further sections included. A page then votes for the path of that container, a
digest of the tags and classes down to it without numbers, and the path with most votes on a
host is used for all its pages, with all containers that have it. A single page
with odd scores thus follows its host's layout; a page that lacks the path uses
its own container.
"""

from __future__ import annotations

import hashlib
import html
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle
from sentimill.llm.tokens import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?:script|style|noscript|template|"
    r"textarea|select|svg|iframe|title)\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>", re.S | re.I)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

CONTAINERS = frozenset("html body main article section div table td th aside nav header footer form menu dialog".split())
BLOCKS = CONTAINERS | frozenset("address blockquote dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre tbody tfoot "
                                "thead tr ul head".split())
# Parts of a page that are not its text, by tag and by words in their class, id or role.
ASIDE_TAGS = frozenset("head nav header footer aside form menu dialog button".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                        "header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing "
                        "sidebar social sponsor sponsored subscribe widget".split())


# Tags that are asides wherever they stand and whatever they hold.
FIXED_ASIDES = ASIDE_TAGS - {"header", "form"}


@dataclass
class Container:
    """A part of a page. Its blocks of text are those from ``first`` to before ``last``."""

    path: str
    tag: str = ""
    parent: Container | None = None
    in_article: bool = False
    named_aside: bool = False  # by its tag or the words that name it
    aside: bool = False
    headed: bool = False       # holds a main heading
    first: int = 0
    last: int = 0
    score: float = 0.0


@dataclass
class Page:
    """The containers and blocks of a page, both in page order."""

    containers: list[Container]
    blocks: list[str] = field(default_factory=list)
    owners: list[Container] = field(default_factory=list)  # the closest container of each block

    def texts(self, part: Container) -> list[str]:
        """The blocks of a part that do not stand in an aside."""
        return [self.blocks[k] for k in range(part.first, part.last) if not self.owners[k].aside]


def _labels(attributes: str) -> tuple[str, bool]:
    words = " ".join("".join(found) for found in _LABEL.findall(attributes)).lower()
    names = sorted({re.sub(r"[0-9]+", "", name) for name in words.split()} - {""})
    # "has-sidebar" tells of a part beside this one.
    own = " ".join(name for name in words.split() if not re.match("(has|with|no)[-_]", name))
    return "." + ".".join(names) if names else "", bool(ASIDE_WORDS & set(re.split(r"[^a-z]+", own)))


def _mark_asides(page: Page) -> None:
    """Tell asides from text.

    A form, or a part named like an aside, that holds a main heading wraps the
    article; so does one without which the page would have no text. A header
    inside an article belongs to it.
    """
    def mark(wrappers: bool) -> None:
        for part in page.containers[1:]:
            wraps = part.tag not in FIXED_ASIDES and part.tag != "header" and (part.headed or wrappers)
            part.aside = part.parent.aside or part.named_aside and not wraps

    mark(wrappers=False)
    if all(owner.aside for owner in page.owners):
        mark(wrappers=True)


def parse_page(text: str) -> Page:
    """Cut a page into containers and blocks of text.

    A container's score is the length of the running text that it or its direct
    parts hold, so that the closest container of an article scores best.
    """
    root = Container("")
    page, stack, pieces, at = Page([root]), [root], [], 0

    def end_block(heading: bool = False) -> None:
        block = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if block:
            page.blocks.append(block)
            page.owners.append(stack[-1])
            stack[-1].headed |= heading

    def close(depth: int) -> None:
        while len(stack) > depth:
            done = stack.pop()
            done.last = len(page.blocks)
            if stack:
                stack[-1].headed |= done.headed

    def innermost(*tags: str) -> int:
        return next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag in tags), 0)

    for token in _TOKEN.finditer(text):
        pieces.append(text[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS and tag not in ASIDE_TAGS:
            continue
        end_block(heading=tag == "h1" and bool(token[1]))
        if tag in ("td", "th", "tr") and not token[1]:
            # A cell ends where the next one or the next row begins.
            cell = innermost("td", "th", "table")
            if cell and stack[cell].tag != "table":
                close(cell)
        if tag not in CONTAINERS and tag not in ASIDE_TAGS:
            continue
        if token[1]:
            if depth := innermost(tag):
                close(depth)
        elif not token[3].endswith("/"):
            labels, named = _labels(token[3])
            outer = stack[-1]
            own_header = tag == "header" and outer.in_article
            named = (named and tag not in ("html", "body", "main", "article") or tag in ASIDE_TAGS) and not own_header
            path = hashlib.blake2b(f"{outer.path}>{tag}{labels}".encode(), digest_size=12).hexdigest()
            new = Container(path, tag, outer, outer.in_article or tag in ("article", "main"), named, first=len(page.blocks))
            page.containers.append(new)
            stack.append(new)
    pieces.append(text[at:])
    end_block()
    close(0)

    _mark_asides(page)
    for block, owner in zip(page.blocks, page.owners):
        owner.score += 0 if owner.aside else len(block)
    for part in reversed(page.containers[1:]):
        part.parent.score += 0.9 * part.score
    return page


def whole_article(page: Page) -> Container:
    """The closest container around the best-scored one that holds all text around it.

    An ``article`` or ``main`` with a main heading is complete; what stands beside it is left out.
    """
    whole = holder = max(page.containers, key=lambda c: c.score)
    shown = [0, *itertools.accumulate(not owner.aside for owner in page.owners)]
    while holder.parent and not (holder.headed and holder.tag in ("article", "main")):
        holder = holder.parent
        if shown[holder.last] - shown[holder.first] > shown[whole.last] - shown[whole.first]:
            whole = holder
    return whole


def main_blocks(page: Page, path: str | None) -> list[str]:
    """The text of all containers with the given path, in page order, or else of the page's own article."""
    voted = [text for part in page.containers if part.path == path for text in page.texts(part)]
    return voted or page.texts(whole_article(page))


def host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that most pages of each host vote for; of equals, the least path."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            paths = [whole_article(parse_page(page or "")).path for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url, text and n_chars (code points).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. A null or empty
    page has an empty text. Pages without a host vote together. Repeated rows
    are returned as often as they come.
    """
    source = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host("url").alias("host"))
    paths = settle(host_paths(source), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = ["\n".join(main_blocks(parse_page(page or ""), path))
                     for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                              pa.array(map(len, found), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = source.schema["page_id"].dataType.simpleString()
    return (source.join(paths, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))
