"""The main text of web pages by composite text density.

Every node of a page has a density: its characters for each tag, less where they lie in
links. The node whose children have the largest sum of densities is the core of the
article; tags within a line of text add nothing to a sum. The lowest density on the way from there up to the body is the threshold for
taking further parts of the page. Menus, headers, footers, forms, adverts, notices and
reader comments, told by tag, class or id, are left out throughout. A part that holds nearly
all of the page's text is no such thing, whatever its name: some layouts wrap the whole page in
a form, or name it after its sidebar.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import ship_package
from corvid.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that never hold text of the article.
OUTSIDE = frozenset(
    "head title script style noscript template nav header footer aside button input select option textarea iframe object svg canvas dialog menu".split()
)
#: Last words of the classes, ids and roles of parts that don't belong to the article, unless
#: one of ``DESCRIBES`` makes it a remark on the layout ("has-sidebar").
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside "
    "header masthead footer cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing social related "
    "comment comments reply replies respond disqus complementary contentinfo".split()
)
DESCRIBES = frozenset("has no with without is".split())
#: Names of reader comments, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
#: Share of the text from which on a part is the page itself.
WHOLE_PAGE = 0.9
#: Tags within a line of text; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that end an open paragraph, and those that end an open tag of their own kind.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS_SAME = frozenset("li dt dd tr td th option".split())
_WORDS = re.compile(r"[a-z]+")


class _Node:
    __slots__ = ("tag", "parent", "outside", "doubtful", "chars", "link_chars", "tags", "link_tags", "parts", "density", "total")

    def __init__(self, tag: str, parent: "_Node | None", outside: bool, doubtful: bool = False) -> None:
        self.tag, self.parent, self.outside, self.doubtful = tag, parent, outside, doubtful
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.parts: list[_Node | str] = []
        self.density = self.total = 0.0


def _last_words(attrs: list[tuple[str, str | None]]) -> list[str]:
    """What the classes, ids and roles of a tag call it."""
    names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
    words = [_WORDS.findall(name.lower()) for name in names.split()]
    return [own[-1] for own in words if own and DESCRIBES.isdisjoint(own)]


class _Page(HTMLParser):
    """Reads a page into nodes, in page order; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self.open = _Node("body", None, False)
        self.nodes = [self.body]
        self.unclosed: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close("p", ENDS_PARAGRAPH - {"p"})
        elif tag in ENDS_SAME:
            self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")))
        names = [] if tag in ("main", "article") else _last_words(attrs)
        outside = self.open.outside or tag in OUTSIDE or not COMMENT_WORDS.isdisjoint(names)
        node = _Node(tag, self.open, outside, tag == "form" or not OUTSIDE_WORDS.isdisjoint(names))
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node
            self.unclosed[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, frozenset())

    def _close(self, tag: str, within: frozenset[str]) -> None:
        """Close the nearest open ``tag``, unless one of ``within`` stands before it."""
        if not self.unclosed[tag]:
            return
        node = self.open
        while node.tag != tag:
            if node.tag in within:
                return
            node = node.parent
        while self.open is not node.parent:
            self.unclosed[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_data(self, data: str) -> None:
        if not self.open.outside:
            self.open.parts.append(data)


def _leave_out(page: _Page) -> None:
    """Decide on the doubtful parts: they are outside unless they hold nearly all text."""
    sizes = dict.fromkeys(map(id, page.nodes), 0)
    for node in reversed(page.nodes):
        if not node.outside:
            sizes[id(node)] += sum(len(part) for part in node.parts if isinstance(part, str))
            if node.parent is not None:
                sizes[id(node.parent)] += sizes[id(node)]
    for node in page.nodes[1:]:  # parents first
        part = sizes[id(node)] < WHOLE_PAGE * sizes[id(page.body)]
        node.outside = node.outside or node.parent.outside or node.doubtful and part


def _measure(page: _Page) -> None:
    """Densities of all nodes, from the leaves up."""
    for node in reversed(page.nodes):
        if node.outside:
            continue
        node.chars += sum(len(part) - part.count(" ") for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            for name in ("chars", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
            node.parent.tags += node.tags + 1
    body = page.body
    links = body.link_chars / max(body.chars, 1)
    for node in reversed(page.nodes):
        if node.outside or not node.chars:
            continue
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + links * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * max(math.log(ratio), 0.0) / math.log(max(base, 1.0) + 1)
        if node.parent is not None and node.tag not in INLINE:
            node.parent.total += node.density


def _text(node: _Node) -> str:
    """Text of a node: blocks joined by a space, white space within them as one space."""
    pieces: list[str] = []
    waiting: list[_Node | str] = [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.outside:
            if part.tag in INLINE:
                waiting.extend(reversed(part.parts))
            else:
                waiting.extend([" ", *reversed(part.parts), " "])
    return " ".join("".join(pieces).split())


def main_text(html: str | None) -> str:
    """The article of a page; empty if there is none."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    _leave_out(page)
    _measure(page)
    inside = [node for node in page.nodes if not node.outside and node.chars]
    if not inside:
        return ""
    core = max(inside, key=lambda node: node.total)
    threshold, node, above = core.density, core, set()
    while node.parent is not None:
        node = node.parent
        above.add(id(node))
        threshold = min(threshold, node.density)
    taken: set[int] = {id(core)}
    found = []
    for node in inside:  # in page order, so a parent comes before its parts
        if id(node.parent) in taken:
            taken.add(id(node))
        elif id(node) in taken or node.total > 0 and node.density >= threshold and id(node) not in above:
            taken.add(id(node))
            found.append(node)
    return " ".join(filter(None, map(_text, found)))


def extract_articles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the html of each page by ``text``, its main text.

    It is empty for null, empty and article-less pages. Repeated rows stay, each with its
    text. Other columns are kept, but an input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    others = [name for name in pages.columns if name not in (html_column, "text")]
    rows = pages.select(*others, F.col(html_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages`` with its length."""
    return extract_articles(read_table(spark, root, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
