"""Extraction jobs over stored pages ``(page_id, url, fetched_at, html)``.

Each job is one ``mapInArrow`` pass: pages are parsed on the executors with the
standard library's ``html.parser`` into a small element tree, and the wanted
fields come back as plain strings (or arrays of structs for repeated parts).
A task holds one tree at a time and hands its rows on in small batches, so its
memory doesn't grow with the table. Typing, defaults and joins then happen in
Spark expressions.

Tree rules: void elements have no children; an end tag closes the nearest open
element with that tag and everything opened inside it (so an unclosed tag closes
at its parent's end); an end tag with no open match is ignored; text inside
``script`` and ``style`` is never text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from corvid.session import ship_package

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr",
}
NON_TEXT_TAGS = {"script", "style"}
#: Characters of html after which the rows found so far are handed on.
HTML_AT_ONCE = 1_000_000


class Element:
    """An element with its attributes and ordered children (elements or text strings).

    Elements don't know their parents: without such cycles, a page's tree is freed at once.
    """

    __slots__ = ("tag", "attrs", "children", "index")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.index: dict[str, list[Element]] | None = None  # set on the document root only

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def matches(self, tag: str | None, cls: str | None) -> bool:
        return (tag is None or self.tag == tag) and (cls is None or cls in self.classes)

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def _candidates(self, tag: str | None):
        # The document root keeps its elements by tag in document order.
        if self.index is not None and tag is not None:
            return self.index.get(tag, [])
        return self.iter()

    def find(self, tag: str | None = None, cls: str | None = None) -> Element | None:
        return next((e for e in self._candidates(tag) if e.matches(tag, cls)), None)

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list[Element]:
        return [e for e in self._candidates(tag) if e.matches(tag, cls)]

    def text_nodes(self, skip: Callable[[Element], bool] | None = None) -> list[str]:
        out: list[str] = []
        waiting: list[Element | str] = [self]  # no recursion: pages may nest without limit
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                out.append(part)
            elif part is self or part.tag not in NON_TEXT_TAGS and not (skip and skip(part)):
                waiting.extend(reversed(part.children))
        return out

    def text(self, skip: Callable[[Element], bool] | None = None) -> str:
        """Text nodes (entities decoded), each trimmed, empty ones dropped, joined by newlines."""
        return "\n".join(t.strip() for t in self.text_nodes(skip) if t.strip())

    def flat_text(self) -> str:
        """All text nodes concatenated as they stand (table cells)."""
        return "".join(self.text_nodes())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.root.index = {}
        self.stack = [self.root]

    def _add(self, tag, attrs) -> Element:
        el = Element(tag, dict(attrs))
        self.stack[-1].children.append(el)
        self.root.index.setdefault(tag, []).append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser hands over one text in pieces around a bare "<" or "&".
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(html: str) -> Element:
    """Parse a page into an element tree (never raises on malformed markup)."""
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _text_of(el: Element | None) -> str | None:
    return None if el is None else el.text()


# --- per-page extractors -------------------------------------------------------


def post_fields(doc: Element) -> dict:
    """Title, body, shown counts, visible comments and related links of a forum post page.

    Counts are returned as text (``None`` when the element is absent) and typed in Spark.
    """
    subject = doc.find("h3", "post_subject")
    title_span = subject.find("span") if subject is not None else None
    view = doc.find("span", "view_count")
    like = doc.find("a", "symph_count")
    reply = doc.find("a", "post_reply")
    comments = []
    for row in doc.find_all("div", "comment_row"):
        if "blocked" in row.classes:
            continue
        symph = row.find("div", "comment_content_symph")
        comments.append({
            "comment_no": len(comments) + 1,
            "content": _text_of(row.find("div", "comment_view")),
            "timestamp_text": _text_of(row.find("span", "timestamp")),
            "like_text": _text_of(symph.find("strong")) if symph is not None and symph.find("strong") is not None else None,
        })
    links = []
    for a in doc.find_all("a", "list_subject"):
        href = a.attrs.get("href")
        if href is None:
            continue
        links.append({"position": len(links) + 1, "text": a.text(), "href": href})
    return {
        "title": _text_of(title_span),
        "content": _text_of(doc.find("div", "post_article")),
        "view_text": _text_of(view.find("strong")) if view is not None and view.find("strong") is not None else None,
        "like_text": _text_of(like.find("strong")) if like is not None and like.find("strong") is not None else None,
        "reply_text": _text_of(reply.find("span")) if reply is not None and reply.find("span") is not None else None,
        "comments": comments,
        "links": links,
    }


def table_grid(table: Element) -> list[list[str]]:
    """Rows of cell texts with row and column spans expanded into repeated cells."""
    grid: list[list[str]] = []
    pending: dict[int, tuple[int, str]] = {}  # column -> (rows left, text)
    for tr in table.find_all("tr"):
        row: list[str] = []
        col = 0
        cells = [c for c in tr.children if isinstance(c, Element) and c.tag in ("td", "th")]
        for cell in cells:
            while col in pending:
                left, txt = pending[col]
                row.append(txt)
                pending[col] = (left - 1, txt)
                if left - 1 == 0:
                    del pending[col]
                col += 1
            txt = cell.flat_text()
            span = _span(cell.attrs.get("colspan"))
            rspan = _span(cell.attrs.get("rowspan"))
            for _ in range(span):
                row.append(txt)
                if rspan > 1:
                    pending[col] = (rspan - 1, txt)
                col += 1
        while col in pending:
            left, txt = pending[col]
            row.append(txt)
            pending[col] = (left - 1, txt)
            if left - 1 == 0:
                del pending[col]
            col += 1
        grid.append(row)
    return grid


def _span(v: str | None) -> int:
    try:
        return max(1, int(v)) if v is not None else 1
    except ValueError:
        return 1


def review_fields(doc: Element) -> dict:
    """Subject name and the non-pinned review rows (number, text without badge, date) of a list page."""
    rows = []
    table = doc.find("table", "review_list")
    if table is not None:
        for tr in table.find_all("tr"):
            if "best" in tr.classes:
                continue
            no, txt, date = tr.find("td", "no"), tr.find("td", "text"), tr.find("td", "date")
            rows.append({
                "no_text": _text_of(no),
                "text": txt.text(skip=lambda e: e.matches("span", "badge")) if txt is not None else None,
                "date_text": _text_of(date),
            })
    return {"subject": _text_of(doc.find("h2", "subject_name")), "rows": rows}


def listing_fields(doc: Element) -> list[dict]:
    """Search-listing items: post id, link, shown time, shown views and comment count text.

    Pinned notices aren't posts. A page past the last result has no active page number;
    what it still shows is left out.
    """
    out = []
    if not any(a.matches("a", "active") for a in doc.find_all("a", "board-nav-page")):
        return out
    for item in doc.find_all("div", "jirum"):
        a = item.find("a", "subject_fixed")
        out.append({
            "post_id": item.attrs.get("data-board-sn"),
            "href": a.attrs.get("href") if a is not None else None,
            "time_text": _text_of(item.find("span", "timestamp")),
            "view_text": _text_of(item.find("span", "hit")),
            "reply_text": _text_of(item.find("span", "rSymph05")),
        })
    return out


# --- Spark jobs ----------------------------------------------------------------

COMMENT = T.StructType([
    T.StructField("comment_no", T.IntegerType()), T.StructField("content", T.StringType()),
    T.StructField("timestamp_text", T.StringType()), T.StructField("like_text", T.StringType()),
])
LINK = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("href", T.StringType()),
])
POST_FIELDS = [
    T.StructField("title", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("view_text", T.StringType()), T.StructField("like_text", T.StringType()),
    T.StructField("reply_text", T.StringType()), T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("links", T.ArrayType(LINK)),
]
TABLE_FIELDS = [
    T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType())),
]
REVIEW_FIELDS = [
    T.StructField("subject", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("no_text", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("date_text", T.StringType()),
    ]))),
]
LISTING_FIELDS = [
    T.StructField("item_no", T.IntegerType()), T.StructField("post_id", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("time_text", T.StringType()), T.StructField("view_text", T.StringType()),
    T.StructField("reply_text", T.StringType()),
]


def _arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of an extracted field."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind])
    return pa.int32() if isinstance(kind, T.IntegerType) else pa.string()


def extracted(
    batches: Iterator[pa.RecordBatch],
    keep: list[str],
    extract: Callable[[Element], dict | list[dict]],
    types: dict[str, pa.DataType],
    many: bool,
) -> Iterator[pa.RecordBatch]:
    """The rows of ``map_pages``, handed on whenever ``HTML_AT_ONCE`` characters have been parsed."""
    for batch in batches:
        kept = batch.select(keep)
        found, origin, size = [], [], 0  # rows, the page of each, and characters parsed for them
        for number, page in enumerate(batch.column("html")):
            html = page.as_py() or ""
            got = extract(parse_html(html))
            rows = got if many else [got]
            found += rows
            origin += [number] * len(rows)
            size += len(html)
            if size >= HTML_AT_ONCE or number == batch.num_rows - 1:
                columns = [pa.array([row[name] for row in found], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(
                    [*kept.take(pa.array(origin, pa.int64())).columns, *columns], names=[*keep, *types]
                )
                found, origin, size = [], [], 0


def map_pages(
    pages: DataFrame,
    keep: list[str],
    extract: Callable[[Element], dict | list[dict]],
    fields: list[T.StructField],
    many: bool = False,
) -> DataFrame:
    """Run ``extract`` on the parsed ``html`` of every page, carrying ``keep`` columns along.

    ``extract`` returns one dict per page, or a list of dicts (one output row each)
    when ``many``. Only ``keep`` and ``html`` cross into Python.
    """
    ship_package(pages.sparkSession)
    schema = T.StructType([pages.schema[c] for c in keep] + fields)
    types = {f.name: _arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return extracted(batches, keep, extract, types, many)

    return pages.select(*keep, "html").mapInArrow(run, schema)


def first_table_rows(css_class: str | None) -> Callable[[Element], list[dict]]:
    """Extractor: rows of the first table (with ``css_class`` if given), spans expanded."""

    def extract(doc: Element) -> list[dict]:
        table = doc.find("table", css_class)
        if table is None:
            return []
        return [{"row_no": i, "cells": cells} for i, cells in enumerate(table_grid(table), start=1)]

    return extract


def listing_rows(doc: Element) -> list[dict]:
    return [{"item_no": i, **item} for i, item in enumerate(listing_fields(doc), start=1)]


def extract_posts(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Forum post fields per page (title, body, count texts, comments, links)."""
    return map_pages(pages, keep, post_fields, POST_FIELDS)


def extract_tables(pages: DataFrame, keep: list[str], css_class: str | None = None) -> DataFrame:
    """One row per row of each page's first table (with ``css_class``), row_no from 1."""
    return map_pages(pages, keep, first_table_rows(css_class), TABLE_FIELDS, many=True)


def extract_reviews(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Subject and non-pinned review rows per review list page."""
    return map_pages(pages, keep, review_fields, REVIEW_FIELDS)


def extract_listing(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item of each search-listing page."""
    return map_pages(pages, keep, listing_rows, LISTING_FIELDS, many=True)
