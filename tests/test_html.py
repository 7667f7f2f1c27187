"""Page extraction on hand-built pages with the quirks real pages have."""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa

from corvid.operators.html import (
    Element, extract_posts, extracted, listing_fields, listing_rows, parse_html, post_fields, review_fields, table_grid,
)
from corvid.plans import pages as P

# Made-up forum page for the test: unclosed span, a blocked comment, an edited
# time, a script holding "</p>", entities, and no like counter.
FORUM_PAGE = """<html><head><script>var s="</p>";</script></head><body>
<h3 class="post_subject"><span> Title &amp; more </span><span class="cat">park</span></h3>
<div class="post_author"><span class="view_count"><strong>1.2 k</strong></span></div>
<a class="post_reply"><span>3</span></a>
<div class="post_article"><p>  first line  </p><p></p><p>second<br/>third</p></div>
<ul class="related"><li><a class="list_subject" href="/service/board/park/7">Other</a></li>
<li><a class="list_subject">no href</a></li><li><a class="list_subject" href="https://x.test/9">Abs</a></li></ul>
<div class="comment">
<div class="comment_row"><span class="timestamp">2025-01-14 12:45:00</span>
<div class="comment_view">hello <span>unclosed</div><div class="comment_content_symph"><strong>24</strong></div></div>
<div class="comment_row blocked"><span class="timestamp">2025-01-15 11:27:00</span><div class="comment_view">hidden</div></div>
<div class="comment_row"><span class="timestamp">2025-01-15 11:27:00 / edited 2025-01-15 11:32:00</span>
<div class="comment_view">bye</div></div>
</div></body></html>"""


def test_post_fields():
    f = post_fields(parse_html(FORUM_PAGE))
    assert f["title"] == "Title & more"
    assert f["content"] == "first line\nsecond\nthird"
    assert (f["view_text"], f["like_text"], f["reply_text"]) == ("1.2 k", None, "3")
    assert [(c["comment_no"], c["content"], c["like_text"]) for c in f["comments"]] == [
        (1, "hello\nunclosed", "24"), (2, "bye", None)
    ]
    assert [(l["position"], l["text"], l["href"]) for l in f["links"]] == [
        (1, "Other", "/service/board/park/7"), (2, "Abs", "https://x.test/9")
    ]


def test_table_grid_spans():
    # Made-up table: a header with row and column spans, then a dash spanning two cells.
    html = """<table class="wikitable"><tr><th rowspan="2">C</th><th colspan="2">A</th></tr>
    <tr><th>v</th><th>y</th></tr><tr><td>X <sup>[1]</sup></td><td colspan="2">—</td></tr></table>"""
    grid = table_grid(parse_html(html).find("table", "wikitable"))
    assert grid == [["C", "A", "A"], ["C", "v", "y"], ["X [1]", "—", "—"]]


def test_review_fields_drop_best_and_badge():
    html = """<h2 class="subject_name"> Prof. X </h2><table class="review_list">
    <tr class="row"><td class="no">1</td><td class="text">good</td><td class="date">2024-01-02</td></tr>
    <tr class="best"><td class="no">BEST</td><td class="text"><span class="badge">BEST</span>top</td><td class="date">2024-01-03</td></tr>
    <tr class="row"><td class="no">2</td><td class="text"><span class="badge">N</span> fine </td><td class="date">2024-01-04</td></tr>
    </table>"""
    f = review_fields(parse_html(html))
    assert f["subject"] == "Prof. X"
    assert [(r["no_text"], r["text"], r["date_text"]) for r in f["rows"]] == [("1", "good", "2024-01-02"), ("2", "fine", "2024-01-04")]


def test_listing_fields():
    html = """<a class="board-nav-page active">1</a><div class="list_item notice" data-board-sn="1"></div>
    <div class="list_item symph_row jirum" data-board-sn="11"><a class="subject_fixed" href="/service/board/park/11">t</a>
    <span class="timestamp">2025-01-01 00:00:00</span><span class="hit">1.2 k</span></div>
    <div class="list_item symph_row jirum" data-board-sn="12"><a class="subject_fixed" href="/service/board/park/12">t</a>
    <span class="timestamp">2025-01-02 00:00:00</span><span class="hit">9</span><span class="rSymph05">4</span></div>"""
    got = listing_fields(parse_html(html))
    assert [(g["post_id"], g["view_text"], g["reply_text"]) for g in got] == [("11", "1.2 k", None), ("12", "9", "4")]
    assert listing_fields(parse_html(html.replace(" active", ""))) == []


def test_a_bare_sign_does_not_part_a_text():
    assert parse_html("<div>3 < 5 &amp; 6<b>x</b></div>").text() == "3 < 5 & 6\nx"


def test_post_jobs_on_spark(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://forum.example.net/service/board/park/5", dt.datetime(2025, 1, 2), 200, FORUM_PAGE),
            (2, "https://forum.example.net/service/board/park/5?x=1", dt.datetime(2025, 1, 2), 200, FORUM_PAGE),
            (3, "https://forum.example.net/service/board/park/6", dt.datetime(2025, 1, 2), 403, "Forbidden"),
            (4, "https://forum.example.net/service/board/park/8", dt.datetime(2025, 1, 3), 200, None),
        ],
        "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    state = spark.createDataFrame(
        [("https://forum.example.net/service/board/park/5", 77)], "url string, view long"
    )
    parsed = P.parsed_posts(spark, pages)
    details = P.post_details(parsed, state).collect()
    assert [(d.page_id, d.post_id, d.view, d.like, d.comment_count) for d in details] == [(1, "5", 77, 0, 3)]
    comments = P.post_comments(parsed).collect()
    assert [(c.comment_no, c.created_at, c.like) for c in comments] == [
        (1, dt.datetime(2025, 1, 14, 12, 45), 24), (2, dt.datetime(2025, 1, 15, 11, 27), 0)
    ]


def test_deeply_nested_pages(spark):
    html = f"<h3 class='post_subject'><span>title</span></h3><div class='post_article'>{'<div>' * 10_000}deep<b> down</b></div>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    row = extract_posts(pages, ["page_id"]).first()
    assert (row.title, row.content) == ("title", "deep\ndown")


def test_page_trees_are_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        before = sum(isinstance(x, Element) for x in gc.get_objects())
        assert post_fields(parse_html(FORUM_PAGE))["title"] == "Title & more"
        assert sum(isinstance(x, Element) for x in gc.get_objects()) == before
    finally:
        gc.enable()


def test_listing_rows_are_handed_on_before_all_pages_are_parsed():
    # Made-up listing pages of about 300,000 characters with two posts each.
    item = "<div class='jirum' data-board-sn='{}'><span class='hit'>7</span></div>"
    html = "<a class='board-nav-page active'>1</a>" + item.format(1) + item.format(2) + " " * 300_000
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(10)), "html": [html] * 9 + [None]})
    types = {"item_no": pa.int32(), "post_id": pa.string(), "view_text": pa.string()}
    parts = list(extracted(iter([pages]), ["page_id"], listing_rows, types, many=True))
    assert [part.num_rows for part in parts] == [8, 8, 2]
    rows = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert rows == [(page, no, str(no), "7") for page in range(9) for no in (1, 2)]
