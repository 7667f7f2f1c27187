"""Page jobs against an independent regex-based extraction of the same stored pages."""

from __future__ import annotations

import html as htmllib
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from corvid.plans import pages as P
from corvid.sources.tables import read_table

POST = re.compile(r"^https://forum\.example\.net/service/board/park/([0-9]+)$")
REVIEW = re.compile(r"^https://reviews\.example\.com/teacher/([0-9]+)\?page=([0-9]+)$")


def _text(fragment: str | None) -> str | None:
    """Text nodes of a fragment: tags removed, entities decoded, each trimmed, joined by newlines."""
    if fragment is None:
        return None
    fragment = re.sub(r"<script.*?</script>", "", fragment, flags=re.S)
    nodes = [htmllib.unescape(t).strip() for t in re.split(r"<[^>]*>", fragment)]
    return "\n".join(t for t in nodes if t)


def _inner(html: str, open_pattern: str, close: str = "</div>") -> str | None:
    m = re.search(open_pattern, html, flags=re.S)
    if not m:
        return None
    end = html.find(close, m.end())
    return html[m.end():end]


def _int(text: str | None) -> int | None:
    return int(text) if text is not None and re.fullmatch(r"[0-9]+", text) else None


@pytest.fixture(scope="module")
def fetched(spark, sf001):
    return [r.asDict() for r in read_table(spark, sf001, "fetched_pages").collect()]


def _post_pages(fetched):
    return [p for p in fetched if p["http_status"] == 200 and p["html"] is not None and POST.match(p["url"])]


def test_post_details(spark, sf001, fetched):
    views = {r.url: r.view for r in read_table(spark, sf001, "tracker_state").collect()}
    want = []
    for p in _post_pages(fetched):
        h = p["html"]
        title = _text(_inner(h, r'<h3 class="post_subject"><span[^>]*>', "</span>"))
        content = _text(_inner(h, r'<div class="post_article"[^>]*>'))
        view_el = _inner(h, r'<span class="view_count"><strong>', "</strong>")
        like_el = _inner(h, r'<a class="symph_count"><strong>', "</strong>")
        reply_el = _inner(h, r'<a class="post_reply"><span>', "</span>")
        view = _int(_text(view_el)) if view_el is not None else None
        want.append((
            p["page_id"], POST.match(p["url"]).group(1), title, content,
            view if view is not None else views.get(p["url"]),
            0 if like_el is None else _int(_text(like_el)),
            0 if reply_el is None else _int(_text(reply_el)),
        ))
    got = [(r.page_id, r.post_id, r.title, r.content, r.view, r.like, r.comment_count)
           for r in P.forum_post_details(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_post_comments_and_links(spark, sf001, fetched):
    want_c, want_l = [], []
    for p in _post_pages(fetched):
        h = p["html"]
        rows = re.split(r'(?=<div class="comment_row)', h)[1:]
        kept = [r for r in rows if "blocked" not in re.match(r'<div class="([^"]*)"', r).group(1).split()]
        for i, r in enumerate(kept, start=1):
            ts = re.search(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", _text(_inner(r, r'<span class="timestamp">', "</span>")) or "")
            like = _inner(r, r'<div class="comment_content_symph"><strong>', "</strong>")
            want_c.append((p["page_id"], i, _text(_inner(r, r'<div class="comment_view">')),
                           ts.group(0) if ts else None, 0 if like is None else _int(_text(like))))
        anchors = re.findall(r'<a class="list_subject"( href="([^"]*)")?>(.*?)</a>', h, flags=re.S)
        pos = 0
        for has_href, href, text in anchors:
            if not has_href:
                continue
            pos += 1
            url = "https://forum.example.net" + href if href.startswith("/") else href
            want_l.append((p["page_id"], pos, _text(text), url))
    got_c = [(r.page_id, r.comment_no, r.content, r.created_at.strftime("%Y-%m-%d %H:%M:%S") if r.created_at else None, r.like)
             for r in P.forum_post_comments(spark, sf001).collect()]
    assert sorted(got_c, key=str) == sorted(want_c, key=str)
    got_l = [tuple(r) for r in P.forum_related_links(spark, sf001).collect()]
    assert sorted(got_l, key=str) == sorted(want_l, key=str)


def test_review_rows(spark, sf001, fetched):
    latest, subjects = {}, {}
    for p in fetched:
        m = REVIEW.match(p["url"])
        if not (m and p["http_status"] == 200 and p["html"] is not None):
            continue
        teacher, page = int(m.group(1)), int(m.group(2))
        order = (p["fetched_at"], p["page_id"])
        if page == 1 and (teacher not in subjects or order > subjects[teacher][0]):
            subj = _inner(p["html"], r'<h2 class="subject_name">', "</h2>")
            subjects[teacher] = (order, _text(subj))
        for tr in re.findall(r'<tr class="([^"]*)">(.*?)</tr>', p["html"], flags=re.S):
            if "best" in tr[0].split():
                continue
            no = _int(_text(_inner(tr[1], r'<td class="no">', "</td>")))
            text = _inner(tr[1], r'<td class="text">', "</td>")
            text = re.sub(r'<span class="badge">.*?</span>', "", text or "")
            date = _text(_inner(tr[1], r'<td class="date">', "</td>"))
            if no is None:
                continue
            key = (teacher, no)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, _text(text), date)
    want = [(t, n, subjects.get(t, (None, None))[1], txt, d) for (t, n), (_o, txt, d) in latest.items()]
    got = [(r.teacher_id, r["no"], r.subject, r.text, str(r.review_date)) for r in P.review_rows(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _cells(row_html: str) -> list[str]:
    out = []
    for attrs, body in re.findall(r"<t[dh]([^>]*)>(.*?)</t[dh]>", row_html, flags=re.S):
        span = re.search(r'colspan="(\d+)"', attrs)
        text = re.sub(r"\[.*?\]", "", htmllib.unescape(re.sub(r"<[^>]*>", "", body)), flags=re.S).strip(" ")
        out += [text] * (int(span.group(1)) if span else 1)
    return out


def _billions(text: str) -> float | None:
    try:
        return float((Decimal(text.replace(",", "")) / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    except Exception:
        return None


def _year(text: str) -> int | None:
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text.strip()) else None


def test_gdp_table(spark, sf001, fetched):
    def latest(url):
        good = [p for p in fetched if p["url"] == url and p["http_status"] == 200 and p["html"] is not None]
        return max(good, key=lambda p: (p["fetched_at"], p["page_id"]))["html"]

    gdp = latest(P.GDP_URL)
    table = re.search(r'<table class="[^"]*\bwikitable\b[^"]*">(.*?)</table>', gdp, flags=re.S).group(1)
    rows = [_cells(r) for r in re.findall(r"<tr>(.*?)</tr>", table, flags=re.S)][2:]
    rows = [r for r in rows if r[0] != "World"]
    region = re.search(r"<table[^>]*>(.*?)</table>", latest(P.REGION_URL), flags=re.S).group(1)
    continents = {}
    for r in [_cells(r) for r in re.findall(r"<tr>(.*?)</tr>", region, flags=re.S)][1:]:
        continents.setdefault(r[0], r[3])
    def pair(amount: str, year: str) -> tuple:
        a, y = _billions(amount), _year(year)
        return (a, y) if a is not None and y is not None else (None, None)

    want = [
        (i, r[0], *pair(r[1], r[2]), *pair(r[3], r[4]), *pair(r[5], r[6]), continents.get(r[0]))
        for i, r in enumerate(rows, start=1)
    ]
    got = [tuple(r) for r in P.indicator_etl_html(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_review_top_terms(spark, sf001):
    from collections import Counter

    reviews = P.review_rows(spark, sf001).collect()
    per = {}
    for r in reviews:
        if r.text is not None:
            per.setdefault(r.teacher_id, Counter()).update(t for t in re.split(r"[ \t\n\r]+", r.text) if t)
    want = []
    for t, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        want += [(t, i, w, n) for i, (w, n) in enumerate(ranked, start=1)]
    got = [(r.teacher_id, r["rank"], r.word, r.n) for r in P.review_top_terms(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
