"""Labels of posts and comments from classifier replies, asked for or stored."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from corvid.operators.enrich import enrich_sentiment
from corvid.plans.common import load
from corvid.plans.sentiment import forum_enrich_sentiment, forum_keyword_sentiment, forum_slot_metrics


FENCE = "`" * 3


def _reply(request):
    # Made-up replies for the test: fenced, bare, broken, raising and short of labels.
    title = request["title"]
    body = {"게시글 감정": "negative", "comment_sentiments": [{"내용": c, "감정": "positive"} for c in request["comments"]]}
    if title == "fenced":
        return f"{FENCE}json\n{json.dumps(body, ensure_ascii=False)}\n{FENCE}"
    if title == "bare-no-label":
        return json.dumps({"comment_sentiments": body["comment_sentiments"]}, ensure_ascii=False)
    if title == "broken":
        return "{not json"
    if title == "short":
        return json.dumps({"게시글 감정": "neutral", "comment_sentiments": body["comment_sentiments"][:1]}, ensure_ascii=False)
    raise RuntimeError("service unavailable")


def test_enrich_sentiment_replies(spark):
    posts = spark.createDataFrame(
        [
            (1, "fenced", "x", [(1, "a"), (2, "b")]),
            (2, "bare-no-label", "x", [(1, "a")]),
            (3, "broken", "x", [(1, "a")]),
            (4, "short", "x", [(1, "a"), (2, "b")]),
            (5, "raise", "x", []),
        ],
        "page_id long, title string, content string, comments array<struct<comment_no:int, content:string>>",
    )
    got = {r["page_id"]: r for r in enrich_sentiment(posts, _reply).collect()}
    assert got[1]["sentiment"] == "negative" and [c["sentiment"] for c in got[1]["comments"]] == ["positive", "positive"]
    assert got[2]["sentiment"] == "neutral" and [c["sentiment"] for c in got[2]["comments"]] == ["positive"]
    assert got[3]["sentiment"] is None and [c["sentiment"] for c in got[3]["comments"]] == [None]
    assert [c["sentiment"] for c in got[4]["comments"]] == ["positive", None]
    assert got[5]["sentiment"] is None and not got[5]["reply_ok"]


def test_sentiment_comes_from_stored_replies(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    replies = {r.page_id: r.reply for r in load(spark, root, "classifier_replies").collect()}
    got = forum_enrich_sentiment(spark, root).collect()
    assert len({r.sentiment for r in got}) == 4  # three labels, and none where no reply can be read
    for row in got:
        text = (replies.get(row.page_id) or "").strip().removeprefix(FENCE + "json").removesuffix(FENCE)
        try:
            reply = json.loads(text)
        except ValueError:
            reply = None
        assert row.sentiment == (reply and reply.get("게시글 감정", "neutral"))
        labels = [c.get("감정") for c in (reply or {}).get("comment_sentiments") or []] + [None] * len(row.comments)
        assert [c.sentiment for c in row.comments] == labels[: len(row.comments)]
    assert sum(r.positive for r in forum_slot_metrics(spark, root).collect()) > 0


def test_keyword_sentiment(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: r for r in load(spark, root, "fetched_pages").select("page_id", "url", "fetched_at").collect()}
    tracked = {r.url: r.keywords for r in load(spark, root, "tracker_state").collect()}
    latest = {}
    for row in forum_enrich_sentiment(spark, root).collect():
        key = pages[row.page_id].url, row.fetched_at.date()
        latest[key] = max(latest.get(key, row), row, key=lambda r: (r.fetched_at, r.page_id))
    want = {}
    for (url, day), row in latest.items():
        for keyword in set(tracked.get(url) or []) - {None}:
            sums = want.setdefault((keyword, day), [0] * 5)
            labels = [row.sentiment, *(c.sentiment for c in row.comments)]
            sums[:] = [x + y for x, y in zip(sums, [1, len(row.comments), *map(labels.count, ("positive", "negative", "neutral"))])]
    got = {(r.keyword, r.day): [r.posts, r.comments, r.positive, r.negative, r.neutral] for r in forum_keyword_sentiment(spark, root).collect()}
    assert got == want and len(want) > 10
