"""Sentiment enrichment with a caller-supplied classifier, and per-slot metrics.

The classifier is any Python callable ``request -> reply text``; it runs on the
executors inside ``mapInPandas``, once per post with its comments. Replies are
JSON, possibly inside a Markdown fence, shaped like::

    {"게시글 감정": "positive", "comment_sentiments": [{"내용": "...", "감정": "negative"}]}

(the keys read "post sentiment", "content" and "sentiment"). A reply without a
post label means ``neutral``; a failed call or an unparseable reply leaves every
label NULL and keeps the row. Comment labels attach by position: extra labels are
ignored, missing ones are NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.columns import parse_fenced_json
from corvid.session import ship_package

POST_LABEL_KEY = "게시글 감정"
COMMENTS_KEY = "comment_sentiments"
COMMENT_TEXT_KEY = "내용"
COMMENT_LABEL_KEY = "감정"
LABELS = ["positive", "negative", "neutral"]

REPLY_SCHEMA = T.StructType([
    T.StructField(POST_LABEL_KEY, T.StringType()),
    T.StructField(COMMENTS_KEY, T.ArrayType(T.StructType([
        T.StructField(COMMENT_TEXT_KEY, T.StringType()), T.StructField(COMMENT_LABEL_KEY, T.StringType()),
    ]))),
])


def _ask(classifier: Callable[[dict], str], key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = []
            for rec in pdf.to_dict("records"):
                comments = rec["comments"] if rec["comments"] is not None else []
                request = {
                    "title": rec["title"], "content": rec["content"],
                    "comments": [c["content"] for c in comments],
                }
                try:
                    reply = classifier(request)
                except Exception:
                    reply = None
                replies.append(reply if isinstance(reply, str) else None)
            yield pd.DataFrame({key: pdf[key].tolist(), "reply": replies})

    return run


def zip_labels(items: F.Column, labels: F.Column, fields: list[str], label_field: str,
               out_field: str = "sentiment") -> F.Column:
    """Attach ``labels[i].label_field`` to ``items[i]`` by position; missing labels are NULL."""
    return F.transform(
        items,
        lambda c, i: F.struct(
            *[c[f].alias(f) for f in fields],
            F.try_element_at(labels, i + 1).getField(label_field).alias(out_field),
        ),
    )


def enrich_sentiment(posts: DataFrame, classifier: Callable[[dict], str], key: str = "page_id") -> DataFrame:
    """Posts (``key, title, content, comments``) plus a post ``sentiment`` and comment labels.

    Only the key and the reply text come back from Python (nested comment arrays
    are costly to convert back); the replies are joined to ``posts`` on ``key``, so
    an expensive ``posts`` plan should be checkpointed by the caller. Returns every
    input column, ``sentiment``, ``reply_ok``, and ``comments`` where each comment
    struct gains a ``sentiment`` field.
    """
    ship_package(posts.sparkSession)
    ask_schema = T.StructType([posts.schema[key], T.StructField("reply", T.StringType())])
    replies = posts.select(key, "title", "content", "comments").mapInPandas(_ask(classifier, key), ask_schema)
    return attach_replies(posts, replies, key)


def attach_replies(posts: DataFrame, replies: DataFrame, key: str = "page_id") -> DataFrame:
    """The result of ``enrich_sentiment`` from stored replies (``key, reply``, at most one for each key)."""
    parsed = replies.select(key, parse_fenced_json("reply", REPLY_SCHEMA).alias("_r"))
    joined = posts.join(parsed, key, "left")
    labels = F.col("_r").getField(COMMENTS_KEY)
    comment_fields = [f.name for f in posts.schema["comments"].dataType.elementType.fields]
    post_label = F.when(F.col("_r").isNotNull(), F.coalesce(F.col("_r").getField(POST_LABEL_KEY), F.lit("neutral")))
    others = [c for c in posts.columns if c != "comments"]
    return joined.select(
        *others, post_label.alias("sentiment"), F.col("_r").isNotNull().alias("reply_ok"),
        zip_labels(F.col("comments"), labels, comment_fields, COMMENT_LABEL_KEY).alias("comments"),
    )


def reply_labels(reply: F.Column, comments: F.Column) -> F.Column:
    """The labels that a stored reply gives to a post with so many comments, as ``attach_replies`` does; NULL if it can't be read."""
    parsed = parse_fenced_json(reply, REPLY_SCHEMA)
    post = F.array(F.coalesce(parsed.getField(POST_LABEL_KEY), F.lit("neutral")))
    others = F.coalesce(parsed.getField(COMMENTS_KEY).getField(COMMENT_LABEL_KEY), F.array().cast("array<string>"))
    return F.when(parsed.isNotNull(), F.concat(post, F.slice(others, F.lit(1), comments)))


def slot_metrics(views: DataFrame, labelled: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per time slot: total views, posts plus comments, and positive/negative/neutral counts.

    ``views`` has ``(checked_at, view)`` rows (polled listing observations);
    ``labelled`` has ``(checked_at, sentiment)`` rows, one per post or comment
    fetched. Both are aggregated per tumbling window and full-joined on the slot.
    """
    v = views.groupBy(F.window("checked_at", width).start.alias("slot")).agg(
        F.sum("view").alias("total_views")
    )
    s = labelled.groupBy(F.window("checked_at", width).start.alias("slot")).agg(
        F.count(F.lit(1)).alias("total_posts_comments"),
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS],
    )
    j = v.join(s, "slot", "full")
    return j.select(
        F.col("slot").alias("checked_at"),
        F.coalesce("total_views", F.lit(0)).alias("total_views"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["total_posts_comments", *LABELS]],
    )
