"""Opinion on the monitored forum, from the stored replies of a sentiment classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.enrich import LABELS, attach_replies, slot_metrics
from corvid.operators.quality import validate_observations
from corvid.operators.windows import latest_per_key
from corvid.plans.common import load
from corvid.plans.pages import parsed_posts, post_pages
from corvid.session import checkpoint_root


def labelled_posts(spark: SparkSession, pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Post pages with ``sentiment`` and labelled comments; labels are NULL where no reply can be read."""
    posts = parsed_posts(spark, pages).select("page_id", "url", "post_id", "fetched_at", "title", "content", "comments")
    return attach_replies(posts, replies.select("page_id", "reply"))


def label_count(label: str) -> Column:
    """How many of a post and its comments carry a label."""
    own = F.coalesce((F.col("sentiment") == label).cast("long"), F.lit(0))
    return own + F.size(F.filter("comments", lambda c: c["sentiment"] == label))


def forum_enrich_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Label every fetched post page and its comments from the stored replies."""
    pages, replies = load(spark, root, "fetched_pages", "classifier_replies")
    return labelled_posts(spark, pages, replies).select("page_id", "post_id", "fetched_at", "title", "sentiment", "reply_ok", "comments")


def forum_slot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per five-minute slot: listing views, posts plus comments fetched, and their labels."""
    obs = validate_observations(load(spark, root, "forum_observations")).filter(F.col("reason").isNull())
    checkpoint_root(spark)
    # Labelled once: posts and their exploded comments both read it.
    labelled = forum_enrich_sentiment(spark, root).checkpoint()
    items = labelled.select(F.col("fetched_at").alias("checked_at"), "sentiment").unionByName(
        labelled.select(F.col("fetched_at").alias("checked_at"), F.explode("comments.sentiment").alias("sentiment"))
    )
    return slot_metrics(obs.select("checked_at", "view"), items)


def forum_keyword_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked keyword and day: posts, comments and how many of both carry each label.

    Of each url only the latest page of a day counts, chosen before any page is parsed. A
    page counts once for each different keyword that its url is tracked under.
    """
    pages, replies, state = load(spark, root, "fetched_pages", "classifier_replies", "tracker_state")
    day = F.to_date("fetched_at").alias("day")
    latest = latest_per_key(post_pages(pages).select("url", day, "fetched_at", "page_id"), ["url", "day"], ["fetched_at", "page_id"], ["page_id"])
    keywords = state.select("url", F.explode(F.array_distinct("keywords")).alias("keyword")).filter(F.col("keyword").isNotNull()).distinct()
    chosen = pages.join(latest.join(keywords.select("url").distinct(), "url", "left_semi").select("page_id"), "page_id", "left_semi")
    counted = labelled_posts(spark, chosen, replies).select(
        "url", day, F.size("comments").cast("long").alias("comments"), *[label_count(label).alias(label) for label in LABELS]
    )
    return counted.join(keywords, "url").groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(name).alias(name) for name in ("comments", *LABELS)]
    )
