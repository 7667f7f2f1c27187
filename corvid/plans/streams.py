"""Named streaming jobs: each runs its stream to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.plans.forum import THRESHOLD
from corvid.session import run_dir
from corvid.streaming.jobs import dedup_posts, slot_views, track_changes_stream
from corvid.streaming.landing import land_posts
from corvid.streaming.metrics import stream_slot_metrics


def community_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each community post id emitted once across polls of the feed."""
    return dedup_posts(spark, root, run_dir(spark, "community_stream_dedup"))


def forum_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Comments of newly fetched post pages, landed once with their posts and audit rows."""
    return land_posts(spark, root, run_dir(spark, "forum_stream_landing"))[1]


def forum_stream_post_landing(spark: SparkSession, root: str) -> DataFrame:
    """Posts of newly fetched pages, landed once with their comments and audit rows."""
    return land_posts(spark, root, run_dir(spark, "forum_stream_post_landing"))[0]


def forum_stream_slot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Views, posts plus comments, and labels per five-minute slot, from three streams."""
    return stream_slot_metrics(spark, root, run_dir(spark, "forum_stream_slot_metrics"))


def forum_stream_track_changes(spark: SparkSession, root: str, threshold: int = THRESHOLD) -> DataFrame:
    """The change-tracking upsert over observations arriving as a stream."""
    return track_changes_stream(spark, root, run_dir(spark, "forum_stream_track_changes"), threshold)


def forum_stream_slot_views(spark: SparkSession, root: str) -> DataFrame:
    """Views and observations per five-minute slot, late polls included."""
    return slot_views(spark, root, run_dir(spark, "forum_stream_slot_views"))
