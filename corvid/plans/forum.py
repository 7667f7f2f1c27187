"""Forum monitoring jobs: change tracking and the detail pipeline.

The detail job writes its outputs first and the tracker state last, so a failed
write never acknowledges posts that did not land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.columns import keyword_partition_key, keyword_value
from corvid.operators.html import extract_posts
from corvid.operators.quality import validate_observations
from corvid.operators.tracking import track_changes
from corvid.operators.windows import latest_per_key
from corvid.plans.common import load
from corvid.plans.pages import apply_fetches, listing_observations, post_comments, post_details, post_pages
from corvid.session import run_dir, ship_package
from corvid.sources.sinks import sink_audit, sink_parquet, sink_partitioned

THRESHOLD = 100
PLATFORM = "forum"

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()
PARTITIONS = ["date", "hour", "minute", "keywords_key"]
POST_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("platform", _S), ("title", _S), ("post_id", _S), ("url", _S), ("content", _S), ("view", _L),
        ("created_at", _TS), ("like", _L), ("dislike", _L), ("comment_count", _L), ("keywords", _S),
        ("sentiment", _S), ("checked_at", _TS),
        ("date", _S), ("hour", _S), ("minute", _S), ("keywords_key", _S),
    ]
])
COMMENT_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("created_at", _TS), ("content", _S), ("like", _L), ("dislike", _L), ("post_id", _S),
        ("sentiment", _S), ("checked_at", _TS), ("comment_no", T.IntegerType()),
        ("date", _S), ("hour", _S), ("minute", _S), ("keywords_key", _S),
    ]
])


def time_partitions(ts: str) -> list[F.Column]:
    """Date, hour and minute partition values of a poll time."""
    return [
        F.to_date(ts).cast("string").alias("date"),
        F.lpad(F.hour(ts).cast("string"), 2, "0").alias("hour"),
        F.lpad(F.minute(ts).cast("string"), 2, "0").alias("minute"),
    ]


def track(spark: SparkSession, root: str, threshold: int = THRESHOLD) -> DataFrame:
    """Merge observations into the tracker state; quarantine rejected observations.

    The new state is written as a fresh snapshot and returned from storage.
    """
    state, obs = load(spark, root, "tracker_state", "forum_observations")
    out = run_dir(spark, "forum_track_changes")
    sink_parquet(validate_observations(obs).filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return sink_parquet(track_changes(state, obs, threshold), f"{out}/state")


def search_etl(spark: SparkSession, root: str, threshold: int = THRESHOLD) -> DataFrame:
    """Merge the stored listing pages into the tracker state; return the posts whose details are due."""
    state, pages = load(spark, root, "tracker_state", "listing_pages")
    out = run_dir(spark, "forum_search_etl")
    obs = sink_parquet(listing_observations(spark, pages).drop("view"), f"{out}/observations")
    sink_parquet(validate_observations(obs).filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    following = sink_parquet(track_changes(state, obs, threshold), f"{out}/state")
    return following.filter(~F.col("status").eqNullSafe("UNCHANGED")).drop("id")


def latest_post_pages(pages: DataFrame, state: DataFrame) -> DataFrame:
    """The latest successful post page of each tracked url (chosen on metadata only)."""
    cands = post_pages(pages).select("url", "fetched_at", "page_id").join(state.select("url"), "url", "left_semi")
    latest = latest_per_key(cands, ["url"], ["fetched_at", "page_id"], ["page_id"])
    return post_pages(pages).join(latest.select("page_id"), "page_id", "left_semi")


def detail_etl(spark: SparkSession, root: str) -> DataFrame:
    """Parse the latest page of each tracked post, land posts and comments, audit, update state.

    Posts and comments are Parquet partitioned by date, hour and minute of
    checked_at and the keyword key, in fixed schemas. One audit row is appended per
    written (checked_at, keyword key). The state update (fetch write-back) runs
    only after both writes succeed. Returns the landed posts.
    """
    ship_package(spark)
    state, pages = load(spark, root, "tracker_state", "fetched_pages")
    # Dealt out before parsing: a file of pages may be one split, which one core would parse alone.
    chosen = latest_post_pages(pages, state).repartition("page_id")
    # Parsed once and checkpointed: posts and comments both read it.
    parsed = extract_posts(chosen, ["page_id", "url", "post_id", "fetched_at"]).checkpoint()
    details = post_details(parsed, state)
    tracked = state.select(
        F.col("url").alias("_u"), F.col("post_id").alias("_pid"), F.col("created_at").alias("_created"),
        keyword_value("keywords").alias("_kw"), keyword_partition_key("keywords").alias("keywords_key"),
    )
    posts = details.join(tracked, F.col("url") == F.col("_u"), "inner").select(
        F.lit(PLATFORM).alias("platform"), "title", F.col("_pid").alias("post_id"), "url", "content", "view",
        F.col("_created").alias("created_at"), "like", F.lit(0).cast("bigint").alias("dislike"), "comment_count",
        F.col("_kw").alias("keywords"), F.lit(None).cast("string").alias("sentiment"),
        F.col("fetched_at").alias("checked_at"), *time_partitions("fetched_at"), "keywords_key",
    )
    with_keys = parsed.join(tracked.select("_u", "_pid", "keywords_key"), F.col("url") == F.col("_u"), "inner")
    with_keys = with_keys.drop("post_id").withColumnRenamed("_pid", "post_id")
    comments = post_comments(with_keys, ("keywords_key",)).select(
        "created_at", "content", "like", F.lit(None).cast("bigint").alias("dislike"), "post_id",
        F.lit(None).cast("string").alias("sentiment"), F.col("fetched_at").alias("checked_at"), "comment_no",
        *time_partitions("fetched_at"), "keywords_key",
    )
    out = run_dir(spark, "forum_detail_etl")
    # Each run lands in its own folder, so no existing partition needs preserving.
    landed_posts = sink_partitioned(
        posts, f"{out}/posts", PARTITIONS, POST_SCHEMA, spread=["url"], replace_written_only=False
    )
    landed_comments = sink_partitioned(
        comments, f"{out}/comments", PARTITIONS, COMMENT_SCHEMA, spread=["post_id", "comment_no"],
        replace_written_only=False,
    )
    written = landed_posts.select("checked_at", "keywords_key").unionByName(
        landed_comments.select("checked_at", "keywords_key")
    )
    sink_audit(written, f"{out}/audit", "checked_at", "keywords_key", PLATFORM, f"{out}/posts")
    # The latest good fetch of a tracked url is its latest post page: reuse the parse.
    sink_parquet(apply_fetches(spark, state, pages, parsed), f"{out}/state")
    return landed_posts.select(*[f.name for f in POST_SCHEMA.fields if f.name not in PARTITIONS])
