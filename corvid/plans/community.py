"""Community activity jobs over posts and comments.

Posts can be fetched more than once, so most jobs start from one canonical row
per post id: the greatest ``created_utc``, then ``num_comments`` (NULL lowest),
then ``community``, then ``title``. That is one ``max(struct)`` partial aggregate:
no window, and a repeated id never gathers in one task before the combine.
Days and months are UTC dates of ``created_utc`` (epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.columns import epoch_to_date, epoch_to_month, like_ascii_ci
from corvid.operators.windows import top_k_per_group
from corvid.plans.common import load
from corvid.session import run_dir
from corvid.sources.sinks import sink_parquet

STORED_BEFORE = 1704067200  # 2024-01-01 00:00:00 UTC as epoch seconds


def canonical_posts(posts: DataFrame) -> DataFrame:
    """One row per post id (see module docstring for the rule)."""
    best = F.max(F.struct("created_utc", "num_comments", "community", "title")).alias("_b")
    return posts.groupBy("id").agg(best).select("id", "_b.community", "_b.title", "_b.created_utc", "_b.num_comments")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return canonical_posts(load(spark, root, "community_posts"))


def posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return _posts(spark, root).groupBy("community", epoch_to_date("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def posts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return (
        _posts(spark, root).groupBy(epoch_to_month("created_utc").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts")).orderBy("month")
    )


def comments_per_day(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Comments per UTC day (replies included) on the first n posts of each community.

    The first-n filter becomes a WindowGroupLimit on both sides of the shuffle, so
    at most n posts per community leave each map task, however hot the community.
    """
    posts = _posts(spark, root)
    comments = load(spark, root, "community_comments")
    first = top_k_per_group(posts, ["community"], [F.col("created_utc").asc(), F.col("id").asc()], n)
    chosen = first.select(F.col("id").alias("post_id"), "community")
    return (
        comments.filter(F.col("created_utc").isNotNull())
        .join(chosen, "post_id", "inner")
        .groupBy("community", epoch_to_date("created_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("comments"))
    )


def comment_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sum, mean (2 dp) and count of comment counts, plus a grand-total row.

    The total row is summed from the monthly rows, so the posts are read once.
    """
    monthly = _posts(spark, root).groupBy(epoch_to_month("created_utc").alias("month")).agg(
        F.coalesce(F.sum("num_comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        F.round(F.avg("num_comments"), 2).alias("mean_comments"),
        F.count("num_comments").alias("posts"),
    )
    total = monthly.agg(
        F.lit("total").alias("month"),
        F.coalesce(F.sum("total_comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        F.lit(None).cast("double").alias("mean_comments"),
        F.lit(None).cast("bigint").alias("posts"),
    )
    return monthly.unionByName(total)


def activity_ratio(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """``(newest - mid) / (mid - oldest)`` over each community's newest ``limit`` posts.

    ``mid`` is the time at ascending index ``n // 2``; NULL below 3 posts or when
    mid equals oldest.
    """
    posts = _posts(spark, root)
    recent = top_k_per_group(posts, ["community"], [F.col("created_utc").desc(), F.col("id").desc()], limit, "rn")
    # rn counts from the newest; ascending index i is n - rn.
    w = Window.partitionBy("community")
    recent = recent.withColumn("_n", F.count(F.lit(1)).over(w))
    per = recent.groupBy("community").agg(
        F.first("_n").alias("n"),
        F.min("created_utc").alias("oldest"),
        F.max("created_utc").alias("newest"),
        F.max(F.when(F.col("rn") == F.col("_n") - F.floor(F.col("_n") / 2), F.col("created_utc"))).alias("mid"),
    )
    ratio = F.when(
        F.col("n") >= 3,
        F.try_divide(F.col("newest") - F.col("mid"), F.col("mid") - F.col("oldest")),
    )
    return per.select("community", F.col("n").cast("bigint").alias("n"), ratio.alias("ratio"))


def capped_count(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    return _posts(spark, root).groupBy("community").agg(
        F.least(F.count(F.lit(1)), F.lit(limit).cast("bigint")).alias("posts")
    )


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``incoming`` whose key is not stored yet, and the next stored set.

    ``incoming`` must already hold one row per key; new keys are appended once.
    """
    new = incoming.join(existing.select(key), key, "left_anti")
    return new, existing.unionByName(new)


def new_posts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Append posts not stored yet and count the newly added posts per month.

    The stored set is the canonical posts created before 2024; the incoming batch
    is every row of the table. The next stored set is written as a side output.
    """
    posts = _posts(spark, root)
    stored = posts.filter(F.col("created_utc") < STORED_BEFORE)
    new, nxt = insert_if_absent(stored, posts, "id")
    sink_parquet(nxt, f"{run_dir(spark, 'community_new_posts')}/stored_posts")
    return new.groupBy(epoch_to_month("created_utc").alias("month")).agg(F.count(F.lit(1)).alias("added"))


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments whose post id matches no post (a foreign-key check; NULL keys pass)."""
    posts, comments = load(spark, root, "community_posts", "community_comments")
    return (
        comments.filter(F.col("post_id").isNotNull())
        .join(posts.select(F.col("id").alias("post_id")).distinct(), "post_id", "left_anti")
        .select("comment_id", "post_id")
    )


def top_posts_resorted(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most commented posts, then re-sorted by creation time (limit, then sort)."""
    top = _posts(spark, root).orderBy(F.col("num_comments").desc_nulls_last(), F.col("id").asc()).limit(k)
    # Both windows run over the k rows kept by the limit.
    by_comments = Window.orderBy(F.col("num_comments").desc_nulls_last(), F.col("id").asc())
    by_time = Window.orderBy(F.col("created_utc").asc(), F.col("id").asc())
    return (
        top.withColumn("comment_rank", F.row_number().over(by_comments))
        .withColumn("time_rank", F.row_number().over(by_time))
        .select("id", "num_comments", "created_utc", "comment_rank", "time_rank")
        .orderBy("time_rank")
    )


def same_time_groups(spark: SparkSession, root: str) -> DataFrame:
    """Seconds at which two or more canonical posts were created, with how many share each.

    The grouped form of "posts created at the same second": its size grows with
    the number of shared seconds, never with the square of a group.
    """
    return (
        _posts(spark, root).groupBy("created_utc").agg(F.count(F.lit(1)).alias("posts"))
        .filter(F.col("posts") >= 2)
    )


def titles_like(spark: SparkSession, root: str, pattern: str = "%pan%") -> DataFrame:
    """Posts per community whose title matches a LIKE pattern, ASCII case ignored."""
    return (
        _posts(spark, root).filter(like_ascii_ci("title", pattern))
        .groupBy("community").agg(F.count(F.lit(1)).alias("posts"))
    )


# Reference SQL (DuckDB).
_CANON_SQL = """
canon AS (
  SELECT id, community, title, created_utc, num_comments FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_utc DESC, num_comments DESC NULLS LAST,
                                 community DESC, title DESC) AS rn
    FROM community_posts) WHERE rn = 1)
"""
_DAY = "CAST(to_timestamp(floor({c})) AT TIME ZONE 'UTC' AS DATE)"
_MONTH = "strftime(to_timestamp(floor({c})) AT TIME ZONE 'UTC', '%Y-%m')"

COMMUNITY_POSTS_PER_DAY_SQL = f"""
WITH {_CANON_SQL}
SELECT community, {_DAY.format(c='created_utc')} AS day, count(*) AS posts FROM canon GROUP BY 1, 2
"""

COMMUNITY_POSTS_PER_MONTH_SQL = f"""
WITH {_CANON_SQL}
SELECT {_MONTH.format(c='created_utc')} AS month, count(*) AS posts FROM canon GROUP BY 1
"""

COMMUNITY_COMMENTS_PER_DAY_SQL = f"""
WITH {_CANON_SQL}, first AS (
  SELECT id, community FROM (
    SELECT *, row_number() OVER (PARTITION BY community ORDER BY created_utc, id) AS rn FROM canon)
  WHERE rn <= 50)
SELECT f.community, {_DAY.format(c='c.created_utc')} AS day, count(*) AS comments
FROM community_comments c JOIN first f ON c.post_id = f.id
WHERE c.created_utc IS NOT NULL GROUP BY 1, 2
"""

COMMUNITY_COMMENT_STATS_MONTHLY_SQL = f"""
WITH {_CANON_SQL}
SELECT {_MONTH.format(c='created_utc')} AS month, coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
       round(avg(num_comments), 2) AS mean_comments, count(num_comments) AS posts
FROM canon GROUP BY 1
UNION ALL
SELECT 'total', coalesce(sum(num_comments), 0)::BIGINT, NULL, NULL FROM canon
"""

COMMUNITY_ACTIVITY_RATIO_SQL = f"""
WITH {_CANON_SQL}, recent AS (
  SELECT community, created_utc, row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, id DESC) AS rn
  FROM canon),
kept AS (SELECT *, count(*) OVER (PARTITION BY community) AS n FROM recent WHERE rn <= 1000),
per AS (
  SELECT community, any_value(n) AS n, min(created_utc) AS oldest, max(created_utc) AS newest,
         max(created_utc) FILTER (WHERE rn = n - n // 2) AS mid
  FROM kept GROUP BY community)
SELECT community, n, CASE WHEN n < 3 OR mid = oldest THEN NULL ELSE (newest - mid) / (mid - oldest) END AS ratio
FROM per
"""

COMMUNITY_CAPPED_COUNT_SQL = f"""
WITH {_CANON_SQL}
SELECT community, least(count(*), 1000) AS posts FROM canon GROUP BY 1
"""

COMMUNITY_NEW_POSTS_MONTHLY_SQL = f"""
WITH {_CANON_SQL}
SELECT {_MONTH.format(c='created_utc')} AS month, count(*) AS added FROM canon
WHERE id NOT IN (SELECT id FROM canon WHERE created_utc < 1704067200) GROUP BY 1
"""

COMMUNITY_ORPHAN_COMMENTS_SQL = """
SELECT comment_id, post_id FROM community_comments c
WHERE post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM community_posts p WHERE p.id = c.post_id)
"""

TOP_POSTS_RESORTED_SQL = f"""
WITH {_CANON_SQL}, top AS (
  SELECT id, num_comments, created_utc,
         row_number() OVER (ORDER BY num_comments DESC NULLS LAST, id) AS comment_rank
  FROM canon ORDER BY num_comments DESC NULLS LAST, id LIMIT 10)
SELECT id, num_comments, created_utc, comment_rank, row_number() OVER (ORDER BY created_utc, id) AS time_rank
FROM top
"""

TITLES_LIKE_SQL = f"""
WITH {_CANON_SQL}
SELECT community, count(*) AS posts FROM canon
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%pan%'
GROUP BY 1
"""

COMMUNITY_SAME_TIME_GROUPS_SQL = f"""
WITH {_CANON_SQL}
SELECT created_utc, count(*) AS posts FROM canon GROUP BY created_utc HAVING count(*) >= 2
"""
