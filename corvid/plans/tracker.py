"""Forum tracker jobs: observations against the tracked-post state, and state maintenance.

State changes are pure functions from one snapshot to the next: each job writes
its new state to a fresh folder under the shared checkpoint folder and never
overwrites the snapshot it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.columns import keyword_value, ntz, percent_encode
from corvid.operators.quality import not_in, validate_observations
from corvid.operators.sequence import assign_ids
from corvid.plans.common import load
from corvid.session import run_dir
from corvid.sources.sinks import sink_parquet
from corvid.sources.tables import SCHEMAS

# Search URL layout of the monitored forum: the prefix before the keyword and the tail after the page.
SEARCH_URL_PREFIX = "https://forum.example.net/service/search?q="
SEARCH_URL_PAGE = "&sort=recency&p="
SEARCH_URL_TAIL = "&boardCd=&isBoard=false"

STATE_COLUMNS = [f.name for f in SCHEMAS["tracker_state"].fields]


def validate(spark: SparkSession, root: str) -> DataFrame:
    """Validated observations with view and reason; valid and rejected rows land apart."""
    checked = validate_observations(load(spark, root, "forum_observations"))
    out = run_dir(spark, "forum_validate_observations")
    valid = sink_parquet(checked.filter(F.col("reason").isNull()), f"{out}/valid")
    rejected = sink_parquet(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return valid.unionByName(rejected)


def pending_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts whose status is anything but exactly ``UNCHANGED``: the detail work list."""
    state = load(spark, root, "tracker_state")
    return state.filter(~F.col("status").eqNullSafe("UNCHANGED")).select(
        "id", "url", "post_id", "status", "view", "comment_count", "checked_at", "keywords"
    )


def claim_batch(state: DataFrame, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """The n CHANGED rows with the earliest checked_at (ties by id), and the next state.

    The batch is a top-n (``TakeOrderedAndProject``), at most n rows, so the
    broadcast that marks it UNCHANGED in the state has a fixed size.
    """
    batch = (
        state.filter(F.col("status") == "CHANGED")
        .orderBy(F.col("checked_at").asc(), F.col("id").asc()).limit(n)
    )
    claimed = F.broadcast(batch.select(F.col("id").alias("_cid")))
    nxt = state.join(claimed, F.col("id") == F.col("_cid"), "left").withColumn(
        "status", F.when(F.col("_cid").isNotNull(), F.lit("UNCHANGED")).otherwise(F.col("status"))
    ).select(*state.columns)
    return batch, nxt


def claim(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    state = load(spark, root, "tracker_state")
    batch, nxt = claim_batch(state, n)
    sink_parquet(nxt, f"{run_dir(spark, 'forum_claim_batch')}/state")
    return batch.select("id", "url", "post_id", "status", "checked_at", "keywords")


def recent_observations(
    spark: SparkSession, root: str, as_of: str = "2025-01-31 00:00:00", days: int = 14
) -> DataFrame:
    """Observations inside the search horizon: ``checked_at >= as_of - days`` (pushed to the scan)."""
    obs = load(spark, root, "forum_observations")
    return obs.filter(F.col("checked_at") >= ntz(as_of) - F.make_dt_interval(F.lit(days)))


def expire(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", days: int = 14) -> DataFrame:
    """Drop tracked posts last checked before the horizon (NULL keeps the row); new snapshot."""
    state = load(spark, root, "tracker_state")
    stale = F.col("checked_at") < ntz(as_of) - F.make_dt_interval(F.lit(days))
    kept = state.filter(~F.coalesce(stale, F.lit(False)))
    return sink_parquet(kept, f"{run_dir(spark, 'tracker_expire')}/state")


def alter_columns(spark: SparkSession, root: str) -> DataFrame:
    """New layout: ``keywords`` as one string, ``view`` renamed ``views``, count narrowed to int.

    The narrowing is an ANSI cast, so a count beyond the int range fails the job
    instead of wrapping.
    """
    state = load(spark, root, "tracker_state")
    altered = state.select(
        "id", "url", "post_id", "status",
        F.col("comment_count").cast("int").alias("comment_count"),
        F.col("view").alias("views"), "created_at", "checked_at",
        keyword_value("keywords").alias("keywords_str"),
    )
    return sink_parquet(altered, f"{run_dir(spark, 'tracker_alter_columns')}/state")


def register_new_urls(spark: SparkSession, root: str) -> DataFrame:
    """Insert observed urls that are not tracked, with defaults and ids after the current maximum.

    New urls are ordered by first checked_at, then url; ids come from a distributed
    range sort (no global window). The new rows are appended to a state snapshot.
    """
    state, obs = load(spark, root, "tracker_state", "forum_observations")
    seen = obs.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("checked_at").alias("first_seen"))
    new = seen.join(state.select("url"), "url", "left_anti")
    start = state.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    rows = assign_ids(new, ["first_seen", "url"], start).select(
        "id", "url", F.lit("CHANGED").alias("status"), "first_seen",
        F.array().cast(T.ArrayType(T.StringType())).alias("keywords"),
    )
    out = run_dir(spark, "tracker_register_new_urls")
    landed = sink_parquet(rows, f"{out}/new_rows")
    appended = state.unionByName(
        landed.select("id", "url", "status", F.col("first_seen").alias("checked_at"), "keywords"),
        allowMissingColumns=True,
    )
    sink_parquet(appended.select(*STATE_COLUMNS), f"{out}/state")
    return landed


def observed_not_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Observed post ids absent from the tracker (NOT IN), with their observation counts.

    Observations are counted per post id first, so the anti join sees one row per id.
    """
    state, obs = load(spark, root, "tracker_state", "forum_observations")
    counts = obs.filter(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("observations")
    )
    return not_in(counts, state, "post_id", "post_id")


def tracked_url_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct urls of the tracker state and the observations (UNION)."""
    state, obs = load(spark, root, "tracker_state", "forum_observations")
    return state.select("url").union(obs.select("url")).distinct()


def observation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Full outer match of tracked and observed urls: in_state, observation count, last check."""
    state, obs = load(spark, root, "tracker_state", "forum_observations")
    per_url = obs.groupBy("url").agg(
        F.count(F.lit(1)).alias("observations"), F.max("checked_at").alias("last_checked")
    )
    tracked = state.select(F.col("url").alias("_surl")).distinct()
    joined = tracked.join(per_url, F.col("_surl") == F.col("url"), "full")
    return joined.select(
        F.coalesce(F.col("_surl"), F.col("url")).alias("url"),
        F.col("_surl").isNotNull().alias("in_state"),
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
        "last_checked",
    )


def keyword_fanout(spark: SparkSession, root: str, pages: int = 3) -> DataFrame:
    """The search-page URL grid: one row per set, distinct keyword and page 0..pages-1."""
    sets = load(spark, root, "keyword_sets")
    kws = sets.select(
        "name", F.explode(F.array_distinct(F.filter("keywords", lambda k: k.isNotNull()))).alias("keyword")
    )
    grid = kws.select("name", "keyword", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    url = F.concat(
        F.lit(SEARCH_URL_PREFIX), percent_encode("keyword"), F.lit(SEARCH_URL_PAGE),
        F.col("page").cast("string"), F.lit(SEARCH_URL_TAIL),
    )
    return grid.select("name", "keyword", "page", url.alias("url"))


# Reference SQL (DuckDB).
FORUM_VALIDATE_OBSERVATIONS_SQL = """
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(trim(view_text), '([0-9]+(\\.[0-9]+)?) *([kMG]?)')
    THEN CAST(floor(CAST(regexp_extract(trim(view_text), '^([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(38, 9))
         * CASE regexp_extract(trim(view_text), '([kMG])$', 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000
                WHEN 'G' THEN 1000000000 ELSE 1 END) AS BIGINT) END AS view
  FROM forum_observations)
SELECT *, CASE
  WHEN url IS NULL THEN 'missing_url'
  WHEN checked_at IS NULL THEN 'missing_checked_at'
  WHEN status IS NULL OR status NOT IN ('CHANGED', 'FAILED', 'BANNED') THEN 'bad_status'
  WHEN status = 'CHANGED' AND post_id IS NULL THEN 'missing_post_id'
  WHEN status = 'CHANGED' AND view IS NULL THEN 'bad_view'
  WHEN status = 'CHANGED' AND comment_count IS NULL THEN 'missing_comment_count'
  WHEN status = 'CHANGED' AND created_at IS NULL THEN 'missing_created_at'
  WHEN status = 'CHANGED' AND keyword IS NULL THEN 'missing_keyword' END AS reason
FROM v
"""

FORUM_PENDING_POSTS_SQL = """
SELECT id, url, post_id, status, view, comment_count, checked_at, keywords FROM tracker_state
WHERE status IS DISTINCT FROM 'UNCHANGED'
"""

FORUM_CLAIM_BATCH_SQL = """
SELECT id, url, post_id, status, checked_at, keywords FROM tracker_state
WHERE status = 'CHANGED' ORDER BY checked_at, id LIMIT 20
"""

FORUM_RECENT_OBSERVATIONS_SQL = """
SELECT * FROM forum_observations WHERE checked_at >= TIMESTAMP '2025-01-31 00:00:00' - INTERVAL 14 DAY
"""

TRACKER_EXPIRE_SQL = """
SELECT * FROM tracker_state
WHERE NOT coalesce(checked_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 14 DAY, FALSE)
"""

TRACKER_ALTER_COLUMNS_SQL = """
SELECT id, url, post_id, status, CAST(comment_count AS INTEGER) AS comment_count, view AS views,
       created_at, checked_at,
       CASE WHEN keywords IS NULL OR len(keywords) = 0 THEN 'no_keyword'
            ELSE array_to_string(list_transform(keywords, lambda k: replace(k, ' ', '_')), '|') END AS keywords_str
FROM tracker_state
"""

TRACKER_REGISTER_NEW_URLS_SQL = """
WITH seen AS (SELECT url, min(checked_at) AS first_seen FROM forum_observations WHERE url IS NOT NULL GROUP BY url),
new AS (SELECT * FROM seen WHERE url NOT IN (SELECT url FROM tracker_state))
SELECT (SELECT coalesce(max(id), 0) FROM tracker_state) + row_number() OVER (ORDER BY first_seen, url) AS id,
       url, 'CHANGED' AS status, first_seen, []::VARCHAR[] AS keywords
FROM new
"""

OBSERVED_POSTS_NOT_TRACKED_SQL = """
SELECT post_id, count(*) AS observations FROM forum_observations
WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM tracker_state)
GROUP BY post_id
"""

TRACKED_URL_UNION_SQL = """
SELECT url FROM tracker_state UNION SELECT url FROM forum_observations
"""

TRACKER_OBSERVATION_COVERAGE_SQL = """
WITH o AS (SELECT url, count(*) AS observations, max(checked_at) AS last_checked FROM forum_observations GROUP BY url),
s AS (SELECT DISTINCT url FROM tracker_state)
SELECT coalesce(s.url, o.url) AS url, s.url IS NOT NULL AS in_state, coalesce(o.observations, 0) AS observations,
       o.last_checked
FROM s FULL OUTER JOIN o ON s.url = o.url
"""
