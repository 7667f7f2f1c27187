"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from corvid.plans import community, indicator, pages, runlog, sales, text, tracker, trips
from tests.conftest import assert_same_rows

CASES = [
    (indicator.region_top5, indicator.GDP_REGION_TOP5_SQL),
    (indicator.region_members, indicator.GDP_REGION_MEMBERS_SQL),
    (indicator.members_over_threshold, indicator.GDP_MEMBERS_OVER_THRESHOLD_SQL),
    (indicator.json_long, indicator.INDICATOR_VALUES_SQL),
    (indicator.by_country, indicator.INDICATOR_BY_COUNTRY_SQL),
    (indicator.wide, indicator.INDICATOR_WIDE_SQL),
    (sales.customer_orders, sales.CUSTOMER_ORDERS_SQL),
    (sales.revenue_by_part_type, sales.REVENUE_BY_PART_TYPE_SQL),
    (sales.nation_report, sales.NATION_REPORT_SQL),
    (sales.saved_part_search, sales.SAVED_PART_SEARCH_SQL),
    (trips.daily_metrics, trips.TRIP_DAILY_METRICS_SQL),
    (trips.summary, trips.TRIP_SUMMARY_SQL),
    (trips.clean_export, trips.TRIP_CLEAN_EXPORT_SQL),
    (trips.od_share, trips.TRIP_OD_SHARE_SQL),
    (trips.profile_columns, trips.TRIP_PROFILE_COLUMNS_SQL),
    (trips.describe, trips.TRIP_DESCRIBE_SQL),
    (trips.corr_matrix, trips.TRIP_CORR_MATRIX_SQL),
    (trips.value_counts, trips.TRIP_VALUE_COUNTS_SQL),
    (trips.crosstab, trips.TRIP_CROSSTAB_SQL),
    (trips.distance_bands, trips.TRIP_DISTANCE_BANDS_SQL),
    (trips.check_predicate, trips.TRIP_CHECK_PREDICATE_SQL),
    (trips.above_average, trips.TRIPS_ABOVE_AVERAGE_SQL),
    (trips.zones_all_positive, trips.ZONES_ALL_POSITIVE_SQL),
    (trips.zones_any_negative, trips.ZONES_ANY_NEGATIVE_SQL),
    (trips.zone_totals_having, trips.ZONE_TOTALS_HAVING_SQL),
    (community.posts_per_day, community.COMMUNITY_POSTS_PER_DAY_SQL),
    (community.comments_per_day, community.COMMUNITY_COMMENTS_PER_DAY_SQL),
    (community.posts_per_month, community.COMMUNITY_POSTS_PER_MONTH_SQL),
    (community.comment_stats_monthly, community.COMMUNITY_COMMENT_STATS_MONTHLY_SQL),
    (community.activity_ratio, community.COMMUNITY_ACTIVITY_RATIO_SQL),
    (community.capped_count, community.COMMUNITY_CAPPED_COUNT_SQL),
    (community.new_posts_monthly, community.COMMUNITY_NEW_POSTS_MONTHLY_SQL),
    (community.orphan_comments, community.COMMUNITY_ORPHAN_COMMENTS_SQL),
    (community.top_posts_resorted, community.TOP_POSTS_RESORTED_SQL),
    (community.titles_like, community.TITLES_LIKE_SQL),
    (community.same_time_groups, community.COMMUNITY_SAME_TIME_GROUPS_SQL),
    (runlog.run_stage_durations, runlog.RUN_STAGE_DURATIONS_SQL),
    (runlog.stage_duration_summary, runlog.STAGE_DURATION_SUMMARY_SQL),
    (runlog.latest_access_per_url, runlog.LATEST_ACCESS_PER_URL_SQL),
    (runlog.fetch_if_modified_since, runlog.FETCH_IF_MODIFIED_SINCE_SQL),
    (tracker.validate, tracker.FORUM_VALIDATE_OBSERVATIONS_SQL),
    (tracker.pending_posts, tracker.FORUM_PENDING_POSTS_SQL),
    (tracker.claim, tracker.FORUM_CLAIM_BATCH_SQL),
    (tracker.recent_observations, tracker.FORUM_RECENT_OBSERVATIONS_SQL),
    (tracker.expire, tracker.TRACKER_EXPIRE_SQL),
    (tracker.alter_columns, tracker.TRACKER_ALTER_COLUMNS_SQL),
    (tracker.register_new_urls, tracker.TRACKER_REGISTER_NEW_URLS_SQL),
    (tracker.observed_not_tracked, tracker.OBSERVED_POSTS_NOT_TRACKED_SQL),
    (tracker.tracked_url_union, tracker.TRACKED_URL_UNION_SQL),
    (tracker.observation_coverage, tracker.TRACKER_OBSERVATION_COVERAGE_SQL),
    (text.tweet_word_count, text.TWEET_WORD_COUNT_SQL),
    (text.thread_top_terms, text.THREAD_TOP_TERMS_SQL),
    (text.tweet_top_terms_by_class, text.TWEET_TOP_TERMS_BY_CLASS_SQL),
    (text.tweet_corpus_difference, text.TWEET_CORPUS_DIFFERENCE_SQL),
    (text.thread_polarity_terms, text.THREAD_POLARITY_TERMS_SQL),
    (text.tweet_daily_class_counts, text.TWEET_DAILY_CLASS_COUNTS_SQL),
    (text.tweet_unique_ids, text.TWEET_UNIQUE_IDS_SQL),
    (pages.resolve_page_snapshots, pages.RESOLVE_PAGE_SNAPSHOTS_SQL),
]


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(root, f)}'")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return _duck(os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, data_dir, duck_odd, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, os.path.join(data_dir, "odd")).collect(), duck_odd.execute(sql).fetchall())
