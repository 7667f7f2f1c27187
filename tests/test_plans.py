"""Assertions on physical plans: where Python runs, what reaches the scan, top-k limits."""

from __future__ import annotations

import contextlib
import io

import pytest

from corvid.plans import community, indicator, runlog, text, tracker, trips

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs that must stay JVM-side end to end (built-in expressions only).
JVM_ONLY = [
    indicator.region_top5, indicator.region_members, indicator.wide, trips.daily_metrics, trips.summary,
    trips.od_share, trips.describe, trips.histogram, trips.corr_matrix, trips.distance_bands,
    community.posts_per_day, community.comments_per_day, community.activity_ratio, runlog.run_stage_durations,
    runlog.stage_duration_summary, tracker.observed_not_tracked, tracker.observation_coverage,
    tracker.keyword_fanout, text.tweet_top_terms_by_class, text.thread_polarity_terms, text.tweet_unique_ids,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_horizon_filter_reaches_scan(spark, sf0001):
    plan = _plan(tracker.recent_observations(spark, sf0001))
    assert "PushedFilters: [IsNotNull(checked_at), GreaterThanOrEqual(checked_at," in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(trips.od_share(spark, sf0001))
    assert "ReadSchema: struct<passenger_count:double,pu_location_id:int,do_location_id:int>" in plan


@pytest.mark.parametrize("job", [indicator.region_top5, community.comments_per_day, text.tweet_top_terms_by_class])
def test_top_k_uses_window_group_limit(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2, plan  # partial before the shuffle, final after
