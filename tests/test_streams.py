"""Streams: restart after more input lands, and reruns that must not emit twice."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from corvid.operators.quality import validate_observations
from corvid.operators.tracking import track_changes
from corvid.sources.tables import read_table
from corvid.plans.pages import forum_post_comments, forum_post_details
from corvid.plans.sentiment import forum_slot_metrics
from corvid.streaming import landing
from corvid.streaming.jobs import dedup_posts, slot_views, track_changes_stream
from corvid.streaming.metrics import stream_slot_metrics


def test_dedup_across_restarts(spark, sf0001, tmp_path):
    posts = read_table(spark, sf0001, "community_posts")
    folder = str(tmp_path / "posts")
    posts.filter(F.col("created_utc") < 1704067200).coalesce(1).write.parquet(folder)
    out = str(tmp_path / "run")
    dedup_posts(spark, sf0001, out, folder=folder)
    # The next poll repeats every post, old and new.
    posts.coalesce(1).write.mode("append").parquet(folder)
    emitted = dedup_posts(spark, sf0001, out, folder=folder)
    ids = [r["id"] for r in emitted.select("id").collect()]
    assert len(ids) == len(set(ids)) == posts.select("id").distinct().count()
    again = dedup_posts(spark, sf0001, out, folder=folder)
    assert again.count() == len(ids)


def _keys(posts, comments):
    return {tuple(r) for table in (posts, comments) for r in table.select("checked_at", "keyword_key").collect()}


def test_landing_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "land")
    for _ in range(2):
        posts, comments = landing.land_posts(spark, sf0001, out)
        want = forum_post_details(spark, sf0001).select("page_id", "title", "view", "comment_count")
        assert sorted(posts.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
        want = forum_post_comments(spark, sf0001)
        assert sorted(comments.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    audit = spark.read.parquet(f"{out}/audit").select("checked_at", "keywords_str").collect()
    assert len(audit) == len(set(audit)) and set(map(tuple, audit)) == _keys(posts, comments)


def test_batch_stopped_between_its_writes_lands_once(spark, sf0001, tmp_path, monkeypatch):
    out, write, calls = str(tmp_path / "land"), landing.sink_partitioned, []

    def stops(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:  # posts are written, comments aren't
            raise OSError("stopped for the test")
        return write(*args, **kwargs)

    monkeypatch.setattr(landing, "sink_partitioned", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        landing.land_posts(spark, sf0001, out)
    assert landing._landed(spark, out, "posts", landing.POSTS).count() == 0
    posts, comments = landing.land_posts(spark, sf0001, out)
    assert posts.count() == posts.select("page_id").distinct().count() == forum_post_details(spark, sf0001).count()
    assert comments.count() == forum_post_comments(spark, sf0001).count()


def test_no_pages_land_nothing(spark, sf0001, tmp_path):
    folder = str(tmp_path / "pages")
    read_table(spark, sf0001, "fetched_pages").limit(0).write.parquet(folder)
    posts, comments = landing.land_posts(spark, sf0001, str(tmp_path / "land"), folder=folder)
    assert posts.count() == comments.count() == 0


def test_slot_metrics_equal_the_batch_job_in_any_order(spark, sf0001, tmp_path):
    """Half of each table at a time: replies come before their pages, and after them."""
    names = {"forum_observations": "checked_at", "fetched_pages": "page_id", "classifier_replies": "page_id"}
    folders, out = {name: str(tmp_path / name) for name in names}, str(tmp_path / "run")
    for part in (0, 1):
        for name, column in names.items():
            half = F.pmod(F.xxhash64(F.lit(name), column), F.lit(2)) == part
            read_table(spark, sf0001, name).filter(half).coalesce(1).write.mode("append").parquet(folders[name])
        got = stream_slot_metrics(spark, sf0001, out, folders=folders)
    want = sorted(map(tuple, forum_slot_metrics(spark, sf0001).select(*got.columns).collect()))
    assert sum(row[3] for row in want) > 0
    for _ in range(2):  # a restart without new rows changes nothing
        assert sorted(map(tuple, got.collect())) == want
        got = stream_slot_metrics(spark, sf0001, out, folders=folders)


def test_late_polls_count_in_their_slots(spark, sf0001, tmp_path):
    """The newer half comes first; slots and a restart give the sums of a batch run."""
    obs = read_table(spark, sf0001, "forum_observations")
    cut = obs.select(F.percentile_approx("checked_at", 0.5)).first()[0]
    folder, out = str(tmp_path / "obs"), str(tmp_path / "slots")
    obs.filter(~(F.col("checked_at") < cut)).coalesce(1).write.parquet(folder)
    slot_views(spark, sf0001, out, folder=folder)
    obs.filter(F.col("checked_at") < cut).coalesce(1).write.mode("append").parquet(folder)
    valid = validate_observations(obs).filter(F.col("reason").isNull())
    want = valid.groupBy(F.window("checked_at", "5 minutes").start.alias("s")).agg(F.sum("view"), F.count(F.lit(1)))
    for _ in range(2):
        got = slot_views(spark, sf0001, out, folder=folder).select("slot_start", "total_views", "observations")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_pages_get_audit_rows(spark, sf0001, tmp_path):
    pages = read_table(spark, sf0001, "fetched_pages")
    cut = pages.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    folder, out = str(tmp_path / "pages"), str(tmp_path / "land")
    for half in (~(F.col("fetched_at") < cut), F.col("fetched_at") < cut):
        pages.filter(half).coalesce(1).write.mode("append").parquet(folder)
        landed = landing.land_posts(spark, sf0001, out, folder=folder)
    audit = [tuple(r) for r in spark.read.parquet(f"{out}/audit").select("checked_at", "keywords_str").collect()]
    assert len(audit) == len(set(audit)) and set(audit) == _keys(*landed)


def test_skipped_observation_does_not_move_the_mark(spark, sf0001, tmp_path):
    # Made-up observations of one new url: applied, then skipped but later, then due between the two.
    row = "'https://n/1' url, '1' post_id, 'CHANGED' status, '{}' view_text, {}L comment_count, timestamp_ntz'2025-01-01' created_at, timestamp_ntz'2025-01-02 00:{}:00' checked_at, 'k' keyword"
    folder, out = str(tmp_path / "obs"), str(tmp_path / "track")
    ids = []
    for view, count, minute in ((10, 1, "10"), (11, 1, "30"), (12, 5, "20")):
        spark.range(1).selectExpr(*[c.strip() for c in row.format(view, count, minute).split(", ")]).write.mode("append").parquet(folder)
        new = track_changes_stream(spark, sf0001, out, 100, folder=folder).filter("url = 'https://n/1'").first()
        ids.append(new.id)
    assert (new.comment_count, new.view) == (5, 12) and len(set(ids)) == 1


def test_unseen_urls_leave_the_state_and_return(spark, sf0001, tmp_path):
    """Three runs: all urls, some of them, all again; the end is that of one batch run."""
    obs = read_table(spark, sf0001, "forum_observations")
    first, second = (r[0] for r in obs.selectExpr("explode(percentile_approx(checked_at, array(0.3, 0.6)))").collect())
    url = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    parts = [F.col("checked_at") < first, (F.col("checked_at") >= first) & (F.col("checked_at") < second) & url, F.col("checked_at") >= second]
    folder, out, kept = str(tmp_path / "obs"), str(tmp_path / "track"), []
    for part in parts:
        obs.filter(part).coalesce(1).write.mode("append").parquet(folder)
        got = track_changes_stream(spark, sf0001, out, 100, folder=folder, keep_unseen=timedelta(milliseconds=1))
        kept.append(spark.read.format("statestore").load(f"{out}/checkpoint_updates").count())
    assert 0 < kept[1] < kept[0]
    want = track_changes(read_table(spark, sf0001, "tracker_state"), spark.read.parquet(folder), 100)
    columns = [c for c in want.columns if c != "id"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    assert got.select("id").distinct().count() == got.count()
