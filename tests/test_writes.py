"""The write steps jobs must perform: partition replacement, layouts, audit rows, tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from corvid.plans import forum, indicator
from corvid.sources.sinks import sink_partitioned


def test_partitioned_write_replaces_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "out")
    first = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 2)], "d date, v int"
    )
    sink_partitioned(first, path, ["d"])
    again = spark.createDataFrame([(dt.date(2024, 3, 2), 20)], "d date, v int")
    back = sink_partitioned(again, path, ["d"])
    assert sorted((r.d, r.v) for r in back.collect()) == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 20)]


def _latest_run(spark, job: str) -> str:
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    runs = glob.glob(f"{root}/corvid/{job}/*")
    return max(runs, key=os.path.getmtime)


def test_detail_job_layout_audit_and_state(spark, sf0001):
    posts = forum.detail_etl(spark, sf0001)
    n = posts.count()
    out = _latest_run(spark, "forum_detail_etl")
    leaf = glob.glob(f"{out}/posts/date=*/hour=*/minute=*/keywords_key=*")
    assert leaf and n > 0
    comments = spark.read.parquet(f"{out}/comments")
    audit = spark.read.parquet(f"{out}/audit")
    written = (
        spark.read.parquet(f"{out}/posts").select("checked_at", "keywords_key")
        .unionByName(comments.select("checked_at", "keywords_key")).distinct()
    )
    assert audit.count() == written.count() == audit.select("checked_at", "keywords_str").distinct().count()
    state = spark.read.parquet(f"{out}/state")
    assert state.count() == spark.read.parquet(f"{sf0001}/tracker_state.parquet").count()
    assert set(posts.columns) == {
        "platform", "title", "post_id", "url", "content", "view", "created_at", "like", "dislike",
        "comment_count", "keywords", "sentiment", "checked_at",
    }


def test_indicator_table_replaced_and_rejects_reported(spark, sf0001):
    first = indicator.json_long(spark, sf0001).count()
    second = indicator.json_long(spark, sf0001)
    assert second.count() == first == spark.table("indicator_values").count()
    out = _latest_run(spark, "indicator_json_long")
    rejected = spark.read.parquet(f"{out}/rejected_docs")
    assert set(rejected.columns) >= {"doc_id", "indicator", "reason"}
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_state_side_outputs(spark, sf0001):
    from corvid.plans import community, text, tracker

    state_rows = spark.read.parquet(f"{sf0001}/tracker_state.parquet").count()
    new = tracker.register_new_urls(spark, sf0001).count()
    appended = spark.read.parquet(f"{_latest_run(spark, 'tracker_register_new_urls')}/state")
    assert appended.count() == state_rows + new
    assert appended.select("id").distinct().count() == appended.count()

    batch = tracker.claim(spark, sf0001).collect()
    after = spark.read.parquet(f"{_latest_run(spark, 'forum_claim_batch')}/state")
    claimed = {r.id for r in batch}
    assert {r.id for r in after.filter(F.col("id").isin(*claimed)).collect() if r.status == "UNCHANGED"} == claimed
    assert after.count() == state_rows

    community.new_posts_monthly(spark, sf0001).collect()
    stored = spark.read.parquet(f"{_latest_run(spark, 'community_new_posts')}/stored_posts")
    assert stored.count() == stored.select("id").distinct().count()
    assert stored.count() == spark.read.parquet(f"{sf0001}/community_posts.parquet").select("id").distinct().count()

    rejected = text.tweet_unique_ids(spark, sf0001).count()
    kept = spark.read.parquet(f"{_latest_run(spark, 'tweet_unique_ids')}/kept")
    tweets = spark.read.parquet(f"{sf0001}/tweets.parquet")
    assert kept.count() == kept.select("id").distinct().count() == tweets.select("id").distinct().count()
    assert kept.count() + rejected == tweets.count()


def test_many_small_partitions_land_in_one_layout_and_come_back_from_few_files(spark, tmp_path):
    days = [dt.datetime(2024, 3, 1) + dt.timedelta(hours=i) for i in range(60)]
    keys = ["벤츠-bmw", "a/b=c", "50%", 'x:"y"', "", None, "[z]^{~}", "tab\there", " end "]
    rows = [(i, days[i % 60], keys[i % 9], f"text {i}" if i % 7 else None) for i in range(1200)]
    table = spark.createDataFrame(rows, "id int, at timestamp_ntz, key string, text string")
    table = table.withColumn("day", F.to_date("at"))
    layouts, read = {}, {}
    for name, replace in (("plain", True), ("fresh", False)):
        path = str(tmp_path / name)
        # Written twice: the second write replaces the first.
        sink_partitioned(table.limit(5), path, ["day", "key"], spread=["id"], replace_written_only=replace)
        landed = sink_partitioned(table, path, ["day", "key"], spread=["id"], replace_written_only=replace)
        layouts[name] = {os.path.relpath(os.path.dirname(f), path) for f in glob.glob(f"{path}/day=*/*/*.parquet")}
        read[name] = sorted(map(str, spark.read.schema(table.schema).parquet(path).select(*table.columns).collect()))
    assert layouts["fresh"] == layouts["plain"] and len(layouts["fresh"]) > 20
    assert read["fresh"] == read["plain"] and len(read["fresh"]) == 1200
    assert spark.read.parquet(str(tmp_path / "fresh")).schema == spark.read.parquet(str(tmp_path / "plain")).schema
    assert sorted(map(str, landed.collect())) == read["fresh"] and len(landed.inputFiles()) <= 8


def test_a_partition_larger_than_a_batch_stays_one_file_per_task(spark, tmp_path):
    path = str(tmp_path / "out")
    landed = sink_partitioned(spark.range(50_000).withColumn("p", F.lit("one")), path, ["p"], spread=["id"], replace_written_only=False)
    files = glob.glob(f"{path}/p=one/*.parquet")
    assert 1 < len(files) <= 8
    assert spark.read.parquet(path).distinct().count() == landed.distinct().count() == 50_000
