"""Structured Streaming versions of the polling jobs.

Each stream reads a table folder as a file source (new files become micro-batches)
and keeps its progress in a checkpoint under the shared checkpoint folder, so a
restart resumes after the last committed batch:

- ``dedup_posts``: each post id emitted once across polls (file sink, exactly once).
- ``slot_views``: views and observations per five-minute slot, late polls included.
- ``track_changes_stream``: the change-tracking upsert with per-url state kept in
  the state store (``applyInPandasWithState``), updates appended to a file sink.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from corvid.operators.quality import validate_observations
from corvid.operators.sequence import assign_ids
from corvid.operators.tracking import FOLD_SCHEMA, ORDER, STATE_SCHEMA, apply_observation
from corvid.operators.windows import latest_per_key
from corvid.session import checkpoint_root, ship_package
from corvid.sources.tables import SCHEMAS, stream_table


def run_stream(writer, available_now: bool = True):
    """Start a stream; by default run it to the end of the available input."""
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def dedup_posts(
    spark: SparkSession, root: str, out: str, max_files: int | None = None, folder: str | None = None,
) -> DataFrame:
    """Emit each post id once; ids seen in earlier batches or runs are never emitted again.

    Exact dedup keeps every seen id in the (checkpointed) state store, partitioned
    by id across the shuffle partitions. Returns the emitted rows read from the sink.
    """
    posts = stream_table(spark, root, "community_posts", max_files, folder)
    writer = (
        posts.dropDuplicates(["id"]).writeStream.format("parquet")
        .option("path", f"{out}/posts").option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
    )
    run_stream(writer)
    return spark.read.schema(SCHEMAS["community_posts"]).parquet(f"{out}/posts")


def batch_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What the micro-batches of a stream have written so far, with the number of each as ``batch``."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


SLOT_SCHEMA = T.StructType([
    T.StructField("slot_start", T.TimestampNTZType()), T.StructField("slot_end", T.TimestampNTZType()),
    T.StructField("total_views", T.LongType()), T.StructField("observations", T.LongType()),
])


def slot_views(
    spark: SparkSession, root: str, out: str, width: str = "5 minutes",
    max_files: int | None = None, folder: str | None = None,
) -> DataFrame:
    """Views and valid observations per tumbling slot of the polled listing.

    Each micro-batch writes partial sums under its own number, so a retry replaces them,
    and reading adds them up: a poll counts however late it comes, and no state is kept.
    """
    checked = validate_observations(stream_table(spark, root, "forum_observations", max_files, folder))

    def write_sums(batch: DataFrame, batch_id: int) -> None:
        slots = batch.groupBy(F.window("checked_at", width).alias("w")).agg(
            F.sum("view").alias("total_views"), F.count(F.lit(1)).alias("observations")
        )
        slots.select(
            F.col("w.start").cast("timestamp_ntz").alias("slot_start"), F.col("w.end").cast("timestamp_ntz").alias("slot_end"),
            "total_views", "observations",
        ).write.mode("overwrite").parquet(f"{out}/slots/batch={batch_id}")

    run_stream(
        checked.filter(F.col("reason").isNull()).writeStream
        .option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write_sums)
    )
    return batch_rows(spark, f"{out}/slots", SLOT_SCHEMA).groupBy("slot_start", "slot_end").agg(
        F.sum("total_views").alias("total_views"), F.sum("observations").alias("observations")
    )


UPDATE_SCHEMA = T.StructType([*FOLD_SCHEMA.fields, T.StructField("version", T.LongType())])
_STORED = [f.name for f in STATE_SCHEMA.fields if f.name != "url"]
_START = [*_STORED, "last_seen", "version"]
KEPT_SCHEMA = T.StructType([*[UPDATE_SCHEMA[c] for c in _START], T.StructField("run", T.StringType())])


def _url_updates(threshold: int, run: str):
    """State function: apply one micro-batch of a url's observations to its stored state.

    A url leaves the state store when the watermark passes the arrival of its last
    observation, unless this run has updated it: the ``_t_`` columns, from which it starts
    when it returns, hold what was stored when the run began.
    """
    names = UPDATE_SCHEMA.names

    def rank(row: dict) -> tuple:
        return tuple((row[k] is not None, row[k]) for k in ORDER)

    def update(key, batches, state):
        if state.hasTimedOut:
            if state.get[-1] == run:
                state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + 1)
            else:
                state.remove()
            return
        rows = []
        for batch in batches:
            plain = {c: batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in batch.columns}
            rows += [dict(zip(plain, values)) for values in zip(*plain.values())]
        if state.exists:
            st = dict(zip(KEPT_SCHEMA.names, state.get))
            applied, version, _ = st.pop("last_seen"), st.pop("version"), st.pop("run")
            st["url"] = key[0]
            st["keywords"] = list(st["keywords"] or [])
        else:
            first = rows[0]
            applied, version, st = None, 0, None
            if first["_t_version"] is not None:
                applied, version = first["_t_last_seen"], int(first["_t_version"])
                st = {"url": key[0], **{k: first[f"_t_{k}"] for k in _STORED}}
                st["id"] = None if st["id"] is None else int(st["id"])
                st["keywords"] = list(st["keywords"]) if st["keywords"] is not None else []
        before = applied
        for row in sorted(rows, key=rank):
            if before is not None and row["checked_at"] <= before:
                continue  # not later than the last observation applied in an earlier batch
            st = apply_observation(st, row, threshold)
            if st is not None and st["checked_at"] is row["checked_at"]:  # skipped observations leave the mark
                applied = row["checked_at"]
        if st is None:
            return
        version += 1
        state.update(tuple([*(st[k] for k in _STORED), applied, version, run]))
        state.setTimeoutTimestamp(max(rows[0]["arrived_ms"], state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame([{**st, "last_seen": applied, "version": version}], columns=names)

    return update


def stored_states(initial: DataFrame, updates: DataFrame) -> DataFrame:
    """What is known of each url: its latest update, or its row of the tracker table."""
    latest = latest_per_key(updates, ["url"], ["version"], _START)
    tracked = initial.join(latest.select("url"), "url", "left_anti").select(
        "url", *_STORED, F.lit(None).cast("timestamp_ntz").alias("last_seen"), F.lit(0).cast("long").alias("version")
    )
    return latest.select(*tracked.columns).unionByName(tracked)


def merge_updates(initial: DataFrame, updates: DataFrame, ids_path: str) -> DataFrame:
    """The current state: each url's latest update, tracked urls without updates as
    they were, and ids for new urls above all given before (in url order).

    Ids are kept under ``ids_path``, so a url has the same one in every later call.
    """
    spark = initial.sparkSession
    latest = latest_per_key(updates, ["url"], ["version"], [c for c in STATE_SCHEMA.names if c != "url"])
    untouched = initial.join(latest.select("url"), "url", "left_anti").select(*STATE_SCHEMA.names)
    known = latest.filter(F.col("id").isNotNull()).select(*STATE_SCHEMA.names)
    new = latest.filter(F.col("id").isNull()).drop("id")

    def given() -> DataFrame:
        try:
            return spark.read.schema("url string, id long").parquet(ids_path)
        except AnalysisException:
            return spark.createDataFrame([], "url string, id long")

    highest = initial.select("id").union(given().select("id")).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    assign_ids(new.select("url").join(given(), "url", "left_anti"), ["url"], highest + 1).write.mode("append").parquet(ids_path)
    return untouched.unionByName(known).unionByName(new.join(given(), "url").select(*STATE_SCHEMA.names))


def track_changes_stream(
    spark: SparkSession, root: str, out: str, threshold: int, max_files: int | None = None,
    folder: str | None = None, keep_unseen: timedelta = timedelta(days=14),
) -> DataFrame:
    """The change-tracking upsert over observations arriving as a stream.

    Valid observations are joined to what was stored of each url when the run began (a
    stream-static join that gives each url its starting state) and folded per url with
    ``applyInPandasWithState``: the state store keeps a url's current state and
    the time of its last applied observation, so a micro-batch touches only the urls
    it observes and a late observation (not later than one applied in an earlier
    batch) is ignored. A url not observed for ``keep_unseen`` (by the clock) leaves the
    state store in a later run, so the store holds the urls in use; when the url returns,
    it goes on from its last update. Updated states are appended to a file sink with a version;
    rejected observations go to a quarantine sink. Both sinks are exactly once, and
    a restart resumes from the checkpointed state. Returns the current state merged
    from the tracker table and the latest update per url.
    """
    ship_package(spark)
    checkpoint_root(spark)
    initial = spark.read.schema(SCHEMAS["tracker_state"]).parquet(f"{root.rstrip('/')}/tracker_state.parquet")
    checked = validate_observations(stream_table(spark, root, "forum_observations", max_files, folder))
    quarantine = (
        checked.filter(F.col("reason").isNotNull()).writeStream.format("parquet")
        .option("path", f"{out}/quarantine").option("checkpointLocation", f"{out}/checkpoint_quarantine")
        .outputMode("append")
    )

    def landed() -> DataFrame:
        try:
            return spark.read.schema(UPDATE_SCHEMA).parquet(f"{out}/updates")
        except AnalysisException:
            return spark.createDataFrame([], UPDATE_SCHEMA)

    known = stored_states(initial, landed()).checkpoint()
    tracked = known.select(F.col("url").alias("_t_url"), *[F.col(c).alias(f"_t_{c}") for c in _START])
    # The watermark follows the clock, not the polls' own times, so no late poll is dropped.
    valid = (
        checked.filter(F.col("reason").isNull()).drop("reason").withColumn("arrived", F.current_timestamp())
        .withWatermark("arrived", f"{int(keep_unseen.total_seconds() * 1000)} milliseconds")
        .withColumn("arrived_ms", F.unix_millis("arrived"))
    )
    with_start = valid.join(tracked, F.col("url") == F.col("_t_url"), "left").drop("_t_url")
    updates = (
        with_start.groupBy("url").applyInPandasWithState(
            _url_updates(threshold, uuid.uuid4().hex), UPDATE_SCHEMA, KEPT_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
        .writeStream.format("parquet").option("path", f"{out}/updates")
        .option("checkpointLocation", f"{out}/checkpoint_updates").outputMode("append")
    )
    run_stream(quarantine)
    run_stream(updates)
    return merge_updates(initial, landed(), f"{out}/ids")
