"""Landing of newly fetched post pages: posts, comments and audit rows, each micro-batch as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.columns import keyword_partition_key
from corvid.operators.html import extract_posts
from corvid.plans.forum import PLATFORM, time_partitions
from corvid.plans.pages import post_comments, post_details, post_pages
from corvid.session import checkpoint_root, ship_package
from corvid.sources.sinks import sink_partitioned
from corvid.sources.tables import read_table, stream_table
from corvid.streaming.jobs import batch_rows, run_stream

PARTITIONS = ["date", "hour", "minute", "keywords_key"]
POSTS = "page_id long, post_id string, url string, title string, content string, view long, like long, comment_count long, checked_at timestamp_ntz, keyword_key string"
COMMENTS = "page_id long, post_id string, comment_no int, content string, created_at timestamp_ntz, like long, checked_at timestamp_ntz, keyword_key string"


def _landed(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """Rows of one table from the batches that are complete."""
    fields = T.StructType.fromDDL(schema)
    complete = batch_rows(spark, f"{out}/complete", T.StructType([])).select("batch").distinct()
    return batch_rows(spark, f"{out}/{table}", fields).join(complete, "batch", "left_semi").select(*fields.names)


def land_posts(
    spark: SparkSession, root: str, out: str, max_files: int | None = None, folder: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land the posts and comments of newly fetched pages once; returns both tables.

    Every micro-batch parses its pages once and writes posts, comments and audit rows (one
    for each new poll time and keyword key) into folders of its own, partitioned by date,
    hour, minute and keyword key, and marks itself complete last. Readers see complete
    batches only. A batch that was stopped runs again with the same pages and replaces
    what it had written, so nothing is lost, repeated or half visible.
    """
    ship_package(spark)
    checkpoint_root(spark)
    state = read_table(spark, root, "tracker_state")
    keys = state.select(F.col("url").alias("_key_url"), keyword_partition_key("keywords").alias("_key"))

    def land(batch: DataFrame, number: int) -> None:
        parsed = extract_posts(post_pages(batch), ["page_id", "url", "post_id", "fetched_at"]).checkpoint()
        keyed = parsed.join(keys, F.col("url") == F.col("_key_url"), "left").withColumn("keyword_key", F.coalesce("_key", F.lit("no_keyword")))
        posts = post_details(keyed, state, ("keyword_key",)).withColumnRenamed("fetched_at", "checked_at")
        comments = post_comments(keyed, ("keyword_key",)).withColumnRenamed("fetched_at", "checked_at")
        written = []
        for name, rows, schema, spread in (("posts", posts, POSTS, ["page_id"]), ("comments", comments, COMMENTS, ["page_id", "comment_no"])):
            columns = T.StructType.fromDDL(schema).names
            placed = rows.select(*columns, *time_partitions("checked_at"), F.col("keyword_key").alias("keywords_key"))
            landed = sink_partitioned(placed, f"{out}/{name}/batch={number}", PARTITIONS, spread=spread, replace_written_only=False)
            written.append(landed.select("checked_at", F.col("keyword_key").alias("keywords_str")))
        audit = written[0].union(written[1]).distinct().withColumns({"platform": F.lit(PLATFORM), "location": F.lit(f"{out}/posts")})
        earlier = batch_rows(batch.sparkSession, f"{out}/audit", audit.schema).filter(F.col("batch") < number)
        audit.join(earlier, ["checked_at", "keywords_str"], "left_anti").write.mode("overwrite").parquet(f"{out}/audit/batch={number}")
        batch.sparkSession.range(1).write.mode("overwrite").parquet(f"{out}/complete/batch={number}")

    pages = stream_table(spark, root, "fetched_pages", max_files, folder)
    run_stream(pages.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(land))
    return _landed(spark, out, "posts", POSTS), _landed(spark, out, "comments", COMMENTS)
