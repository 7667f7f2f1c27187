"""Five-minute metrics of the forum while observations, pages and classifier replies arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.enrich import LABELS, reply_labels
from corvid.operators.html import extract_posts
from corvid.plans.pages import post_pages
from corvid.session import ship_package
from corvid.sources.tables import stream_table
from corvid.streaming.jobs import batch_rows, run_stream, slot_views

PAGES = "page_id long, fetched_at timestamp_ntz, comments int"
SLOT = "checked_at timestamp_ntz"


def _slot(time: str, width: str) -> Column:
    return F.window(time, width).start.cast("timestamp_ntz").alias("checked_at")


def stream_slot_metrics(
    spark: SparkSession, root: str, out: str, width: str = "5 minutes",
    max_files: int | None = None, folders: dict[str, str] | None = None,
) -> DataFrame:
    """Views, posts plus comments, and labels per time slot, from three streams.

    Pages are parsed as they come and kept as their time and number of comments. A
    stream-stream join brings each page together with its reply, whichever comes first and
    however long the other takes; until then the page counts as unlabelled. Its state is one
    short row for each page and reply. Each micro-batch writes sums for the slots that it
    touches under its own number, so that a retry replaces them; the latest values are the
    totals of those sums. ``folders`` names where new parts of a table land, if not in ``root``.
    """
    ship_package(spark)
    folders = folders or {}
    source = lambda name: stream_table(spark, root, name, max_files, folders.get(name))
    views = slot_views(spark, root, f"{out}/views", width, max_files, folders.get("forum_observations"))

    parsed = extract_posts(post_pages(source("fetched_pages")), ["page_id", "fetched_at"])
    pages = parsed.select("page_id", "fetched_at", F.size("comments").alias("comments"))
    run_stream(
        pages.writeStream.format("parquet").option("path", f"{out}/pages")
        .option("checkpointLocation", f"{out}/checkpoint_pages").outputMode("append")
    )

    landed = spark.readStream.schema(PAGES).parquet(f"{out}/pages")
    labelled = landed.join(source("classifier_replies"), "page_id").select(
        "fetched_at", F.explode(reply_labels(F.col("reply"), F.col("comments"))).alias("label")
    )

    def write_labels(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(_slot("fetched_at", width)).agg(*[F.count_if(F.col("label") == label).alias(label) for label in LABELS])
        counts.write.mode("overwrite").parquet(f"{out}/labels/batch={number}")

    run_stream(labelled.writeStream.option("checkpointLocation", f"{out}/checkpoint_labels").foreachBatch(write_labels))

    names = ["total_views", "total_posts_comments", *LABELS]
    shown = spark.read.schema(PAGES).parquet(f"{out}/pages").groupBy(_slot("fetched_at", width)).agg(
        F.sum(1 + F.col("comments").cast("long")).alias("total_posts_comments")
    )
    label_sums = batch_rows(spark, f"{out}/labels", T.StructType.fromDDL(", ".join([SLOT, *(f"{x} long" for x in LABELS)])))
    parts = [views.select(F.col("slot_start").alias("checked_at"), "total_views"), shown, label_sums.drop("batch")]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("checked_at").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
