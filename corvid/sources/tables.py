"""Declared schemas of the input tables and a reader that applies them.

Every source is read with an explicit schema, so a file whose columns drift
fails or yields NULLs instead of silently changing types (codes stay strings,
timestamps stay wall-clock ``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "trip_records": _schema(
        ("vendor_id", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _D), ("trip_distance", _D), ("ratecode_id", _D),
        ("store_and_fwd_flag", _S), ("pu_location_id", _I), ("do_location_id", _I),
        ("payment_type", _L), ("fare_amount", _D), ("tip_amount", _D), ("tolls_amount", _D),
        ("total_amount", _D), ("congestion_surcharge", _D),
    ),
    "tweets": _schema(("target", _I), ("id", _L), ("date", _S), ("flag", _S), ("user", _S), ("text", _S)),
    "community_posts": _schema(
        ("id", _S), ("community", _S), ("title", _S), ("created_utc", _D), ("num_comments", _L),
    ),
    "community_comments": _schema(
        ("comment_id", _S), ("post_id", _S), ("parent_id", _S), ("created_utc", _D), ("depth", _I),
    ),
    "tracker_state": _schema(
        ("id", _L), ("url", _S), ("post_id", _S), ("status", _S), ("comment_count", _L), ("view", _L),
        ("created_at", _TS), ("checked_at", _TS), ("keywords", T.ArrayType(_S)),
    ),
    "forum_observations": _schema(
        ("url", _S), ("post_id", _S), ("status", _S), ("view_text", _S), ("comment_count", _L),
        ("created_at", _TS), ("checked_at", _TS), ("keyword", _S),
    ),
    "fetched_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S),
    ),
    "classifier_replies": _schema(("page_id", _L), ("reply", _S)),
    "country_codes": _schema(
        ("name", _S), ("alpha_2", _S), ("alpha_3", _S), ("country_code", _S), ("iso_3166_2", _S),
        ("region", _S), ("sub_region", _S), ("intermediate_region", _S), ("region_code", _S),
        ("sub_region_code", _S), ("intermediate_region_code", _S),
    ),
    "keyword_sets": _schema(("name", _S), ("keywords", T.ArrayType(_S))),
    "indicator_docs": _schema(
        ("doc_id", _L), ("indicator", _S), ("url", _S), ("fetched_at", _TS), ("body", _S),
    ),
    "run_log": _schema(("line_no", _L), ("line", _S)),
    "scored_threads": _schema(
        ("thread_id", _L), ("title", _S), ("episode", _I),
        ("comments", T.ArrayType(T.StructType([
            T.StructField("text", _S, True), T.StructField("sentiment_score", _D, True),
        ]))),
        ("stopwords", T.ArrayType(_S)),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (or the file's own if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files: int | None = None, folder: str | None = None,
) -> DataFrame:
    """A table as a streaming source with its declared schema.

    By default the table is the file ``<name>.parquet`` inside ``root``; with
    ``folder``, every Parquet file landing in that folder is a new part of the table.
    New files become micro-batches (``max_files`` per batch when given).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder is not None:
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
