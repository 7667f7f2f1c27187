"""File scans: CSV (optionally in a legacy encoding), text and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """CSV with a header row or supplied column names.

    Quoted fields may hold the separator; short rows are padded with NULL
    (PERMISSIVE mode). Without a schema every column is a string, so codes such
    as ``004`` or ``NA`` keep their text. Legacy encodings such as ISO-8859-1 or
    EUC-KR go through ``encoding``.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def scan_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Text as one row per line (``value``), or one row per file when ``whole``."""
    df = spark.read.text(path, wholetext=whole)
    if whole:
        df = df.withColumn("path", F.input_file_name())
    return df


def scan_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    field: str | None = None,
) -> DataFrame:
    """A JSON document holding an array of records, or an object with one under ``field``.

    The document is read whole (``multiLine``) and its records are exploded into
    rows with the given record schema.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if field is None:
        return spark.read.schema(schema).option("multiLine", "true").json(path)
    wrapper = T.StructType([T.StructField(field, T.ArrayType(schema), True)])
    doc = spark.read.schema(wrapper).option("multiLine", "true").json(path)
    return doc.select(F.explode(F.col(field)).alias("r")).select("r.*")
