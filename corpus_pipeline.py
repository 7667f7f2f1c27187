"""Prepare a corpus for training: language, near-duplicates, secrets, mixing and tokens.

Each stage takes the session, the documents that the one before kept, and the folder of
tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.languages import UNKNOWN, fit_language_model, predict_languages
from corvid.llm.mixing import mix_sources
from corvid.llm.near_duplicates import near_duplicate_groups
from corvid.llm.secrets import redact_secrets
from corvid.llm.storage import stored
from corvid.llm.tokens import encode_documents
from corvid.sources.tables import read_table

#: Least probability of the likeliest language; below it, a text is in none that is known.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in no known language; the others get the language found."""
    model = fit_language_model(docs.select("text", F.col("lang").alias("label")))
    found = predict_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates.

    Rows are told apart by a number of their own, so null and repeated ids don't matter:
    each different text stays once, also where it shares its id with a copy of another.
    Of a group, the row with the smallest id stays, in whatever order the rows are read.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near_duplicates")
    groups = near_duplicate_groups(numbered, id_column="_row").select("_row", "component_id")
    members = stored(groups.join(numbered.select("_row", "doc_id"), "_row"), "near_duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min_by("_row", order).alias("_first"))
    dropped = members.join(first, "component_id").where("_row != _first").select("_row")
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts and bring the lengths up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents into an order that mixes the sources at their target weights."""
    return mix_sources(docs).orderBy("slot", F.xxhash64("doc_id")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the texts by token ids.

    Files are read in any order, so each row keeps its place in the mixed table: sorting by
    ``mixed_file`` and ``mixed_row`` gives the mixed order.
    """
    place = {"mixed_file": F.col("_metadata.file_name"), "mixed_row": F.col("_metadata.row_index")}
    return encode_documents(docs.withColumns(place)).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")).drop("text", "n_chars", "decoded")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``; each stage's result is written and read back."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
