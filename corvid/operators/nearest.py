"""The most similar string of another table, without comparing all pairs.

A string is the set of its distinct runs of three characters, in lower case; one that is
shorter is its own only piece. Similarity is the share of pieces in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_root

PIECE = 3
#: Similarities looked for, one after another: a string that finds its like leaves the search.
STEPS = (0.6, 0.3, 0.0)


def pieces(text: str) -> Column:
    """The distinct pieces of a string."""
    lower = F.lower(text)
    starts = F.sequence(F.lit(1), F.greatest(F.length(lower) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(lower, at, F.lit(PIECE))))


def _candidates(open_names: DataFrame, names: DataFrame, least: float) -> DataFrame:
    """Pairs from two sides that may be so similar.

    If two sets share at least ``least`` of their union, they also share one of the rarest
    pieces of each, as many as may differ and one more. Only those are joined.
    """

    def rarest(table: DataFrame, prefix: str) -> DataFrame:
        size = F.size("pieces")
        few = size - F.greatest(F.ceil(F.lit(least) * size - 1e-9), F.lit(1)).cast("int") + 1
        return table.select(F.col("side").alias(f"{prefix}_side"), F.col("name").alias(prefix), F.explode(F.slice("pieces", F.lit(1), few)).alias("piece"))

    met = rarest(open_names, "name").join(rarest(names, "other"), "piece").filter("name_side <> other_side")
    return met.select(F.col("name_side").alias("side"), "name", "other").distinct()


def nearest_names(names: DataFrame) -> DataFrame:
    """For each row of ``(name, side)`` the most similar name of another side.

    Names must not be null, nor repeated within a side. Adds ``counterpart`` (the first in
    code-point order among equals) and ``similarity``; both are NULL if no name of another
    side shares a piece. Very similar names are looked for first; what finds none goes on
    with a lower limit, so frequent pieces only meet the few names that are left.
    """
    checkpoint_root(names.sparkSession)
    split = names.select("side", "name", F.explode(pieces("name")).alias("piece"))
    frequency = split.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "piece")))
    known = split.join(frequency, "piece").groupBy("side", "name").agg(F.transform(ordered, lambda x: x["piece"]).alias("pieces")).checkpoint()
    left, found = known, None
    other = known.select(F.col("side").alias("other_side"), F.col("name").alias("other"), F.col("pieces").alias("other_pieces"))
    for least in STEPS:
        pairs = _candidates(left, known, least).join(left, ["side", "name"]).join(other, "other").filter("side <> other_side")
        shared = F.size(F.array_intersect("pieces", "other_pieces"))
        alike = pairs.withColumn("similarity", shared / (F.size("pieces") + F.size("other_pieces") - shared))
        best = F.min(F.struct((-F.col("similarity")).alias("apart"), "other")).alias("best")
        step = alike.filter((F.col("similarity") >= least) & (F.col("similarity") > 0)).groupBy("side", "name").agg(best).checkpoint()
        found = step if found is None else found.union(step)
        left = left.join(step, ["side", "name"], "left_anti")
    return names.join(found, ["side", "name"], "left").select(
        "name", "side", F.col("best.other").alias("counterpart"), (-F.col("best.apart")).alias("similarity")
    )
