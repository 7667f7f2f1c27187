"""Ranked and ordered reports per group.

Top-k filters over ``rank``/``row_number`` let Spark insert ``WindowGroupLimit``
on both sides of the shuffle, so each map task forwards at most k rows per
group: a hot group never reaches the window in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(df: DataFrame, group: str, value: str, rank_col: str = "rnk") -> DataFrame:
    """Descending rank of non-NULL values per group; ties share a rank (1, 1, 3, ...)."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return df.filter(F.col(value).isNotNull()).withColumn(rank_col, F.rank().over(w))


def top_k_mean(df: DataFrame, group: str, value: str, k: int = 5, dp: int = 2) -> DataFrame:
    """Count and mean (rounded half up) of the values ranked <= k per group, ties kept.

    NULL and the empty string are groups of their own.
    """
    ranked = rank_in_group(df, group, value).filter(F.col("rnk") <= k)
    return ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg(value), dp).alias("mean_value")
    )


def top_k_in_group(df: DataFrame, group: str, value: str, which: str, k: int = 5) -> DataFrame:
    """Members of one group ranked <= k (exact, case-sensitive group match)."""
    return rank_in_group(df.filter(F.col(group) == F.lit(which)), group, value).filter(F.col("rnk") <= k)


def first_n_mean(df: DataFrame, group: str, value: str, order: list[str], n: int = 5, dp: int = 2) -> DataFrame:
    """Mean of exactly the first n rows per group in ``order``, regardless of value.

    Rows of a NULL group are dropped; NULL values are ignored by the mean, and the
    mean is NULL when all taken values are NULL.
    """
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc() for c in order])
    taken = df.filter(F.col(group).isNotNull()).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return taken.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.round(F.avg(value), dp).alias("mean_value")
    )


def latest_per_key(df: DataFrame, key: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """The values of the row with the greatest ``order`` per key (a partial aggregate, no window)."""
    best = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best.*")


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows per group in ``order`` (row_number, so exactly k on ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
