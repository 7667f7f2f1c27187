"""Data-quality checks: NOT NULL, UNIQUE, foreign keys, CHECK rules, record validation.

Parquet tables do not enforce constraints, so each check is a job that splits
rows into kept and rejected sets (with a reason) instead of failing an insert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.columns import parse_si_count

# Statuses a polled observation may carry, exact case.
OBSERVATION_STATUSES = ["CHANGED", "FAILED", "BANNED"]


def check_not_null(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column present, and the rest with ``reason = missing_<col>``."""
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def check_unique(df: DataFrame, key: str, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """UNIQUE / PRIMARY KEY: the first row of each key (by ``order``) wins, the rest are rejected.

    ``order`` are sort-key expressions (ascending); all columns follow as final
    tie-breakers. The winner is a ``min(struct)`` partial aggregate, so a key with
    many rows is combined map-side; the rejects are every row minus one copy of
    each winner (``exceptAll``), exact repeats included.
    """
    cols = df.columns
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    kept = df.groupBy(key).agg(F.min(sort_key).alias("_w")).select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    rejected = df.exceptAll(kept)
    return kept, rejected


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (orphans)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.filter(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("_pk"), "left_anti"
    )


def check_predicate(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where a CHECK rule is false; a NULL (unknown) result passes."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)`` with its NULL semantics.

    A NULL on the right makes the predicate unknown for every row, so nothing is
    returned; a NULL on the left is returned only when the right side is empty.
    Planned as an anti join plus two scalar ``EXISTS`` subqueries, rather than a
    null-aware join that must broadcast the right side.
    """
    keys = right.select(F.col(right_key).alias("_k"))
    right_has_null = keys.filter(F.col("_k").isNull()).exists()
    right_empty = ~keys.exists()
    matched_out = left.filter(F.col(left_key).isNotNull()).join(
        keys.filter(F.col("_k").isNotNull()).distinct(), F.col(left_key) == F.col("_k"), "left_anti"
    )
    null_rows = left.filter(F.col(left_key).isNull() & right_empty)
    return matched_out.unionByName(null_rows).filter(~right_has_null)


def validate_observations(obs: DataFrame) -> DataFrame:
    """Every observation with its parsed ``view`` and the first failing check as ``reason``.

    Checks in order: missing_url, missing_checked_at, bad_status, then for CHANGED
    rows only: missing_post_id, bad_view, missing_comment_count,
    missing_created_at, missing_keyword (NULL; an empty keyword is valid).
    """
    view = parse_si_count("view_text")
    changed = F.coalesce(F.col("status") == "CHANGED", F.lit(False))
    known = F.coalesce(F.col("status").isin(*OBSERVATION_STATUSES), F.lit(False))
    reason = (
        F.when(F.col("url").isNull(), "missing_url")
        .when(F.col("checked_at").isNull(), "missing_checked_at")
        .when(~known, "bad_status")
        .when(changed & F.col("post_id").isNull(), "missing_post_id")
        .when(changed & F.col("view").isNull(), "bad_view")
        .when(changed & F.col("comment_count").isNull(), "missing_comment_count")
        .when(changed & F.col("created_at").isNull(), "missing_created_at")
        .when(changed & F.col("keyword").isNull(), "missing_keyword")
    )
    return obs.withColumn("view", view).withColumn("reason", reason)
