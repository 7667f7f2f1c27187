"""Order-dependent building blocks that stay distributed when one key is hot.

Spark windows put every row of a ``partitionBy`` key into one task. For jobs
where a single stage, url or column may hold a large share of all rows, these
helpers split the ordered sequence into buckets (by a range of the ordering key
or by a range sort) and fix up bucket boundaries with a small summary table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import checkpoint_root


#: Relative rank accuracy of the approximate percentiles that bracket exact ones. In groups
#: of fewer rows than its double, brackets would be narrower than a row and are left open.
BRACKET_ACCURACY = 10_000
#: Distinct values of a group that one task sorts at most; more are narrowed down again.
MOST_SORTED = 1_000_000
#: Parts into which the distinct values are divided for that.
NARROWING_PARTS = 200


def ordinal_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    num_partitions: int | None = None,
    pos_col: str = "pos",
) -> tuple[DataFrame, DataFrame]:
    """0-based position of every row inside its group, in ``order_cols`` order.

    The rows are range-partitioned and sorted on ``group_cols + order_cols``, so a
    large group is spread over many tasks. Within a task, positions come from
    ``monotonically_increasing_id`` right after the sort; a small table with one
    row per (task, group) gives each task's offset inside the group.

    Returns ``(rows with pos_col, group sizes with column n)``. Ties in the
    ordering get distinct but arbitrary positions, so order by a unique key when
    positions must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
    )
    # The bounds of a range sort are sampled anew in each run, so rows and offsets must
    # come from one and the same run of it.
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    per_task = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    sizes = offsets.groupBy(*group_cols).agg(F.sum("_cnt").alias("n"))
    o = offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_first", "_before"
    )
    cond = ranged["_pid"] == o["_opid"]
    for c in group_cols:
        cond = cond & ranged[c].eqNullSafe(o[f"_o_{c}"])
    placed = (
        ranged.join(o, cond, "inner")
        .withColumn(pos_col, F.col("_local") - F.col("_first") + F.col("_before"))
        .drop("_pid", "_opid", "_local", "_first", "_before", *[f"_o_{c}" for c in group_cols])
    )
    return placed, sizes


def _narrowed(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only the values near the wanted positions ``_low`` and ``_high`` of each key.

    ``counts`` has each distinct value ``_v`` with its ``count``. Approximate percentiles
    part the values of a key; the parts' sums tell which of them hold the positions, which
    are then counted from the first value that stays.
    """
    grid = [i / NARROWING_PARTS for i in range(1, NARROWING_PARTS)]
    ends = counts.groupBy(*keys).agg(F.percentile_approx("_v", grid, BRACKET_ACCURACY).alias("_ends"))
    part = F.size(F.filter("_ends", lambda end: end < F.col("_v")))
    parted = null_safe_join(counts, ends, keys).withColumn("_part", part).drop("_ends")
    upto = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    sums = parted.groupBy(*keys, "_part").agg(F.sum("count").alias("_sum"), F.first("_low").alias("_l"), F.first("_high").alias("_h"))
    sums = sums.withColumn("_end", F.sum("_sum").over(upto)).withColumn("_start", F.col("_end") - F.col("_sum"))
    near = sums.filter((F.col("_start") <= F.col("_h")) & (F.col("_end") > F.col("_l")))
    kept = near.withColumn("_before", F.min("_start").over(Window.partitionBy(*keys))).select(*keys, "_part", "_before")
    moved = {name: F.col(name) - F.col("_before") for name in ("_low", "_high")}
    return null_safe_join(parted, kept, [*keys, "_part"]).withColumns(moved).drop("_part", "_before")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where NULL equals NULL; the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys])
    return left.join(renamed, same).drop(*[f"_r_{c}" for c in keys])


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: list[float],
    names: list[str] | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation (position ``q*(n-1)``) per group.

    NULL values are ignored. Approximate percentiles just below and above each quantile
    bracket the wanted positions. One pass counts what lies below each bracket, and only
    the distinct values inside are looked at further. While a group has more of them than
    one task should sort, they are narrowed down again. Returns ``group_cols``, ``n`` and
    one column per quantile.
    """
    names = names or [f"q{int(round(q * 100))}" for q in quantiles]
    if not group_cols:
        whole = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, quantiles, names)
        return whole.drop("_all")
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    k, margin = len(quantiles), 10 / BRACKET_ACCURACY
    ends = [max(0.0, q - margin) for q in quantiles] + [min(1.0, q + margin) for q in quantiles]
    bounds = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", ends, BRACKET_ACCURACY).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    small = F.col("n") < 2 * BRACKET_ACCURACY
    open_ends = F.concat(F.array_repeat("_min", k), F.array_repeat("_max", k))
    bounds = bounds.select(*group_cols, "n", F.when(small, open_ends).otherwise(F.col("_b")).alias("_b"))
    placed = null_safe_join(vals, bounds, group_cols)
    below = placed.groupBy(*group_cols).agg(
        F.first("n").alias("n"), F.array(*[F.count_if(F.col("_v") < F.col("_b")[i]) for i in range(k)]).alias("_below")
    )
    inside = F.array_compact(F.array(*[F.when(F.col("_v").between(F.col("_b")[i], F.col("_b")[i + k]), i) for i in range(k)]))
    counts = placed.select(*group_cols, "_v", F.explode(inside).alias("_q")).groupBy(*group_cols, "_q", "_v").count()
    at = F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_q") + 1) * (F.col("n") - 1)
    before = F.element_at("_below", F.col("_q") + 1)
    keys = [*group_cols, "_q"]
    counts = null_safe_join(counts, below, group_cols).select(
        *keys, "_v", "count", "n", (at - F.floor(at)).alias("_share"),
        (F.floor(at) - before).alias("_low"), (F.ceil(at) - before).alias("_high"),
    )
    checkpoint_root(df.sparkSession)
    counts = counts.checkpoint()
    most = None
    while (left := counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > MOST_SORTED and left != most:
        most, counts = left, _narrowed(counts, keys).checkpoint()
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("count").over(upto)).withColumn("_start", F.col("_end") - F.col("count"))
    value = lambda wanted: F.max(F.when((F.col("_start") <= F.col(wanted)) & (F.col(wanted) < F.col("_end")), F.col("_v")))
    found = ranked.groupBy(*keys).agg(F.first("n").alias("n"), F.first("_share").alias("_share"), value("_low").alias("_lo"), value("_high").alias("_hi"))
    result = F.col("_lo") + F.col("_share") * (F.col("_hi") - F.col("_lo"))
    return found.groupBy(*group_cols).agg(
        F.first("n").alias("n"), *[F.max(F.when(F.col("_q") == i, result)).alias(name) for i, name in enumerate(names)]
    )


def assign_ids(df: DataFrame, order_cols: list[str], start: Column | int, id_col: str = "id") -> DataFrame:
    """Dense ids ``start, start+1, ...`` in ``order_cols`` order (which should be unique).

    Uses a distributed range sort instead of a global ``row_number`` window, which
    would move every row into one task.
    """
    placed, _ = ordinal_positions(df, [], order_cols, pos_col="_pos")
    base = start if isinstance(start, Column) else F.lit(start)
    return placed.withColumn(id_col, (base + F.col("_pos")).cast("bigint")).drop("_pos")


def carry_last(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value: Column,
    bucket: Column,
    out_col: str,
    ascending: bool = True,
) -> DataFrame:
    """For each row, the last non-NULL ``value`` among strictly earlier rows of its partition.

    "Earlier" follows ``order_cols`` (reversed when ``ascending`` is False, which
    gives the first value among later rows). ``bucket`` must be monotone in the
    order, e.g. the day of a timestamp or a range of line numbers; windows run per
    (partition, bucket), so a hot partition key is spread over its buckets, and a
    per-bucket summary carries values across bucket boundaries.
    """
    order = [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last() for c in order_cols]
    b = "_bucket"
    d = df.withColumn(b, bucket).withColumn("_val", value)
    w_in = Window.partitionBy(*partition_cols, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.last("_val", ignorenulls=True).over(w_in))
    rank_key = F.struct(*[F.col(c) for c in order_cols])
    if not ascending:
        # max_by picks the greatest key; for a reversed order use the least key instead.
        last_in_bucket = F.min_by("_val", F.when(F.col("_val").isNotNull(), rank_key))
    else:
        last_in_bucket = F.max_by("_val", F.when(F.col("_val").isNotNull(), rank_key))
    summary = d.groupBy(*partition_cols, b).agg(last_in_bucket.alias("_blast"))
    b_order = F.col(b).asc() if ascending else F.col(b).desc()
    w_b = Window.partitionBy(*partition_cols).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_blast", ignorenulls=True).over(w_b)).drop("_blast")
    s = summary.select(*[F.col(c).alias(f"_s_{c}") for c in partition_cols], F.col(b).alias("_s_b"), "_carry")
    cond = d[b] == s["_s_b"]
    for c in partition_cols:
        cond = cond & d[c].eqNullSafe(s[f"_s_{c}"])
    out = d.join(s, cond, "left").withColumn(out_col, F.coalesce(F.col("_in"), F.col("_carry")))
    return out.drop(b, "_val", "_in", "_carry", "_s_b", *[f"_s_{c}" for c in partition_cols])
