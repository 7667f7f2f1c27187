"""Table profiling: column profile, describe, histograms, correlations, frequencies.

Each statistic over many columns is one aggregation pass (or one pass over the
unpivoted long form), never a loop of per-column jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.sequence import exact_percentiles
from corvid.session import ship_package


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type, row count, non-NULL count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "rows", "e.non_null"
    )


def to_long(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) into (column_name, value) rows."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, name, value
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate over the long form; quartiles from a
    distributed range sort, so no column's values are gathered in one buffer.
    """
    long = to_long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quart = exact_percentiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return moments.join(quart.drop("n"), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins [lo+(i-1)w, lo+iw) per column over non-NULL values; last bin closed.

    All bins appear, with count 0 where empty. A value's bin is checked against the
    reported bounds, so float rounding never places a value outside its bin.
    """
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def bound(i):
        return F.col("lo") + (i * F.col("w"))

    grid = stats.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "column_name", "bin", bound(F.col("bin") - 1).alias("lower"), bound(F.col("bin")).alias("upper")
    )
    guess = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    ).cast("int")
    placed = long.join(F.broadcast(stats), "column_name").withColumn("_b", guess)
    low_of = bound(F.col("_b") - 1)
    high_of = bound(F.col("_b"))
    placed = placed.withColumn(
        "_b",
        F.when((F.col("w") > 0) & (F.col("_b") > 1) & (F.col("value") < low_of), F.col("_b") - 1)
        .when((F.col("w") > 0) & (F.col("_b") < bins) & (F.col("value") >= high_of), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = placed.groupBy("column_name", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("count")
    )


def _pair_stats(a: str, b: str):
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    cov = F.covar_samp(x, y)
    return F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL with fewer than two such rows or a constant column. One aggregate computes
    every unordered pair once; both orders are emitted, and the diagonal is 1.
    """
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        sd = F.stddev_samp(F.col(a))
        aggs.append(F.when(sd > 0, F.lit(1.0)).alias(f"_c{i}_{i}"))
    for (i, a), (j, b) in combinations(list(enumerate(cols)), 2):
        aggs.append(_pair_stats(a, b).alias(f"_c{i}_{j}"))
    one = typed.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"_c{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(key).alias("corr")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


PAIR_SUMS = ["n", "x", "y", "xx", "yy", "xy", "odd"]
PAIR_ENDS = ["x_low", "y_low", "x_high", "y_high"]


def _pair_sums(centre: list[float]):
    """Per task, one row for each pair of columns: sums over the rows that have both values.

    Values count from ``centre``, which keeps the squares small. ``odd`` counts values
    that aren't finite.
    """
    k = len(centre)
    a, b = np.triu_indices(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((5, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            given = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns])
            odd = given & ~np.isfinite(x)
            x = np.where(given & ~odd, x - centre, 0)
            both = given.astype(float)
            sums += [both.T @ both, x.T @ both, (x * x).T @ both, x.T @ x, odd.T @ both]
            for value, ends, pick in ((np.inf, low, np.minimum), (-np.inf, high, np.maximum)):
                held = np.where(given, x, value)
                whole = pick.reduce(held, 0)
                for j in range(k):
                    there = given[:, j]
                    ends[:, j] = pick(ends[:, j], whole if there.all() else pick.reduce(held[there], 0, initial=value))
        n, x, xx, xy, odd = sums
        columns = [n[a, b], x[a, b], x[b, a], xx[a, b], xx[b, a], xy[a, b], odd[a, b] + odd[b, a],
                   low[a, b], low[b, a], high[a, b], high[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, *columns)], ["a", "b", *PAIR_SUMS, *PAIR_ENDS])

    return run


def corr_matrix_wide(df: DataFrame, cols: list[str]) -> DataFrame:
    """The same result as ``corr_matrix`` for dozens or hundreds of columns.

    One scan: each task adds up matrix products of its rows, and only one row for each
    pair of columns and task is shuffled. Two columns with a value that isn't finite have NaN.
    """
    ship_package(df.sparkSession)
    names = [f"c{i}" for i in range(len(cols))]
    typed = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    start = typed.limit(1000).agg(*[F.min(F.when(F.abs(n) < float("inf"), F.col(n))).alias(n) for n in names]).first()
    centre = [start[n] or 0.0 for n in names]
    schema = "a long, b long, " + ", ".join(f"{c} double" for c in (*PAIR_SUMS, *PAIR_ENDS))
    sums = typed.mapInArrow(_pair_sums(centre), schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in PAIR_SUMS],
        *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in PAIR_ENDS],
    )

    def spread(square: str, total: str):
        return F.sqrt(F.greatest(F.col(square) - F.col(total) * (F.col(total) / F.col("n")), F.lit(0.0)))

    shared = F.col("xy") - F.col("x") * (F.col("y") / F.col("n"))
    corr = (
        F.when(F.col("n") < 2, None)
        .when(F.col("odd") > 0, F.when(F.col("a") == F.col("b"), 1.0).otherwise(float("nan")))
        .when((F.col("x_low") == F.col("x_high")) | (F.col("y_low") == F.col("y_high")), None)
        .when(F.col("a") == F.col("b"), 1.0)
        .otherwise(F.try_divide(shared, spread("xx", "x") * spread("yy", "y")))
    )
    k = len(cols)
    grid = df.sparkSession.range(k * k).select(F.floor(F.col("id") / k).alias("i"), (F.col("id") % k).alias("j"))
    same = (F.least("i", "j") == F.col("a")) & (F.greatest("i", "j") == F.col("b"))
    labels = F.array(*[F.lit(c) for c in cols])
    return grid.join(sums.select("a", "b", corr.alias("corr")), same, "left").select(
        F.get(labels, F.col("i").cast("int")).alias("col_a"), F.get(labels, F.col("j").cast("int")).alias("col_b"), "corr"
    )


def corr_with_target(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Correlation of each column with ``target``, ranked by absolute value (NULL last)."""
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in [target, *cols]])
    one = typed.agg(*[_pair_stats(c, target).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("corr")) for c in cols]
    rows = one.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.corr")
    # One row per column: this window orders a handful of rows, not the data.
    w = Window.orderBy(F.abs(F.col("corr")).desc_nulls_last(), F.col("column_name"))
    return rows.withColumn("strength_rank", F.row_number().over(w))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (
        df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col).asc())
    )


def crosstab(df: DataFrame, row: str, col: str, values: list) -> tuple[DataFrame, DataFrame]:
    """Long form (count per observed pair) and wide form (one column per listed value).

    The wide form is pivoted from the long form, so absent pairs are NULL, not 0,
    and values outside ``values`` are not shown.
    """
    long = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    wide = long.groupBy(row).pivot(col, values).agg(F.first("n"))
    return long, wide
