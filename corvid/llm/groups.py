"""Comparing the rows of a group with each other when a group may be of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Lay the rows of each ``key`` out for comparison in tasks of bounded size.

    Groups of one row go. A group of up to ``block`` rows stays together. A larger
    one is cut into blocks by the hash of ``member``, and each pair of blocks
    becomes a cell of its own, so that any two rows still meet exactly once.
    Replaces ``key`` by ``cell`` and ``side`` (0 or 1): in a cell with both sides,
    rows are compared across them only.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    return split_groups(rows.join(sizes, key), key, member, block)


def split_groups(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """The layout of ``in_blocks`` for rows that come with the size of their group as ``group_rows``."""
    blocks = F.ceil(F.col("group_rows") / block).cast("int")
    return (
        rows.withColumn("own", F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
        .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("group_rows", "own", "other", key)
    )


def around_first(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Lay groups out so that the row whose ``member`` is the group's ``key`` meets all others.

    Rows come with ``group_rows`` and go to one cell each; only the first is repeated, once
    for each block. The columns are those of ``in_blocks``.
    """
    blocks = F.ceil(F.col("group_rows") / block).cast("int")
    first = F.col(member) == F.col(key)
    own = F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int")
    return (
        rows.withColumn("part", F.explode(F.when(first, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
        .withColumn("side", (~first).cast("int"))
        .withColumn("cell", F.xxhash64(key, "part"))
        .drop("group_rows", "part", key)
    )


def around_open(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Lay groups out so that every row that isn't ``settled`` meets all others of its group.

    Settled rows don't meet each other: they are repeated once for each block of open
    rows, and groups without open rows go. The columns are those of ``in_blocks``.
    """
    settled = F.col("settled")
    sizes = rows.groupBy(key).agg(F.count_if(~settled).alias("open_rows"), F.count_if(settled).alias("settled_rows"))
    rows = rows.join(sizes.where("open_rows > 0"), key)
    among = split_groups(rows.where(~settled).select(key, member, F.col("open_rows").alias("group_rows")), key, member, block)
    here = F.when(settled, F.col("settled_rows")).otherwise(F.col("open_rows"))
    there = F.when(settled, F.col("open_rows")).otherwise(F.col("settled_rows"))
    across = (
        rows.where("settled_rows > 0")
        .withColumn("own", F.pmod(F.xxhash64(F.lit(7), member), F.ceil(here / block)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.ceil(there / block).cast("int") - 1)))
        .select(
            member, settled.cast("int").alias("side"),
            F.xxhash64(F.lit("across"), key, F.when(settled, F.col("other")).otherwise(F.col("own")),
                       F.when(settled, F.col("own")).otherwise(F.col("other"))).alias("cell"),
        )
    )
    return among.unionByName(across)


def gathered(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``cell`` together, in partitions sorted by it."""
    return rows.repartition("cell").sortWithinPartitions("cell")


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``cell`` of a partition sorted by it, across batch borders."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("cell").to_numpy(zero_copy_only=False)
        if rest and rest[-1].column("cell")[0].as_py() != values[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if start:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)
