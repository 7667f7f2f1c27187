"""An order that mixes sources at target weights, by proportionate-fair scheduling.

Documents of a source form blocks of about equal size, and an order has one slot for each
block. Block number k of a source with weight w may run from slot k / w on and must have
run by slot (k + 1) / w, both rounded outward. Giving every slot to the released block
with the earliest deadline keeps each source within one block of its share at all times.

Weights are multiples of one part in a period of 262,144 slots. After a period every source
has had exactly its share, so the schedule starts anew: one period is scheduled, however
many blocks there are, and documents find their slots in it by a join.
"""

from __future__ import annotations

import heapq
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corvid.sources.tables import read_table

#: Characters of a block.
BLOCK_CHARS = 1 << 17
#: Target weights follow the size of a source to this power, unless they are given.
FLATTEN = 0.7
#: Rows that are numbered together, about.
GROUP_ROWS = 1000
#: Slots after which the schedule repeats; more only if there are over a quarter as many sources.
PERIOD = 1 << 18


def block_slots(weights: list[float], counts: list[int]) -> pa.Table:
    """Earliest-deadline-first over the given number of blocks of each pool: one row for each block.

    Weights are taken as integers of 52 bits, so that releases and deadlines are exact.
    """
    total = sum(weights)
    shares = [max(1, round(w / total * 2**52)) for w in weights]
    whole = sum(shares)
    waiting = [(0, pool) for pool, count in enumerate(counts) if count]
    ready: list[tuple[int, int, int]] = []
    done, slot = [0] * len(counts), 0
    columns = {name: array("q") for name in ("pool", "block", "release", "deadline", "slot")}
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, pool = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(done[pool] + 1) * whole // shares[pool]), pool, release))
        deadline, pool, release = heapq.heappop(ready)
        for column, value in zip(columns.values(), (pool, done[pool], release, deadline, slot)):
            column.append(value)
        done[pool] += 1
        if done[pool] < counts[pool]:
            heapq.heappush(waiting, (done[pool] * whole // shares[pool], pool))
        slot += 1
    return pa.table({name: pa.array(column, pa.int64()) for name, column in columns.items()})


def whole_shares(weights: list[float], period: int) -> list[int]:
    """How many of ``period`` slots each weight gets: one at least, and all of them together."""
    total = sum(weights)
    exact = [w / total * period for w in weights]
    shares = [max(1, int(x)) for x in exact]
    left = period - sum(shares)
    step = 1 if left > 0 else -1
    while left:
        for at in sorted(range(len(shares)), key=lambda i: step * (shares[i] - exact[i])):
            if left and shares[at] + step > 0:
                shares[at] += step
                left -= step
    return shares


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``before``: the size of the documents of the same pool that stand before each.

    Documents fall into small groups by hash. Sums over the groups of a pool and running
    sums within each group add up, so no pool is gathered in one place.
    """
    groups = max(1, docs.count() // GROUP_ROWS)
    placed = docs.withColumn("group", F.pmod("draw", F.lit(groups)))
    sums = placed.groupBy("pool", "group").agg(F.sum("size").alias("sum"))
    earlier = W.partitionBy("pool").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select("pool", "group", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    within = W.partitionBy("pool", "group").orderBy("draw").rowsBetween(W.unboundedPreceding, -1)
    running = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return running.join(offsets, ["pool", "group"]).withColumn("before", F.col("offset") + F.col("within"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
    source_column: str = "source", text_column: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``block`` (number within the source), ``release``, ``deadline``, ``slot`` and ``mixed`` to every row.

    Sorting by ``slot`` gives the mixed order. ``weights`` names sources with their target
    weights; sources without one share the smallest. By default every source is weighted by
    a power of its size.

    ``mixed`` marks the part in which every source keeps to its weight. It ends where the
    first source runs out; no document is repeated. All rows are kept: behind that part the
    slots of a source that has run out stay empty, and the others keep their proportions.

    A null source is a source; a null or empty text takes no room. Repeated rows each have
    a place, and rows of equal ids may stand in either order. Input columns of the five
    names are replaced; others may have any name.
    """
    spark = docs.sparkSession
    docs = docs.drop("block", "release", "deadline", "slot", "mixed")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("size"), F.xxhash64(id_column, source_column).alias("draw"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "source").collect()
    if weights is None:
        weights = {row["source"]: max(row["size"], 1) ** FLATTEN for row in sizes}
    pools = {name: number for number, name in enumerate(weights)}
    held: dict[int, int] = {}
    for row in sizes:
        pool = pools.get(row["source"], len(pools))
        held[pool] = held.get(pool, 0) + row["size"]
    used = sorted(held)  # sources without documents have no slots
    targets = [*weights.values(), min(weights.values(), default=1.0)]
    period = max(PERIOD, 1 << (4 * len(used)).bit_length())
    shares = dict(zip(used, whole_shares([targets[pool] for pool in used], period))) if used else {}
    blocks = {pool: held[pool] // block_chars + 1 for pool in used}
    # The last block may hold nothing, so a source lasts as long as its full blocks do.
    end = min((-(-max(1, blocks[pool] - 1) * period // shares[pool]) for pool in used), default=0)
    number = {pool: at for at, pool in enumerate(used)}
    pool_of = {row["source"]: pools.get(row["source"], len(pools)) for row in sizes}
    names = spark.createDataFrame([(name, number[pool], shares[pool]) for name, pool in pool_of.items()], "name string, pool long, share long")
    table = block_slots([shares[pool] for pool in used], [min(blocks[pool], shares[pool]) for pool in used])
    first = spark.createDataFrame(table.rename_columns(["in_pool", "turn", "release", "deadline", "slot"]))
    # Both small tables go to the documents: joined by shuffles, all texts would move again, by source.
    placed = _numbered(rows.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))))
    placed = placed.withColumn("block", F.floor(F.col("before") / block_chars).cast("long"))
    start = F.expr("block div share") * period
    return placed.join(F.broadcast(first), (F.col("pool") == F.col("in_pool")) & (F.col("block") % F.col("share") == F.col("turn"))).select(
        "row.*", "block", *[(start + F.col(name)).alias(name) for name in ("release", "deadline", "slot")],
        (start + F.col("slot") < end).alias("mixed"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every row of ``documents`` in an order that mixes the sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs.withColumn("n_chars", F.length("text").cast("long"))).drop("text")
