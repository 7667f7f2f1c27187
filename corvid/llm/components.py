"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored


def _downward(frame: DataFrame) -> DataFrame:
    """Links as (high, low), once each, without loops."""
    return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b`` (direction and repeats don't matter);
    null ends are left out. Returns ``node`` and ``component``, a row for each id
    that has a link to another.

    Every round first hangs the higher neighbours of each id on its lowest
    neighbour, then does the same for the lower ones, until nothing moves; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(_downward(links), "components")
    before = None
    while True:
        size, digest = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, digest) == before or not size:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = size, digest
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        higher = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        higher = _downward(higher)
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(lowest, "a").select("b", F.col("low")).toDF("a", "b")
        edges = stored(_downward(lower.union(lowest.select("a", "low"))), "components")
