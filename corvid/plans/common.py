"""Shared pieces of the named jobs: loading inputs by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame] | DataFrame:
    """Read the named input tables from ``root`` (one Parquet file per table)."""
    frames = [read_table(spark, root, n) for n in names]
    return frames[0] if len(frames) == 1 else frames
