"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corvid.session import run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage, and the rows survive a lost executor. What was shuffled for
    the table is deleted once it is written.
    """
    spark = frame.sparkSession
    path, before = run_dir(spark, job), spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
