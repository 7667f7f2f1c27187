"""Sinks: tables, JSON, CSV, schema-conformed and partitioned Parquet, audit rows.

Writers return the written data read back from storage, which both proves the
write and cuts the lineage, so later steps never recompute the upstream plan.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.session import ship_package

#: Folder name of a partition whose value is NULL or empty.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Characters that stand as %XX in folder names of partitions.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Fixed output schema: fields in schema order, cast; extras dropped, absent ones NULL."""
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def sink_parquet(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write Parquet (Snappy), optionally conformed to ``schema``; return the read-back."""
    out = conform(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def sink_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    schema: T.StructType | None = None,
    spread: list[str] | None = None,
    replace_written_only: bool = True,
) -> DataFrame:
    """Parquet partitioned by ``partition_cols``.

    With ``replace_written_only`` (dynamic partition overwrite) only the partitions
    present in ``df`` are replaced, so re-running one day leaves the other days; a
    job writing into a fresh folder can skip the staging and renames that costs.

    Rows are range-partitioned on the partition columns plus ``spread`` (a column
    that varies inside one partition value), so each task writes a contiguous run of
    partition values, a hot value is split over several tasks rather than one, and
    the file count stays near the task count plus the number of values. The task
    count is explicit (``spark.sql.shuffle.partitions``): file creation, not data
    volume, dominates such writes, so they must not be coalesced into one task.

    In a fresh folder on a mounted file system, tasks write the files with Arrow: there,
    Spark's writer starts a process for every new file and folder to set its permissions.
    """
    out = conform(df, schema) if schema is not None else df
    keys = [*partition_cols, *(spread or [])]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = out.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    folder = None if replace_written_only else _mounted(df.sparkSession, path)
    if folder is not None:
        return _sink_small_files(placed, path, folder, partition_cols)
    (
        placed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if replace_written_only else "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return df.sparkSession.read.schema(out.schema).parquet(path).select(*out.columns)


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python opens it, or None where only Spark's file systems reach it."""
    found = re.fullmatch(r"(?:([\w+.-]+):(?://[^/]*)?)?(/.*)", path)
    if found is None:
        return None
    scheme = found[1] or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").split(":")[0]
    return found[2] if scheme == "file" else None


def _sink_small_files(placed: DataFrame, path: str, folder: str, partition_cols: list[str]) -> DataFrame:
    """Write rows that are sorted by partition, replacing ``path``; return them from one compact copy.

    The files appear under ``path`` once all of them are written. The same pass stores the
    landed rows together in ``_rows``, which readers of ``path`` skip: opening a file per
    partition again would cost more than writing it did.
    """
    spark = placed.sparkSession
    ship_package(spark)
    # Spark empties the folder; the mark of success follows at the end.
    placed.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).partitionBy(*partition_cols).parquet(path)
    unfinished = f"{folder}/_unfinished"
    os.makedirs(unfinished)
    values = placed.withColumn("_values", F.array(*[F.col(c).cast("string") for c in partition_cols]))
    landed = sink_parquet(values.mapInArrow(_partition_files(unfinished, partition_cols), placed.schema), f"{path}/_rows")
    for name in os.listdir(unfinished):
        os.rename(f"{unfinished}/{name}", f"{folder}/{name}")
    with suppress(OSError):  # an abandoned attempt of a task may still write there
        os.rmdir(unfinished)
    open(f"{folder}/_SUCCESS", "w").close()
    # As when read from the folders, where an empty value is NULL.
    return landed.withColumns({c: F.when(F.col(c).cast("string") != "", F.col(c)) for c in partition_cols})


def _partition_files(folder: str, partition_cols: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass that writes each run of rows with equal ``_values`` to one file and hands the rows on.

    Files are numbered within their task and renamed when complete: values that share a folder
    (NULL and the empty text) keep files of their own, and a repeated task replaces its files.
    """

    def place(values: list[str | None]) -> str:
        escaped = [ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", v) if v else NO_VALUE for v in values]
        return "/".join([folder, *(f"{c}={v}" for c, v in zip(partition_cols, escaped))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        current, target, name, number, writer = None, None, None, 0, None

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(f"{target}/.{name}.{task.taskAttemptId()}", f"{target}/{name}")

        for batch in batches:
            rows = pa.Table.from_batches([batch]).drop_columns(["_values"])
            stored, start = rows.drop_columns(partition_cols), 0
            for values, group in groupby(batch.column("_values").to_pylist()):
                if values != current:
                    finish()
                    current, target, number = values, place(values), number + 1
                    name = f"part-{task.partitionId():05d}-{number:06d}.snappy.parquet"
                    os.makedirs(target, exist_ok=True)
                    writer = pq.ParquetWriter(f"{target}/.{name}.{task.taskAttemptId()}", stored.schema)
                size = sum(1 for _ in group)
                writer.write_table(stored.slice(start, size))
                start += size
            yield from rows.to_batches()
        finish()

    return run


def sink_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace catalog table ``name`` stored at ``path``; return the table."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def sink_json(df: DataFrame, path: str) -> DataFrame:
    """JSON Lines records, one object per row; return the read-back with the same schema."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", header: bool = True) -> None:
    """CSV with a header (or tab-separated counts with ``sep='\\t'``); ``mode`` may be append."""
    df.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)


def export_csv(table: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Export a table as UTF-8 CSV files that each begin with the column names; return the read-back.

    Values come back as they were: quotes are doubled, backslashes mean nothing, and NULL
    (nothing between the commas) differs from the empty text (two quotes). A text may hold
    line breaks, so one task reads a file; that is why files are limited in rows.
    """
    options = {
        "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    table.write.options(**options, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)
    # The reader puts this value where nothing stands; drawn after the texts were written, it is none of them.
    nothing = uuid.uuid4().hex
    return table.sparkSession.read.schema(table.schema).options(**options, nullValue=nothing, emptyValue="", multiLine="true").csv(path)


def sink_audit(
    written: DataFrame,
    path: str,
    checked_at: str,
    key: str,
    platform: str,
    location: str,
) -> DataFrame:
    """Append one audit row per written (checked_at, key) group.

    The audit rows are derived from what was read back after the write, so they
    never describe data that failed to land.
    """
    audit = (
        written.select(F.col(checked_at).alias("checked_at"), F.col(key).alias("keywords_str"))
        .distinct()
        .withColumn("platform", F.lit(platform))
        .withColumn("location", F.lit(location))
    )
    audit.write.mode("append").parquet(path)
    return written.sparkSession.read.parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot written by one of the sinks above."""
    return spark.read.schema(schema).parquet(path)
