"""Table maintenance on immutable Parquet snapshots.

Parquet tables reject UPDATE, DELETE, MERGE and column retyping, so each mutation
here is a function from one snapshot (a DataFrame) to the next, written by the
caller to a new location. Catalog objects (tables, views, saved queries) use
Spark SQL directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.sinks import sink_table


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """CREATE TABLE ... AS SELECT: a catalog table stored at ``path`` (replaced if present)."""
    return sink_table(df, name, path)


def drop_table(spark: SparkSession, name: str) -> None:
    """DROP TABLE IF EXISTS (the catalog entry; files of an external table stay)."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def insert_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """INSERT INTO some columns: missing columns take ``defaults`` (else NULL).

    Defaults are column expressions, e.g. ``F.lit(as_of_date)`` for a creation date.
    """
    filled = rows
    for col, expr in (defaults or {}).items():
        if col not in filled.columns:
            filled = filled.withColumn(col, expr)
    typed = filled.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name in filled.columns]
    )
    return table.unionByName(typed, allowMissingColumns=True).select(*table.columns)


def update_where(table: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET col = expr WHERE cond (a NULL condition leaves the row as it is)."""
    hit = F.coalesce(cond, F.lit(False))
    return table.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_where(table: DataFrame, cond: Column | None = None) -> DataFrame:
    """DELETE ... WHERE cond (rows where it is NULL stay); with no condition, TRUNCATE."""
    if cond is None:
        return table.limit(0)
    return table.filter(~F.coalesce(cond, F.lit(False)))


def create_view(df: DataFrame, name: str) -> DataFrame:
    """CREATE OR REPLACE TEMPORARY VIEW; returns the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_saved_query(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A named, parameterised query: a temporary SQL table function.

    ``params`` like ``"zone INT"``, ``returns`` like ``"pu_location_id INT, trips BIGINT"``
    and ``body`` a SELECT that may name the parameters; call it as
    ``SELECT * FROM name(value)``. Names are validated as identifiers.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not an identifier: {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) RETURN {body}")
