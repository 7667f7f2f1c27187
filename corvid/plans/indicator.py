"""Economic indicator jobs: nested JSON responses to long, enriched and ranked tables.

Responses look like ``{"values": {INDICATOR: {ALPHA_3: {"YEAR": value}}}}``. They
are parsed once as VARIANT, which keeps JSON numbers apart from strings, so a
quoted ``"12"`` or a ``null`` yields no row while ``12`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.columns import try_cast
from corvid.operators.windows import latest_per_key, top_k_mean
from corvid.plans.common import load
from corvid.session import run_dir
from corvid.sources.sinks import sink_parquet, sink_table

# Variant type names that are JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

INDICATOR = "NGDPD"
YEAR = 2024
FIRST_YEAR, LAST_YEAR = 1980, 2030


def _series(body_col: str = "body", indicator_col: str = "indicator"):
    values = F.try_variant_get(F.try_parse_json(F.col(body_col)), "$.values", "map<string,variant>")
    return F.try_variant_get(F.try_element_at(values, F.col(indicator_col)), "$", "map<string,variant>")


def check_docs(docs: DataFrame) -> DataFrame:
    """Docs with a ``reason``: NULL when the body holds an object at ``values.<indicator>``."""
    parsed = F.try_parse_json(F.col("body"))
    return docs.select(
        "doc_id", "indicator", "url", "fetched_at",
        F.when(parsed.isNull(), F.lit("unparseable"))
        .when(_series().isNull(), F.lit("no_series"))
        .alias("reason"),
    )


def indicator_values(docs: DataFrame) -> DataFrame:
    """Long rows ``(indicator, code, year, value)`` of the latest valid doc per indicator.

    The latest doc is chosen on metadata only (a partial aggregate), then just
    those bodies are exploded: one row per country code and year whose value is a
    JSON number. Aggregate codes are kept.
    """
    checked = check_docs(docs).filter(F.col("reason").isNull())
    latest = latest_per_key(checked, ["indicator"], ["fetched_at", "doc_id"], ["doc_id"])
    chosen = docs.join(latest, ["indicator", "doc_id"], "left_semi")
    by_code = chosen.select("indicator", F.explode(_series()).alias("code", "_cv"))
    by_year = by_code.select(
        "indicator", "code",
        F.explode(F.try_variant_get(F.col("_cv"), "$", "map<string,variant>")).alias("_yk", "_v"),
    )
    return by_year.filter(F.schema_of_variant(F.col("_v")).rlike(_NUMERIC_VARIANT)).select(
        "indicator", "code",
        try_cast(F.col("_yk"), "int").alias("year"),
        F.try_variant_get(F.col("_v"), "$", "double").alias("value"),
    ).filter(F.col("year").isNotNull())


def _year_values(docs: DataFrame, indicator: str, year: int) -> DataFrame:
    v = indicator_values(docs)
    return v.filter((F.col("indicator") == indicator) & (F.col("year") == year))


def json_long(spark: SparkSession, root: str) -> DataFrame:
    """Replace the indicator table with the long rows; report docs that were skipped."""
    docs = load(spark, root, "indicator_docs")
    out = run_dir(spark, "indicator_json_long")
    sink_parquet(check_docs(docs).filter(F.col("reason").isNotNull()), f"{out}/rejected_docs")
    return sink_table(indicator_values(docs), "indicator_values", f"{out}/indicator_values")


def by_country(spark: SparkSession, root: str, indicator: str = INDICATOR, year: int = YEAR) -> DataFrame:
    """One year of an indicator with country name and regions; codes without a country kept."""
    docs, countries = load(spark, root, "indicator_docs", "country_codes")
    out = run_dir(spark, "indicator_by_country")
    countries_t = sink_table(countries, "country_codes", f"{out}/country_codes")
    vals = _year_values(docs, indicator, year)
    enriched = vals.join(
        countries_t.select(F.col("alpha_3").alias("code"), "name", "region", "sub_region"),
        "code", "left",
    ).select("code", "value", "name", "region", "sub_region")
    return sink_table(enriched, "indicator_by_country", f"{out}/indicator_by_country")


def wide(spark: SparkSession, root: str, indicator: str = INDICATOR) -> DataFrame:
    """A row per country code and a column ``yYYYY`` per year 1980-2030 (NULL where absent)."""
    docs = load(spark, root, "indicator_docs")
    vals = indicator_values(docs).filter(F.col("indicator") == indicator)
    years = list(range(FIRST_YEAR, LAST_YEAR + 1))
    pivoted = vals.groupBy("code").pivot("year", years).agg(F.first("value"))
    return pivoted.select("code", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def _ranked_values(spark: SparkSession, root: str, indicator: str, year: int) -> DataFrame:
    docs, countries = load(spark, root, "indicator_docs", "country_codes")
    return _year_values(docs, indicator, year).join(
        countries, F.col("code") == F.col("alpha_3"), "inner"
    )


def region_top5(
    spark: SparkSession, root: str, indicator: str = INDICATOR, year: int = YEAR,
    level: str = "region", k: int = 5,
) -> DataFrame:
    """Flagship report: per region, count and mean of the top-k values, ties kept.

    ``level`` may be ``region``, ``sub_region`` or ``intermediate_region``; a NULL
    level and the empty string are separate groups.
    """
    joined = _ranked_values(spark, root, indicator, year)
    report = top_k_mean(joined.select(F.col(level).alias("region"), "value"), "region", "value", k=k)
    return report.select("region", "n", "mean_value")


def region_members(
    spark: SparkSession, root: str, indicator: str = INDICATOR, year: int = YEAR,
    level: str = "region", which: str = "Asia", k: int = 5,
) -> DataFrame:
    """The top-k countries of one group by value, with rank (parameterised SQL).

    The level column is bound with ``IDENTIFIER`` and the group value as a named
    parameter, so neither is spliced into the SQL text.
    """
    joined = _ranked_values(spark, root, indicator, year)
    return spark.sql(
        """
        SELECT name, alpha_3, value, rnk FROM (
          SELECT name, alpha_3, value,
                 rank() OVER (ORDER BY value DESC) AS rnk
          FROM {joined}
          WHERE IDENTIFIER(:level) = :which AND value IS NOT NULL)
        WHERE rnk <= :k
        """,
        args={"level": level, "which": which, "k": k},
        joined=joined,
    )


def members_over_threshold(
    spark: SparkSession, root: str, indicator: str = INDICATOR, year: int = YEAR, threshold: float = 100.0,
) -> DataFrame:
    """Distinct country names whose value for the year is at least the threshold."""
    joined = _ranked_values(spark, root, indicator, year)
    return joined.filter(F.col("value") >= threshold).select("name").distinct()


# Reference SQL (DuckDB) for the indicator jobs, over views named like the tables.
INDICATOR_VALUES_SQL = """
WITH valid AS (
  SELECT doc_id, indicator, fetched_at, body FROM indicator_docs
  WHERE json_valid(body)
    AND json_type(json_extract(body, '$.values."' || indicator || '"')) = 'OBJECT'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM valid) WHERE rn = 1
), series AS (
  SELECT indicator, json_extract(body, '$.values."' || indicator || '"') AS s FROM latest
), codes AS (
  SELECT indicator, code, json_extract(s, '$."' || code || '"') AS c
  FROM (SELECT indicator, s, unnest(json_keys(s)) AS code FROM series)
), years AS (
  SELECT indicator, code, yk, json_extract(c, '$."' || yk || '"') AS v
  FROM (SELECT indicator, code, c, unnest(json_keys(c)) AS yk FROM codes WHERE json_type(c) = 'OBJECT')
)
SELECT indicator, code, TRY_CAST(yk AS INTEGER) AS year, CAST(v AS DOUBLE) AS value
FROM years
WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(yk AS INTEGER) IS NOT NULL
"""

INDICATOR_BY_COUNTRY_SQL = f"""
WITH v AS ({INDICATOR_VALUES_SQL})
SELECT v.code, v.value, c.name, c.region, c.sub_region
FROM v LEFT JOIN country_codes c ON v.code = c.alpha_3
WHERE v.indicator = 'NGDPD' AND v.year = 2024
"""

INDICATOR_WIDE_SQL = f"""
WITH v AS ({INDICATOR_VALUES_SQL})
SELECT code, {", ".join(f"max(value) FILTER (WHERE year = {y}) AS y{y}" for y in range(1980, 2031))}
FROM v WHERE indicator = 'NGDPD' GROUP BY code
"""

_JOINED_SQL = f"""
WITH v AS ({INDICATOR_VALUES_SQL}),
j AS (SELECT c.*, v.value FROM v JOIN country_codes c ON v.code = c.alpha_3
      WHERE v.indicator = 'NGDPD' AND v.year = 2024)
"""

GDP_REGION_TOP5_SQL = _JOINED_SQL + """
SELECT region, count(*) AS n, round(avg(value), 2) AS mean_value FROM (
  SELECT region, value, rank() OVER (PARTITION BY region ORDER BY value DESC) AS rnk
  FROM j WHERE value IS NOT NULL)
WHERE rnk <= 5 GROUP BY region
"""

GDP_REGION_MEMBERS_SQL = _JOINED_SQL + """
SELECT name, alpha_3, value, rnk FROM (
  SELECT name, alpha_3, value, CAST(rank() OVER (ORDER BY value DESC) AS INTEGER) AS rnk
  FROM j WHERE region = 'Asia' AND value IS NOT NULL)
WHERE rnk <= 5
"""

GDP_MEMBERS_OVER_THRESHOLD_SQL = _JOINED_SQL + """
SELECT DISTINCT name FROM j WHERE value >= 100
"""
