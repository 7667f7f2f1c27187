"""ETL run-log jobs: stage runs, their durations and the latest access per URL.

Lines are ``time,stage,start`` or ``time,stage,end,taken[,url]`` with time as
``yyyy-MMMM-dd-HH-mm-ss`` and taken as seconds with an ``s`` suffix. A log has
only a handful of stages, so pairing starts with ends never windows over a whole
stage: the sequence is bucketed by ranges of line numbers (``carry_last``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.columns import parse_log_time, to_http_date, try_cast
from corvid.operators.sequence import carry_last, exact_percentiles
from corvid.plans.common import load

LINES_PER_BUCKET = 1 << 20


def parse_log(log: DataFrame) -> DataFrame:
    """Trimmed lines split on commas; lines with fewer than three fields are dropped."""
    parts = F.split(F.trim(F.col("line")), ",")
    n = F.size(parts)

    def part(i: int) -> F.Column:
        return F.try_element_at(parts, F.lit(i + 1))

    return log.select(
        "line_no",
        parse_log_time(part(0)).alias("time"),
        part(1).alias("stage"),
        part(2).alias("event"),
        part(3).alias("taken"),
        part(4).alias("url"),
        n.alias("_fields"),
    ).filter(F.col("_fields") >= 3).drop("_fields")


def stage_runs(log: DataFrame) -> DataFrame:
    """One row per start line, paired with the next event of its stage when that is an end."""
    ev = parse_log(log).filter(F.col("event").isin("start", "end"))
    nxt = F.struct("event", "time", "taken", "url")
    paired = carry_last(
        ev, ["stage"], ["line_no"], nxt, F.floor(F.col("line_no") / LINES_PER_BUCKET), "_next", ascending=False
    )
    ends = F.col("_next.event") == "end"
    taken = F.regexp_replace(F.trim(F.col("_next.taken")), "s$", "")
    return paired.filter(F.col("event") == "start").select(
        F.col("line_no").alias("start_line"),
        "stage",
        F.col("time").alias("started_at"),
        F.when(ends, F.col("_next.time")).alias("ended_at"),
        F.when(ends, try_cast(taken, "double")).alias("taken_s"),
        F.when(ends, F.timestamp_diff("SECOND", F.col("time"), F.col("_next.time"))).alias("elapsed_s"),
        F.when(ends, F.col("_next.url")).alias("url"),
    )


def run_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return stage_runs(load(spark, root, "run_log"))


def stage_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: runs, finished runs, exact median, min and max of recorded time taken."""
    runs = stage_runs(load(spark, root, "run_log"))
    counts = runs.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("ended_at").alias("finished"),
        F.min("taken_s").alias("min_s"),
        F.max("taken_s").alias("max_s"),
    )
    med = exact_percentiles(runs, ["stage"], "taken_s", [0.5], ["median_s"]).drop("n")
    return counts.join(med, "stage", "left").select("stage", "runs", "finished", "median_s", "min_s", "max_s")


def latest_access_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Per URL of an end line, the greatest parsed time and that line's number."""
    ev = parse_log(load(spark, root, "run_log")).filter(F.col("event") == "end")
    ev = ev.withColumn("url", F.trim(F.col("url"))).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    best = F.max(F.struct(F.col("time"), F.col("line_no"))).alias("_b")
    return ev.groupBy("url").agg(best).select("url", F.col("_b.time").alias("last_access"), F.col("_b.line_no").alias("line_no"))


def fetch_if_modified_since(spark: SparkSession, root: str, log_zone: str = "Asia/Seoul") -> DataFrame:
    """Per URL, the ``If-Modified-Since`` header for its next conditional fetch.

    The latest recorded access (log times are wall time in ``log_zone``) is shifted
    to GMT and formatted as an HTTP date, so an unchanged page answers 304.
    """
    latest = latest_access_per_url(spark, root)
    return latest.select("url", "last_access", to_http_date("last_access", log_zone).alias("if_modified_since"))


# Reference SQL (DuckDB). Month names map through strptime's %B.
_PARSED_SQL = """
parsed AS (
  SELECT line_no, string_split(trim(line), ',') AS p FROM run_log),
ev AS (
  SELECT line_no, try_strptime(p[1], '%Y-%B-%d-%H-%M-%S') AS time, p[2] AS stage, p[3] AS event,
         CASE WHEN len(p) >= 4 THEN p[4] END AS taken, CASE WHEN len(p) >= 5 THEN p[5] END AS url
  FROM parsed WHERE len(p) >= 3)
"""

RUN_STAGE_DURATIONS_SQL = f"""
WITH {_PARSED_SQL}, se AS (
  SELECT *, lead(event) OVER w AS n_event, lead(time) OVER w AS n_time, lead(taken) OVER w AS n_taken,
         lead(url) OVER w AS n_url
  FROM ev WHERE event IN ('start', 'end') WINDOW w AS (PARTITION BY stage ORDER BY line_no))
SELECT line_no AS start_line, stage, time AS started_at,
       CASE WHEN n_event = 'end' THEN n_time END AS ended_at,
       CASE WHEN n_event = 'end' THEN TRY_CAST(regexp_replace(trim(n_taken), 's$', '') AS DOUBLE) END AS taken_s,
       CASE WHEN n_event = 'end' THEN date_diff('second', time, n_time) END AS elapsed_s,
       CASE WHEN n_event = 'end' THEN n_url END AS url
FROM se WHERE event = 'start'
"""

STAGE_DURATION_SUMMARY_SQL = f"""
WITH runs AS ({RUN_STAGE_DURATIONS_SQL})
SELECT stage, count(*) AS runs, count(ended_at) AS finished, median(taken_s) AS median_s,
       min(taken_s) AS min_s, max(taken_s) AS max_s
FROM runs GROUP BY stage
"""

LATEST_ACCESS_PER_URL_SQL = f"""
WITH {_PARSED_SQL}
SELECT trim(url) AS url, max(time) AS last_access, arg_max(line_no, (time, line_no)) AS line_no
FROM ev WHERE event = 'end' AND url IS NOT NULL AND trim(url) <> '' GROUP BY 1
"""

FETCH_IF_MODIFIED_SINCE_SQL = f"""
WITH a AS ({LATEST_ACCESS_PER_URL_SQL})
SELECT url, last_access, strftime(last_access - INTERVAL 9 HOUR, '%a, %d %b %Y %H:%M:%S GMT') AS if_modified_since
FROM a
"""
