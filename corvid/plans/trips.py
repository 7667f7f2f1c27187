"""Taxi trip jobs: cleaning, daily and overall metrics, zone reports and profiling.

"Clean" trips have no NULL in any column and a positive total; repeated rows
count each time. Dates are the wall-clock drop-off date as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators import profile
from corvid.plans.common import load
from corvid.session import run_dir
from corvid.sources.sinks import sink_parquet, sink_partitioned
from corvid.sources.tables import SCHEMAS

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def clean_trips(trips: DataFrame, positive_only: bool = True) -> DataFrame:
    """Drop rows with a NULL in any column, then (by default) keep positive totals."""
    out = trips.dropna(how="any")
    return out.filter(F.col("total_amount") > 0) if positive_only else out


def trips_daily(clean: DataFrame) -> DataFrame:
    """Count, revenue and distance per drop-off date."""
    return clean.groupBy(F.to_date("tpep_dropoff_datetime").alias("dropoff_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"),
    )


def trips_summary(clean: DataFrame, days: int | None = None) -> DataFrame:
    """Totals, mean distance and per-day averages in one aggregate.

    ``days`` defaults to the number of distinct drop-off dates observed; ratios are
    NULL when their divisor is 0.
    """
    d = F.lit(days).cast("bigint") if days is not None else F.count_distinct(F.to_date("tpep_dropoff_datetime"))
    one = clean.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"),
        d.alias("days"),
    )
    return one.select(
        "trips", "revenue", "distance",
        F.try_divide(F.col("distance"), F.col("trips")).alias("mean_distance"),
        "days",
        F.try_divide(F.col("trips"), F.col("days")).alias("trips_per_day"),
        F.try_divide(F.col("revenue"), F.col("days")).alias("revenue_per_day"),
    )


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return trips_daily(clean_trips(load(spark, root, "trip_records")))


def summary(spark: SparkSession, root: str, days: int | None = None) -> DataFrame:
    return trips_summary(clean_trips(load(spark, root, "trip_records")), days)


def clean_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Read the trips with their declared schema, clean them and write Parquet by drop-off date.

    Only the partitions written are replaced; the result is read back from storage.
    """
    trips = load(spark, root, "trip_records")
    clean = clean_trips(trips).withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    path = out_path or f"{run_dir(spark, 'trip_clean_export')}/trips"
    schema = T.StructType([*SCHEMAS["trip_records"].fields, T.StructField("dropoff_date", T.DateType())])
    return sink_partitioned(clean, path, ["dropoff_date"], schema, spread=["tpep_dropoff_datetime"])


def od_share(spark: SparkSession, root: str, target: int = 236, k: int = 20) -> DataFrame:
    """Per pick-up zone, the share of its passengers bound for ``target``; the k highest.

    A conditional sum in the same aggregate replaces a join of two aggregates.
    """
    trips = load(spark, root, "trip_records")
    per_zone = trips.groupBy("pu_location_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("do_location_id") == target, F.col("passenger_count"))), F.lit(0.0)
        ).alias("to_target"),
        F.sum("passenger_count").alias("total"),
    )
    shares = per_zone.filter(F.col("total").isNotNull() & (F.col("total") != 0)).withColumn(
        "share", F.col("to_target") / F.col("total")
    )
    return shares.orderBy(F.col("share").desc(), F.col("pu_location_id").asc()).limit(k)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_columns(load(spark, root, "trip_records"))


def describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(load(spark, root, "trip_records"), NUMERIC)


def histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return profile.histogram(load(spark, root, "trip_records"), NUMERIC, bins)


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.corr_matrix(load(spark, root, "trip_records"), NUMERIC)


def corr_with_target(spark: SparkSession, root: str) -> DataFrame:
    others = [c for c in NUMERIC if c != "total_amount"]
    return profile.corr_with_target(load(spark, root, "trip_records"), "total_amount", others)


def factor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How far each amount of a trip goes with its pickup hour, weekday and way of payment.

    A factor is 1 for the trips it names and 0 for others (``hour_17``, ``weekday_0`` for
    Monday, ``payment_1``), so its correlation tells whether those trips have higher values.
    """
    picked, paid = F.col("tpep_pickup_datetime"), F.col("payment_type")
    factors = {f"hour_{h}": F.hour(picked) == h for h in range(24)}
    factors |= {f"weekday_{d}": F.weekday(picked) == d for d in range(7)}
    factors |= {f"payment_{p}": paid == p for p in range(5)}
    marked = load(spark, root, "trip_records").select(*NUMERIC, *[c.cast("int").alias(n) for n, c in factors.items()])
    return (
        profile.corr_matrix_wide(marked, marked.columns)
        .filter(F.col("col_a").isin(NUMERIC) & ~F.col("col_b").isin(NUMERIC))
        .select(F.col("col_a").alias("measure"), F.col("col_b").alias("factor"), "corr")
    )


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(load(spark, root, "trip_records"), "payment_type")


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Vendor by payment type: the wide form (p0..p4); the long form is written as a side output."""
    long, wide = profile.crosstab(load(spark, root, "trip_records"), "vendor_id", "payment_type", [0, 1, 2, 3, 4])
    sink_parquet(long, f"{run_dir(spark, 'trip_crosstab')}/long")
    return wide.select("vendor_id", *[F.col(str(p)).alias(f"p{p}") for p in range(5)])


def distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per distance band from a CASE rule, with the band's sort order."""
    trips = load(spark, root, "trip_records")
    d = F.col("trip_distance")
    band = (
        F.when(d.isNull(), "unknown").when(d < 1, "short").when(d < 5, "medium").otherwise("long")
    )
    order = (
        F.when(F.col("band") == "short", 1).when(F.col("band") == "medium", 2)
        .when(F.col("band") == "long", 3).otherwise(4)
    )
    out = trips.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )
    return out.select("band", order.alias("band_order"), "trips", "mean_fare").orderBy("band_order")


def check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Rows violating ``total >= 0 AND passengers >= 1 AND drop-off >= pick-up``; NULL passes."""
    trips = load(spark, root, "trip_records")
    rule = (
        (F.col("total_amount") >= 0)
        & (F.col("passenger_count") >= 1)
        & (F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    )
    return trips.filter(~F.coalesce(rule, F.lit(True)))


def above_average(spark: SparkSession, root: str) -> DataFrame:
    """Per pick-up zone, trips whose total exceeds the mean total of all trips (scalar subquery)."""
    trips = load(spark, root, "trip_records")
    avg_total = trips.select(F.avg("total_amount")).scalar()
    return trips.filter(F.col("total_amount") > avg_total).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )


def zones_all_positive(spark: SparkSession, root: str) -> DataFrame:
    """Zones where ``total_amount > 0`` holds for ALL their trips (a grouped ``bool_and``)."""
    trips = load(spark, root, "trip_records")
    per_zone = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.bool_and(F.col("total_amount") > 0).alias("_all")
    )
    return per_zone.filter(F.col("_all")).select("pu_location_id", "trips")


def zones_any_negative(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off zones equal to ANY pick-up zone of a negative-total trip (a semi join)."""
    trips = load(spark, root, "trip_records")
    negative_pickups = trips.filter(F.col("total_amount") < 0).select(
        F.col("pu_location_id").alias("zone")
    ).distinct()
    drops = trips.select("do_location_id").distinct()
    return drops.join(negative_pickups, F.col("do_location_id") == F.col("zone"), "left_semi")


def zone_totals_having(
    spark: SparkSession, root: str, min_trips: int = 100, min_mean: float = 20.0
) -> DataFrame:
    """Zones with at least ``min_trips`` trips and a mean total above ``min_mean`` (HAVING)."""
    trips = load(spark, root, "trip_records")
    per_zone = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total")
    )
    return per_zone.filter((F.col("trips") >= min_trips) & (F.col("mean_total") > min_mean)).orderBy(
        F.col("mean_total").desc(), F.col("pu_location_id").asc()
    )


# Reference SQL (DuckDB) over a view named trip_records.
_CLEAN_SQL = """
clean AS (
  SELECT * FROM trip_records
  WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND ratecode_id IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL AND congestion_surcharge IS NOT NULL
    AND total_amount > 0)
"""

TRIP_DAILY_METRICS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS trips,
       sum(total_amount) AS revenue, sum(trip_distance) AS distance
FROM clean GROUP BY 1
"""

TRIP_SUMMARY_SQL = f"""
WITH {_CLEAN_SQL}, t AS (
  SELECT count(*) AS trips, sum(total_amount) AS revenue, sum(trip_distance) AS distance,
         count(DISTINCT CAST(tpep_dropoff_datetime AS DATE)) AS days FROM clean)
SELECT trips, revenue, distance, distance / nullif(trips, 0) AS mean_distance, days,
       trips / nullif(days, 0) AS trips_per_day, revenue / nullif(days, 0) AS revenue_per_day
FROM t
"""

TRIP_CLEAN_EXPORT_SQL = f"""
WITH {_CLEAN_SQL}
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM clean
"""

TRIP_OD_SHARE_SQL = """
WITH z AS (
  SELECT pu_location_id,
         coalesce(sum(passenger_count) FILTER (WHERE do_location_id = 236), 0) AS to_target,
         sum(passenger_count) AS total
  FROM trip_records GROUP BY 1)
SELECT pu_location_id, to_target, total, to_target / total AS share
FROM z WHERE total IS NOT NULL AND total <> 0
ORDER BY share DESC, pu_location_id ASC LIMIT 20
"""

TRIP_VALUE_COUNTS_SQL = """
SELECT payment_type, count(*) AS n FROM trip_records WHERE payment_type IS NOT NULL GROUP BY 1
"""

TRIP_CROSSTAB_SQL = """
SELECT vendor_id,
       nullif(count(*) FILTER (WHERE payment_type = 0), 0) AS p0,
       nullif(count(*) FILTER (WHERE payment_type = 1), 0) AS p1,
       nullif(count(*) FILTER (WHERE payment_type = 2), 0) AS p2,
       nullif(count(*) FILTER (WHERE payment_type = 3), 0) AS p3,
       nullif(count(*) FILTER (WHERE payment_type = 4), 0) AS p4
FROM trip_records GROUP BY vendor_id
"""

TRIP_DISTANCE_BANDS_SQL = """
WITH b AS (
  SELECT CASE WHEN trip_distance IS NULL THEN 'unknown' WHEN trip_distance < 1 THEN 'short'
              WHEN trip_distance < 5 THEN 'medium' ELSE 'long' END AS band, fare_amount
  FROM trip_records)
SELECT band, CASE band WHEN 'short' THEN 1 WHEN 'medium' THEN 2 WHEN 'long' THEN 3 ELSE 4 END AS band_order,
       count(*) AS trips, avg(fare_amount) AS mean_fare
FROM b GROUP BY band
"""

TRIP_CHECK_PREDICATE_SQL = """
SELECT * FROM trip_records
WHERE NOT coalesce(total_amount >= 0 AND passenger_count >= 1
                   AND tpep_dropoff_datetime >= tpep_pickup_datetime, TRUE)
"""

TRIPS_ABOVE_AVERAGE_SQL = """
SELECT pu_location_id, count(*) AS trips FROM trip_records
WHERE total_amount > (SELECT avg(total_amount) FROM trip_records) GROUP BY 1
"""

ZONES_ALL_POSITIVE_SQL = """
SELECT pu_location_id, count(*) AS trips FROM trip_records GROUP BY 1 HAVING bool_and(total_amount > 0)
"""

ZONES_ANY_NEGATIVE_SQL = """
SELECT DISTINCT do_location_id FROM trip_records
WHERE do_location_id IN (SELECT pu_location_id FROM trip_records WHERE total_amount < 0)
"""

ZONE_TOTALS_HAVING_SQL = """
SELECT pu_location_id, count(*) AS trips, avg(total_amount) AS mean_total FROM trip_records
GROUP BY 1 HAVING count(*) >= 100 AND avg(total_amount) > 20
"""

TRIP_PROFILE_COLUMNS_SQL = """
SELECT t.position, t.column_name, t.data_type, (SELECT count(*) FROM trip_records) AS rows, c.non_null
FROM (VALUES
  (1, 'vendor_id', 'bigint'), (2, 'tpep_pickup_datetime', 'timestamp_ntz'),
  (3, 'tpep_dropoff_datetime', 'timestamp_ntz'), (4, 'passenger_count', 'double'),
  (5, 'trip_distance', 'double'), (6, 'ratecode_id', 'double'), (7, 'store_and_fwd_flag', 'string'),
  (8, 'pu_location_id', 'int'), (9, 'do_location_id', 'int'), (10, 'payment_type', 'bigint'),
  (11, 'fare_amount', 'double'), (12, 'tip_amount', 'double'), (13, 'tolls_amount', 'double'),
  (14, 'total_amount', 'double'), (15, 'congestion_surcharge', 'double')) AS t(position, column_name, data_type)
JOIN (
  UNPIVOT (SELECT count(vendor_id) AS vendor_id, count(tpep_pickup_datetime) AS tpep_pickup_datetime,
                  count(tpep_dropoff_datetime) AS tpep_dropoff_datetime, count(passenger_count) AS passenger_count,
                  count(trip_distance) AS trip_distance, count(ratecode_id) AS ratecode_id,
                  count(store_and_fwd_flag) AS store_and_fwd_flag, count(pu_location_id) AS pu_location_id,
                  count(do_location_id) AS do_location_id, count(payment_type) AS payment_type,
                  count(fare_amount) AS fare_amount, count(tip_amount) AS tip_amount,
                  count(tolls_amount) AS tolls_amount, count(total_amount) AS total_amount,
                  count(congestion_surcharge) AS congestion_surcharge FROM trip_records)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null) c USING (column_name)
"""

_LONG_SQL = """
long AS (
  UNPIVOT (SELECT passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount
           FROM trip_records)
  ON COLUMNS(*) INTO NAME column_name VALUE value)
"""

TRIP_DESCRIBE_SQL = f"""
WITH {_LONG_SQL}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
"""

TRIP_CORR_MATRIX_SQL = """
WITH long AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
  FROM (SELECT row_number() OVER () AS rid, * FROM trip_records) t,
       LATERAL (VALUES ('passenger_count', passenger_count), ('trip_distance', trip_distance),
                       ('fare_amount', fare_amount), ('tip_amount', tip_amount),
                       ('tolls_amount', tolls_amount), ('total_amount', total_amount)) a(name, v),
       LATERAL (VALUES ('passenger_count', passenger_count), ('trip_distance', trip_distance),
                       ('fare_amount', fare_amount), ('tip_amount', tip_amount),
                       ('tolls_amount', tolls_amount), ('total_amount', total_amount)) b(name, v)
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT col_a, col_b,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            WHEN col_a = col_b THEN 1.0 ELSE corr(x, y) END AS corr
FROM long GROUP BY col_a, col_b
"""
