"""Sales reports over customers, orders, their lines and parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.tables import create_view, define_saved_query
from corvid.plans.common import load

FIRST_DAY, LAST_DAY = "1996-07-01", "1996-07-31"


def within_days(when: str, first: str, last: str) -> Column:
    """Whether a time lies on a day from ``first`` to ``last``, both included in full."""
    return F.col(when).between(F.lit(first).cast("timestamp_ntz"), F.lit(f"{last} 23:59:59.999999").cast("timestamp_ntz"))


def customer_orders(spark: SparkSession, root: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Orders of a period by customer; customers without one have a row with empty order columns."""
    customers, orders = load(spark, root, "customer", "orders")
    period = orders.filter(within_days("o_orderdate", first, last))
    return period.join(customers, F.col("o_custkey") == F.col("c_custkey"), "right").select(
        "c_custkey", "c_name", "o_orderkey", "o_orderdate", "o_totalprice"
    )


def revenue_by_part_type(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and revenue per part type; lines of unknown parts have no type.

    Lines are summed per part before they meet the parts.
    """
    lines, parts = load(spark, root, "lineitem", "part")
    sold = lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"))
    return (
        sold.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
        .groupBy("p_type")
        .agg(
            F.sum("lines").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
            F.coalesce(F.sum(F.col("quantity") * F.col("p_retailprice")), F.lit(0.0)).alias("revenue"),
        )
    )


def nation_report(spark: SparkSession, root: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Customers, buyers, orders and revenue of a period for every nation.

    What belongs to no known nation is one more row, if there is any.
    """
    nations, customers, orders, lines, parts = load(spark, root, "nation", "customer", "orders", "lineitem", "part")
    period = orders.filter(within_days("o_orderdate", first, last)).select("o_orderkey", "o_custkey")
    sold = (
        lines.join(period.select("o_orderkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy("l_orderkey").agg(F.sum(F.col("l_quantity") * F.col("p_retailprice")).alias("revenue"))
    )
    bought = (
        period.join(sold, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    placed = (
        customers.select("c_custkey", "c_nationkey")
        .join(bought, F.col("c_custkey") == F.col("o_custkey"), "full")
        .join(nations.select("n_nationkey"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .groupBy("n_nationkey")
        .agg(
            F.count("c_custkey").alias("customers"), F.count_if(F.col("c_custkey").isNotNull() & (F.col("orders") > 0)).alias("buyers"),
            F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        )
    )
    named = nations.select(F.col("n_nationkey").alias("key"), F.col("n_name").alias("nation"))
    whole = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return named.join(placed, F.col("key") == F.col("n_nationkey"), "full").select(
        "nation", whole("customers"), whole("buyers"), whole("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def saved_part_search(
    spark: SparkSession, root: str, first: str = "cold gear", last: str = "large rod", low: float = 905, high: float = 950
) -> DataFrame:
    """Parts of a price range as a view, and a saved search of it by a range of names, called once."""
    parts = load(spark, root, "part").filter(F.col("p_retailprice").between(low, high))
    create_view(parts, "parts_in_price_range")
    define_saved_query(
        spark, "parts_by_name", "first_name STRING, last_name STRING", "p_partkey BIGINT, p_name STRING, p_retailprice DOUBLE",
        "SELECT p_partkey, p_name, p_retailprice FROM parts_in_price_range WHERE p_name BETWEEN first_name AND last_name",
    )
    return spark.sql("SELECT * FROM parts_by_name(:first, :last)", args={"first": first, "last": last})


# Reference SQL (DuckDB).
CUSTOMER_ORDERS_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_orderdate, o_totalprice
FROM customer LEFT JOIN (SELECT * FROM orders WHERE CAST(o_orderdate AS DATE) BETWEEN '1996-07-01' AND '1996-07-31')
  ON o_custkey = c_custkey
"""

REVENUE_BY_PART_TYPE_SQL = """
SELECT p_type, count(*) AS lines, coalesce(sum(l_quantity), 0) AS quantity,
  coalesce(sum(l_quantity * p_retailprice), 0) AS revenue
FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY p_type
"""

NATION_REPORT_SQL = """
WITH o AS (SELECT o_orderkey, o_custkey FROM orders WHERE CAST(o_orderdate AS DATE) BETWEEN '1996-07-01' AND '1996-07-31'),
c AS (SELECT c_custkey, n_nationkey FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey),
l AS (SELECT l_orderkey, sum(l_quantity * p_retailprice) AS r FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY 1),
sales AS (SELECT n_nationkey AS k, count(*) AS orders, count(DISTINCT c_custkey) AS buyers, sum(r) AS revenue
  FROM o LEFT JOIN c ON o_custkey = c_custkey LEFT JOIN l ON l_orderkey = o_orderkey GROUP BY 1),
people AS (SELECT n_nationkey AS k, count(*) AS customers FROM c GROUP BY 1),
keys AS (SELECT n_nationkey AS k FROM nation UNION SELECT k FROM sales UNION SELECT k FROM people)
SELECT n_name AS nation, coalesce(customers, 0) AS customers, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
  coalesce(revenue, 0) AS revenue
FROM keys LEFT JOIN nation ON n_nationkey = keys.k
LEFT JOIN people ON people.k IS NOT DISTINCT FROM keys.k LEFT JOIN sales ON sales.k IS NOT DISTINCT FROM keys.k
"""

SAVED_PART_SEARCH_SQL = """
SELECT p_partkey, p_name, p_retailprice FROM part
WHERE p_retailprice BETWEEN 905 AND 950 AND p_name BETWEEN 'cold gear' AND 'large rod'
"""
