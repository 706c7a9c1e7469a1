"""Delivery analytics: exact and approximate percentiles, estimate accuracy, state
flows and a linear model of delivery time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, exact_sum, label_or_unknown, line_revenue
from mercato.operators.regression import least_squares
from mercato.plans.silver import silver_from_folder
from mercato.plans.sqltext import over_silver


def _delivered_grain(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("delivery_time_days").isNotNull())
            .select("order_id", "customer_state", "delivery_time_days").distinct()
            .withColumn("customer_state", label_or_unknown("customer_state")))


def delivery_days_percentiles(silver: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact percentiles of delivery days per state: the smallest ``v`` with at least
    ``q·n`` rows at or below it.

    Rows are first counted per (state, days); delivery days take few distinct
    values, so the ordered window per state runs over a short histogram, never over
    the state's orders."""
    hist = (_delivered_grain(silver).groupBy("customer_state", "delivery_time_days")
            .agg(F.count(F.lit(1)).alias("_c")))
    by_state = Window.partitionBy("customer_state")
    upto = by_state.orderBy("delivery_time_days").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("customer_state", "delivery_time_days",
                      F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(by_state).alias("_n"))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.lit(p) * F.col("_n"),
                         F.col("delivery_time_days"))).alias(f"p{p}") for p in percents]
    return cum.groupBy("customer_state").agg(F.max("_n").alias("orders"), *aggs)


def approx_delivery_days_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of delivery days per state from mergeable quantile
    sketches (rank error about ``1 / accuracy``)."""
    return (_delivered_grain(silver).groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.percentile_approx("delivery_time_days", [0.5, 0.9], accuracy).alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def delivery_estimate_accuracy(silver: DataFrame) -> DataFrame:
    """Orders per state by days delivered before (+) or after (−) the estimate."""
    rows = (silver.where(F.col("order_delivered_customer_date").isNotNull()
                         & F.col("order_estimated_delivery_date").isNotNull())
            .select("order_id", "customer_state", "order_delivered_customer_date",
                    "order_estimated_delivery_date").distinct())
    return (rows.groupBy(label_or_unknown("customer_state").alias("customer_state"),
                         days_between("order_delivered_customer_date",
                                      "order_estimated_delivery_date").alias("days_early"))
            .agg(F.count_distinct("order_id").alias("orders")))


def state_flow_matrix(silver: DataFrame) -> DataFrame:
    """Items, orders, revenue and mean delivery days from seller to customer state."""
    rows = silver.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    keys = ["seller_state", "customer_state"]
    flows = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("items"),
                                    F.count_distinct("order_id").alias("orders"),
                                    exact_sum(line_revenue()).alias("revenue"))
    days = (rows.select(*keys, "order_id", "delivery_time_days").distinct()
            .groupBy(*keys).agg(F.avg("delivery_time_days").alias("avg_delivery_days")))
    return flows.join(days, keys, "left").select(*keys, "items", "orders", "revenue",
                                                  "avg_delivery_days")


def delivery_days_linear_fit(silver: DataFrame) -> DataFrame:
    """Least-squares fit of delivery days on promised lead time, freight and item rows,
    one observation per delivered order with an estimate (an order without items has
    zero freight and one row); coefficients plus ``r2``."""
    per_order = (silver.groupBy("order_id")
                 .agg(F.max("delivery_time_days").alias("y"),
                      F.max(days_between("order_purchase_timestamp",
                                         "order_estimated_delivery_date")).alias("lead_days"),
                      F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
                      F.count(F.lit(1)).alias("rows"))
                 .where(F.col("y").isNotNull() & F.col("lead_days").isNotNull()))
    beta, r2 = least_squares(per_order, "y", ["lead_days", "freight", "rows"])
    names = ["intercept", "lead_days", "freight", "rows", "r2"]
    values = (beta or [None] * 4) + [r2]
    spark = silver.sparkSession
    return spark.createDataFrame(list(zip(names, [None if v is None else float(v) for v in values])),
                                 "term string, coefficient double")


def delivery_days_percentiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_days_percentiles(silver_from_folder(spark, folder))


def approx_delivery_days_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delivery_days_quantiles(silver_from_folder(spark, folder))


def delivery_estimate_accuracy_at(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_estimate_accuracy(silver_from_folder(spark, folder))


def state_flow_matrix_at(spark: SparkSession, folder: str) -> DataFrame:
    return state_flow_matrix(silver_from_folder(spark, folder))


def delivery_days_linear_fit_at(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_days_linear_fit(silver_from_folder(spark, folder))


# Reference SQL: exact delivery-day percentiles per state.
DELIVERY_DAYS_PERCENTILES_SQL = over_silver("""
, g AS (SELECT COALESCE(customer_state, 'unknown') AS customer_state, delivery_time_days AS d
        FROM (SELECT DISTINCT order_id, customer_state, delivery_time_days FROM silver
              WHERE delivery_time_days IS NOT NULL)),
h AS (SELECT customer_state, d, COUNT(*) AS c FROM g GROUP BY 1, 2),
cum AS (SELECT customer_state, d,
               SUM(c) OVER (PARTITION BY customer_state ORDER BY d) AS cum,
               SUM(c) OVER (PARTITION BY customer_state) AS n FROM h)
SELECT customer_state, CAST(MAX(n) AS BIGINT) AS orders,
       MIN(d) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
       MIN(d) FILTER (WHERE cum * 100 >= 90 * n) AS p90,
       MIN(d) FILTER (WHERE cum * 100 >= 99 * n) AS p99
FROM cum GROUP BY 1
""")

# Reference SQL: histogram of days early per state.
DELIVERY_ESTIMATE_ACCURACY_SQL = over_silver("""
SELECT COALESCE(customer_state, 'unknown') AS customer_state,
       CAST(datediff('day', order_delivered_customer_date, order_estimated_delivery_date) AS BIGINT) AS days_early,
       COUNT(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT order_id, customer_state, order_delivered_customer_date,
             order_estimated_delivery_date FROM silver
      WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
GROUP BY 1, 2
""")

# Reference SQL: seller-state to customer-state flows.
STATE_FLOW_MATRIX_SQL = over_silver("""
, r AS (SELECT * FROM silver WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL)
SELECT f.seller_state, f.customer_state, items, orders, revenue, avg_delivery_days FROM (
    SELECT seller_state, customer_state, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
           SUM(item_price + freight_value) AS revenue FROM r GROUP BY 1, 2) f
JOIN (SELECT seller_state, customer_state, AVG(delivery_time_days) AS avg_delivery_days
      FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivery_time_days FROM r)
      GROUP BY 1, 2) d
  ON f.seller_state = d.seller_state AND f.customer_state = d.customer_state
""")
