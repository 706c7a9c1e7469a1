"""Seller analytics: monthly leaders, shipping SLA, late deliveries, multi-seller
orders and heavy-hitter sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import exact_sum, line_revenue, month_start, parse_timestamp
from mercato.plans.silver import silver_from_folder
from mercato.plans.sqltext import ts, over_silver
from mercato.sources.tables import read_table


def seller_monthly_rank(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue in each purchase month."""
    monthly = (silver.where(F.col("seller_id").isNotNull())
               .groupBy(month_start("order_purchase_timestamp").alias("month"), "seller_id")
               .agg(exact_sum(line_revenue()).alias("seller_revenue"),
                    F.count_distinct("order_id").alias("orders")))
    w = Window.partitionBy("month").orderBy(F.col("seller_revenue").desc(),
                                            F.col("seller_id").asc())
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "rank", "seller_id", "seller_revenue", "orders"))


def seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items handed to the carrier after the seller's shipping limit, per seller."""
    carrier = (orders.where(F.col("order_id").isNotNull())
               .groupBy("order_id")
               .agg(F.max(parse_timestamp("order_delivered_carrier_date")).alias("carrier_at")))
    lines = items.distinct().join(carrier, "order_id", "left")
    limit = parse_timestamp("shipping_limit_date")
    shipped = F.col("carrier_at").isNotNull() & limit.isNotNull()
    stats = (lines.groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("items"),
                  F.count_if(shipped).alias("shipped_items"),
                  F.count_if(shipped & (F.col("carrier_at") > limit)).alias("late_items")))
    return stats.withColumn("late_rate", F.when(F.col("shipped_items") > 0,
                                                F.col("late_items") / F.col("shipped_items")))


def seller_late_delivery_rate(silver: DataFrame) -> DataFrame:
    """Delivered orders, late deliveries and mean delivery days per seller."""
    rows = (silver.where(F.col("seller_id").isNotNull())
            .select("seller_id", "order_id", "delivery_time_days", "delayed_flag").distinct())
    stats = (rows.groupBy("seller_id")
             .agg(F.count_distinct(F.when(F.col("delivery_time_days").isNotNull(),
                                          F.col("order_id"))).alias("delivered_orders"),
                  F.count_distinct(F.when(F.col("delayed_flag") == 1,
                                          F.col("order_id"))).alias("late_orders"),
                  F.avg("delivery_time_days").alias("avg_delivery_days")))
    return stats.select("seller_id", "delivered_orders", "late_orders",
                        F.when(F.col("delivered_orders") > 0,
                               F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
                        "avg_delivery_days")


def multi_seller_orders(items: DataFrame) -> DataFrame:
    """Orders whose items come from two or more sellers."""
    lines = items.where(F.col("order_id").isNotNull()).distinct()
    value = F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("freight_value"), F.lit(0.0))
    return (lines.groupBy("order_id")
            .agg(F.count_distinct("seller_id").alias("sellers"),
                 F.count_distinct("order_item_id").alias("items"),
                 exact_sum(value).alias("value"))
            .where(F.col("sellers") >= 2))


def approx_heavy_hitter_sellers(items: DataFrame, share: float = 0.01,
                                tracked: int = 10_000) -> DataFrame:
    """Sellers holding at least ``share`` of item rows, from a frequent-items sketch that
    tracks a bounded number of sellers.  Sellers within a quarter below ``share`` may appear;
    no more than ``2 / share`` can, so the sketch's list never cuts one off."""
    top = items.agg(F.count(F.lit(1)).alias("_n"), F.expr(
        f"approx_top_k(seller_id, {int(2 / share)}, {tracked})").alias("_top"))
    return (top.select("_n", F.inline("_top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= 0.75 * share * F.col("_n")))
            .select(F.col("item").alias("seller_id"),
                    F.col("count").cast("long").alias("items_estimate")))


def seller_monthly_rank_at(spark: SparkSession, folder: str) -> DataFrame:
    return seller_monthly_rank(silver_from_folder(spark, folder))


def seller_shipping_sla_at(spark: SparkSession, folder: str) -> DataFrame:
    return seller_shipping_sla(read_table(spark, folder, "order_items"),
                               read_table(spark, folder, "orders"))


def seller_late_delivery_rate_at(spark: SparkSession, folder: str) -> DataFrame:
    return seller_late_delivery_rate(silver_from_folder(spark, folder))


def multi_seller_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return multi_seller_orders(read_table(spark, folder, "order_items"))


def approx_heavy_hitter_sellers_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_sellers(read_table(spark, folder, "order_items"))


# Reference SQL: ten best sellers per month.
SELLER_MONTHLY_RANK_SQL = over_silver("""
SELECT month, rank, seller_id, seller_revenue, orders FROM (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, seller_id,
           SUM(item_price + freight_value) AS seller_revenue, COUNT(DISTINCT order_id) AS orders,
           CAST(ROW_NUMBER() OVER (PARTITION BY CAST(date_trunc('month', order_purchase_timestamp) AS DATE)
                ORDER BY SUM(item_price + freight_value) DESC, seller_id) AS INTEGER) AS rank
    FROM silver WHERE seller_id IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
""")

# Reference SQL: shipping SLA per seller.
SELLER_SHIPPING_SLA_SQL = f"""
WITH carrier AS (
    SELECT order_id, MAX({ts('order_delivered_carrier_date')}) AS carrier_at
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1
), lines AS (SELECT DISTINCT * FROM order_items)
SELECT seller_id, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE carrier_at IS NOT NULL AND {ts('shipping_limit_date')} IS NOT NULL) AS shipped_items,
       COUNT(*) FILTER (WHERE carrier_at > {ts('shipping_limit_date')}) AS late_items,
       CASE WHEN COUNT(*) FILTER (WHERE carrier_at IS NOT NULL AND {ts('shipping_limit_date')} IS NOT NULL) > 0
            THEN COUNT(*) FILTER (WHERE carrier_at > {ts('shipping_limit_date')})
                 / COUNT(*) FILTER (WHERE carrier_at IS NOT NULL AND {ts('shipping_limit_date')} IS NOT NULL) END AS late_rate
FROM lines LEFT JOIN carrier USING (order_id) GROUP BY 1
"""

# Reference SQL: late delivery rate per seller.
SELLER_LATE_DELIVERY_RATE_SQL = over_silver("""
SELECT seller_id,
       COUNT(DISTINCT order_id) FILTER (WHERE delivery_time_days IS NOT NULL) AS delivered_orders,
       COUNT(DISTINCT order_id) FILTER (WHERE delayed_flag = 1) AS late_orders,
       CASE WHEN COUNT(DISTINCT order_id) FILTER (WHERE delivery_time_days IS NOT NULL) > 0
            THEN COUNT(DISTINCT order_id) FILTER (WHERE delayed_flag = 1)
                 / COUNT(DISTINCT order_id) FILTER (WHERE delivery_time_days IS NOT NULL) END AS late_rate,
       AVG(delivery_time_days) AS avg_delivery_days
FROM (SELECT DISTINCT seller_id, order_id, delivery_time_days, delayed_flag FROM silver
      WHERE seller_id IS NOT NULL)
GROUP BY 1
""")

# Reference SQL: orders with two or more sellers.
MULTI_SELLER_ORDERS_SQL = """
SELECT order_id, COUNT(DISTINCT seller_id) AS sellers, COUNT(DISTINCT order_item_id) AS items,
       SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS value
FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL)
GROUP BY 1 HAVING COUNT(DISTINCT seller_id) >= 2
"""
