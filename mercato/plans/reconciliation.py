"""Where payments, items and reported revenue agree, and why they differ where they don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import exact_sum, order_date, safe_amount
from mercato.plans.marts import daily_revenue
from mercato.plans.silver import orders_enriched
from mercato.sources.tables import SILVER_INPUTS, read_table, read_tables


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost, what was paid for it, and how the two compare to the cent.
    Exact copies of a row count once; orders without a header row count too."""
    # Rows meet by order first, so that removing copies, both sums and the join share one shuffle.
    costs = (items.repartition("order_id").distinct().groupBy("order_id")
             .agg(exact_sum(safe_amount("price") + safe_amount("freight_value"))
                  .alias("items_total"),
                  F.bool_or(F.col("price").isNull() | F.col("freight_value").isNull())
                  .alias("item_gap")))
    paid = (payments.repartition("order_id").distinct().groupBy("order_id")
            .agg(exact_sum(safe_amount("payment_value")).alias("paid_total"),
                 F.bool_or(F.col("payment_value").isNull()).alias("payment_gap")))
    cents = F.round((F.col("paid_total") - F.col("items_total")) * 100).try_cast("bigint")
    outcome = (F.when(F.col("payment_gap").isNull(), "no_payment")
               .when(F.col("item_gap").isNull(), "no_items")
               .when(F.col("item_gap") | F.col("payment_gap") | F.col("difference_cents").isNull(),
                     "missing_amount")
               .when(F.col("difference_cents").between(-1, 1), "balanced")
               .when(F.col("difference_cents") > 1, "overpaid").otherwise("underpaid"))
    return (costs.join(paid, "order_id", "full").withColumn("difference_cents", cents)
            .select("order_id", "items_total", "paid_total", "difference_cents",
                    outcome.alias("outcome")))


def revenue_bridge(payments: DataFrame, orders: DataFrame, silver: DataFrame) -> DataFrame:
    """Six steps from the raw payment rows to the revenue that the daily mart reports.

    The last amount is read from the mart itself, so a bridge whose first five amounts don't add
    up to it shows a fault in silver or the mart."""
    amount = safe_amount("payment_value")
    per_order = (payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("_copies"))
                 .groupBy("order_id")
                 .agg(exact_sum(amount).alias("once"),
                      exact_sum(amount * F.col("_copies")).alias("total"),
                      exact_sum(amount * (F.col("_copies") - 1)).alias("again"),
                      F.max("_copies").alias("copies")))
    # Purchase days in silver of every order with a header row; 0 where silver rejects it.
    known = (orders.select("order_id", F.lit(None).cast("date").alias("day"))
             .unionByName(silver.select("order_id",
                                        order_date("order_purchase_timestamp").alias("day")))
             .where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count_distinct("day").alias("days")))
    days, total = F.col("days"), F.col("total")
    # Step -> (orders it concerns, what each adds).
    steps = {
        "distinct_payments": (F.lit(True), F.col("once")),
        "repeated_payments": (F.col("copies") > 1, F.col("again")),
        "unknown_orders": (days.isNull(), -total),
        "rejected_orders": (days == 0, -total),
        "counted_again": (days > 1, total * (days - 1)),
    }

    def step_row(step: str, concerned: Column, amount: Column) -> Column:
        orders_concerned = F.count(F.when(concerned, F.col("order_id")))
        return F.struct(F.lit(step).alias("step"), orders_concerned.alias("orders"),
                        F.coalesce(amount, F.lit(0.0)).alias("amount"))

    revenue = daily_revenue(silver).agg(exact_sum("revenue").alias("revenue"))
    return (per_order.join(known, "order_id", "left")
            .join(F.broadcast(revenue), how="cross")  # a single row
            .agg(F.array(*[step_row(step, concerned, exact_sum(F.when(concerned, value)))
                           for step, (concerned, value) in steps.items()],
                         step_row("revenue", days > 0, F.max("revenue"))).alias("steps"))
            .select(F.inline("steps")))


def order_payment_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_payment_reconciliation(read_table(spark, folder, "order_items"),
                                        read_table(spark, folder, "order_payments"))


def revenue_bridge_at(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, SILVER_INPUTS)
    return revenue_bridge(tables["order_payments"], tables["orders"], orders_enriched(tables))


# Reference SQL: item and payment totals per order, copies counted once.
ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (
    SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS items_total,
           COUNT(*) > COUNT(price + freight_value) AS gap
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), p AS (
    SELECT order_id, SUM(COALESCE(payment_value, 0)) AS paid_total,
           COUNT(*) > COUNT(payment_value) AS gap
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), b AS (
    SELECT order_id, items_total, paid_total, i.gap AS item_gap, p.gap AS payment_gap,
           CAST(ROUND((paid_total - items_total) * 100) AS BIGINT) AS difference_cents
    FROM i FULL JOIN p USING (order_id)
)
SELECT order_id, items_total, paid_total, difference_cents,
       CASE WHEN payment_gap IS NULL THEN 'no_payment' WHEN item_gap IS NULL THEN 'no_items'
            WHEN item_gap OR payment_gap THEN 'missing_amount'
            WHEN difference_cents > 1 THEN 'overpaid' WHEN difference_cents < -1 THEN 'underpaid'
            ELSE 'balanced' END AS outcome
FROM b
"""

# Reference SQL, over order_payments, order_headers and silver: each step on its own.
REVENUE_BRIDGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_payments),
c AS (SELECT order_id, COUNT(*) AS n, SUM(payment_value) AS v FROM order_payments GROUP BY order_id),
u AS (SELECT order_id, COUNT(*) AS n, SUM(payment_value) AS v FROM d GROUP BY order_id),
k AS (SELECT order_id, COUNT(DISTINCT CAST(order_purchase_timestamp AS DATE)) AS days
      FROM silver GROUP BY order_id)
SELECT 'distinct_payments' AS step, COUNT(*) AS orders, COALESCE(SUM(v), 0) AS amount FROM u
UNION ALL
SELECT 'repeated_payments', COUNT(*), COALESCE(SUM(COALESCE(c.v, 0) - COALESCE(u.v, 0)), 0)
FROM c JOIN u USING (order_id) WHERE c.n > u.n
UNION ALL
SELECT 'unknown_orders', COUNT(*), COALESCE(-SUM(v), 0) FROM c
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT 'rejected_orders', COUNT(*), COALESCE(-SUM(v), 0) FROM c
WHERE order_id IN (SELECT order_id FROM order_headers) AND order_id NOT IN (SELECT order_id FROM k)
UNION ALL
SELECT 'counted_again', COUNT(*), COALESCE(SUM(v * (days - 1)), 0) FROM c JOIN k USING (order_id)
WHERE days > 1
UNION ALL
SELECT 'revenue', COUNT(*), COALESCE(SUM(v * days), 0) FROM c JOIN k USING (order_id)
"""
