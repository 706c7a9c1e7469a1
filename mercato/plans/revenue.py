"""Revenue and payment analytics: by month and state, moving and running totals,
roll-ups, payment mix, installments and approval lag, plus a stratified sample.

Payment revenue is read at *order grain* (each order's payment total once).  Series
keyed by calendar day or month are bounded by the calendar, not by the data, so the
windows over them stay small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import exact_sum, hours_between, label_or_unknown, month_start
from mercato.functions.columns import parse_timestamp
from mercato.plans.marts import daily_revenue
from mercato.plans.silver import silver_from_folder
from mercato.plans.sqltext import ts, over_silver
from mercato.sources.tables import read_table


def state_order_grain(silver: DataFrame) -> DataFrame:
    return silver.select("order_id", "order_purchase_timestamp", "total_order_value",
                         "customer_state").distinct()


def revenue_monthly_by_state(silver: DataFrame) -> DataFrame:
    """Orders and payment revenue per purchase month and customer state (NULL kept)."""
    return (state_order_grain(silver)
            .groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_state")
            .agg(F.count_distinct("order_id").alias("orders"),
                 exact_sum("total_order_value").alias("revenue")))


def revenue_moving_average_7d(silver: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day revenue for each day of ``revenue_daily``.

    Each day's revenue is emitted to the seven days it contributes to and summed
    there, a fully parallel aggregation instead of an ordered window."""
    daily = daily_revenue(silver)
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", 6))).alias("order_date"),
        F.col("revenue").alias("contribution"))
    trailing = spread.groupBy("order_date").agg(F.sum("contribution").alias("revenue_7d"))
    return (daily.join(trailing, "order_date", "left")
            .select("order_date", "revenue", "revenue_7d",
                    (F.col("revenue_7d") / F.lit(7.0)).alias("avg_7d"))
            .orderBy("order_date"))


def revenue_cumulative_by_month(silver: DataFrame) -> DataFrame:
    """Monthly revenue with running totals since the start and within the year.
    One row per calendar month, so the ordered window holds a few dozen rows."""
    monthly = (daily_revenue(silver)
               .groupBy(month_start("order_date").alias("month"))
               .agg(exact_sum("revenue").alias("revenue")))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (Window.partitionBy(F.year("month")).orderBy("month")
           .rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("month", "revenue",
                          F.sum("revenue").over(upto).alias("cumulative_revenue"),
                          F.sum("revenue").over(ytd).alias("ytd_revenue"))


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Orders and revenue by (year, month, state) with month, year and grand subtotals;
    ``grouping_level`` is the roll-up bitmask 0, 1, 3 or 7."""
    orders = state_order_grain(silver).select(
        "order_id", "total_order_value", "customer_state",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"))
    return (orders.rollup("year", "month", "customer_state")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count_distinct("order_id").alias("orders"),
                 exact_sum("total_order_value").alias("revenue"))
            .select("grouping_level", "year", "month", "customer_state", "orders", "revenue"))


def order_purchase_months(orders: DataFrame) -> DataFrame:
    """Month of each order's earliest valid purchase time (rows with both ids)."""
    return (orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(parse_timestamp("order_purchase_timestamp")).alias("purchase"))
            .where(F.col("purchase").isNotNull())
            .select("order_id", month_start("purchase").alias("month")))


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows, value and value share by payment type per purchase month."""
    mix = (payments.join(order_purchase_months(orders), "order_id")
           .groupBy("month", "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"),
                exact_sum(F.coalesce(F.col("payment_value"), F.lit(0.0))).alias("value")))
    month_value = F.sum("value").over(Window.partitionBy("month"))
    return mix.withColumn("share", F.when(month_value != 0, F.col("value") / month_value))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments per number of installments."""
    return (payments.where(F.col("payment_type") == "credit_card")
            .groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 exact_sum("payment_value").alias("value"),
                 F.avg("payment_value").alias("avg_value")))


def approval_lag_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean and maximum hours from purchase to approval per payment type used."""
    lags = (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(parse_timestamp("order_purchase_timestamp")).alias("purchase"),
                 F.min(parse_timestamp("order_approved_at")).alias("approved"))
            .where(F.col("purchase").isNotNull() & F.col("approved").isNotNull())
            .select("order_id", hours_between("purchase", "approved").alias("lag_hours")))
    types = payments.where(F.col("order_id").isNotNull()).select("order_id", "payment_type").distinct()
    return (types.join(lags, "order_id")
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("lag_hours").alias("avg_lag_hours"),
                 F.max("lag_hours").alias("max_lag_hours")))


def stratified_order_sample(silver: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Each order kept independently with probability ``fraction`` within its state.

    The keep decision is a hash of (order id, seed), so it does not depend on how
    the data is partitioned and a rerun with the same seed gives the same sample."""
    orders = silver.select("order_id", label_or_unknown("customer_state").alias("customer_state"),
                           "total_order_value").distinct()
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(scale))
    return orders.where(bucket < F.lit(int(round(fraction * scale))))


def revenue_monthly_by_state_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_monthly_by_state(silver_from_folder(spark, folder))


def revenue_moving_average_7d_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_moving_average_7d(silver_from_folder(spark, folder))


def revenue_cumulative_by_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_cumulative_by_month(silver_from_folder(spark, folder))


def revenue_rollup_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rollup(silver_from_folder(spark, folder))


def payment_type_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(read_table(spark, folder, "orders"),
                            read_table(spark, folder, "order_payments"))


def installment_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return installment_profile(read_table(spark, folder, "order_payments"))


def approval_lag_by_payment_type_at(spark: SparkSession, folder: str) -> DataFrame:
    return approval_lag_by_payment_type(read_table(spark, folder, "orders"),
                                        read_table(spark, folder, "order_payments"))


def stratified_order_sample_at(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_order_sample(silver_from_folder(spark, folder))


_STATE_GRAIN = """
, grain AS (SELECT DISTINCT order_id, order_purchase_timestamp, total_order_value,
                   customer_state FROM silver)
"""

# Reference SQL: revenue per month and state.
REVENUE_MONTHLY_BY_STATE_SQL = over_silver(_STATE_GRAIN + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_state,
       COUNT(DISTINCT order_id) AS orders, SUM(total_order_value) AS revenue
FROM grain GROUP BY 1, 2
""")

_DAILY = """
, daily AS (
    SELECT order_date, SUM(total_order_value) AS revenue
    FROM (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
                 total_order_value FROM silver)
    GROUP BY 1)
"""

# Reference SQL: trailing seven-day revenue.
REVENUE_MOVING_AVERAGE_7D_SQL = over_silver(_DAILY + """
SELECT d.order_date, d.revenue, SUM(w.revenue) AS revenue_7d, SUM(w.revenue) / 7.0 AS avg_7d
FROM daily d JOIN daily w ON w.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY 1, 2 ORDER BY 1
""")

# Reference SQL: monthly revenue with running and year-to-date totals.
REVENUE_CUMULATIVE_BY_MONTH_SQL = over_silver(_DAILY + """
, monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                     SUM(revenue) AS revenue FROM daily GROUP BY 1)
SELECT month, revenue,
       SUM(revenue) OVER (ORDER BY month) AS cumulative_revenue,
       SUM(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS ytd_revenue
FROM monthly
""")

# Reference SQL: roll-up of revenue by year, month and state.
REVENUE_ROLLUP_SQL = over_silver(_STATE_GRAIN + """
SELECT CAST(GROUPING(year, month, customer_state) AS INTEGER) AS grouping_level,
       year, month, customer_state, COUNT(DISTINCT order_id) AS orders,
       SUM(total_order_value) AS revenue
FROM (SELECT order_id, total_order_value, customer_state,
             CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
             CAST(month(order_purchase_timestamp) AS INTEGER) AS month FROM grain)
GROUP BY ROLLUP (year, month, customer_state)
""")

_ORDER_MONTHS = f"""
order_months AS (
    SELECT order_id, CAST(date_trunc('month', MIN({ts('order_purchase_timestamp')})) AS DATE) AS month
    FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1 HAVING MIN({ts('order_purchase_timestamp')}) IS NOT NULL
)"""

# Reference SQL: payment mix per month.
PAYMENT_TYPE_MIX_SQL = f"""
WITH {_ORDER_MONTHS},
mix AS (
    SELECT month, payment_type, COUNT(*) AS payments,
           SUM(COALESCE(payment_value, 0)) AS value
    FROM order_payments JOIN order_months USING (order_id) GROUP BY 1, 2
)
SELECT month, payment_type, payments, value,
       CASE WHEN SUM(value) OVER (PARTITION BY month) <> 0
            THEN value / SUM(value) OVER (PARTITION BY month) END AS share
FROM mix
"""

# Reference SQL: card payments per installment count.
INSTALLMENT_PROFILE_SQL = """
SELECT payment_installments, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       SUM(payment_value) AS value, AVG(payment_value) AS avg_value
FROM order_payments WHERE payment_type = 'credit_card' GROUP BY 1
"""

# Reference SQL: approval lag per payment type.
APPROVAL_LAG_BY_PAYMENT_TYPE_SQL = f"""
WITH lags AS (
    SELECT order_id,
           (epoch(MIN({ts('order_approved_at')})) - epoch(MIN({ts('order_purchase_timestamp')}))) / 3600.0 AS lag_hours
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1
    HAVING MIN({ts('order_purchase_timestamp')}) IS NOT NULL AND MIN({ts('order_approved_at')}) IS NOT NULL
), types AS (SELECT DISTINCT order_id, payment_type FROM order_payments WHERE order_id IS NOT NULL)
SELECT payment_type, COUNT(*) AS orders, AVG(lag_hours) AS avg_lag_hours,
       MAX(lag_hours) AS max_lag_hours
FROM types JOIN lags USING (order_id) GROUP BY 1
"""
