"""Headline KPIs computed from silver and gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.sqltext import over_silver


def iso_time(at: datetime) -> str:
    """ISO-8601 text of a run time."""
    return at.isoformat()


def kpi_total_revenue(revenue_daily: DataFrame) -> DataFrame:
    """Sum of daily revenue; 0 when there is no day."""
    return revenue_daily.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))


def kpi_total_orders(silver: DataFrame) -> DataFrame:
    """Distinct orders in silver."""
    return silver.agg(F.count_distinct("order_id").alias("total_orders"))


def kpi_avg_delivery_days(delivery_performance: DataFrame) -> DataFrame:
    """Unweighted mean of the per-state mean delivery times; 0 when there is none."""
    return delivery_performance.agg(
        F.coalesce(F.avg("avg_delivery_time_days"), F.lit(0.0)).alias("avg_delivery_days"))


def kpi_summary(silver: DataFrame, revenue_daily: DataFrame,
                delivery_performance: DataFrame, at: datetime) -> DataFrame:
    """One row: run time and the three KPIs.  Each KPI is a one-row global aggregate,
    so the final cross join only combines three single rows."""
    return (kpi_total_revenue(revenue_daily)
            .crossJoin(kpi_total_orders(silver))
            .crossJoin(kpi_avg_delivery_days(delivery_performance))
            .select(F.lit(iso_time(at)).alias("generated_at"), "total_revenue",
                    "total_orders", "avg_delivery_days"))


def kpi_summary_sql(at: datetime) -> str:
    """Reference SQL for the KPI row at run time ``at``."""
    return over_silver(f"""
, rd AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
           SUM(total_order_value) AS revenue
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS order_purchase_timestamp,
                 total_order_value FROM silver)
    GROUP BY 1
), dp AS (
    SELECT COALESCE(customer_state, 'unknown') AS customer_state,
           AVG(delivery_time_days) AS avg_delivery_time_days
    FROM (SELECT DISTINCT order_id, customer_state, delivery_time_days, delayed_flag FROM silver)
    GROUP BY 1
)
SELECT '{iso_time(at)}' AS generated_at,
       (SELECT COALESCE(SUM(revenue), 0.0) FROM rd) AS total_revenue,
       (SELECT COUNT(DISTINCT order_id) FROM silver) AS total_orders,
       (SELECT COALESCE(AVG(avg_delivery_time_days), 0.0) FROM dp) AS avg_delivery_days
""")
