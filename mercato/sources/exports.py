"""CSV exports of the marts and the KPI JSON object."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

def mart_order(name: str) -> list:
    """Sort order of a mart's export; the group keys break ties."""
    return {
    "revenue_daily": [F.col("order_date").asc()],
    "top_products": [F.col("gross_revenue").desc_nulls_last(), F.col("product_id"),
                     F.col("product_category_name")],
    "customer_metrics": [F.col("total_orders").desc_nulls_last(), F.col("customer_id"),
                         F.col("customer_unique_id")],
    "seller_performance": [F.col("seller_revenue").desc_nulls_last(), F.col("seller_id"),
                           F.col("seller_city"), F.col("seller_state")],
    "delivery_performance": [F.col("delay_rate").desc_nulls_last(), F.col("customer_state")],
    }[name]

CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as headered CSV part files (in row order) and return its row count."""
    obs = Observation(f"csv_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def mart_csv_export(spark: SparkSession, marts: dict[str, DataFrame], export_dir: str) -> DataFrame:
    """Write each mart, sorted as the mart defines, to ``<export_dir>/<mart>``.

    The sort is a range-partitioned distributed sort; part files are numbered in
    range order, so reading them in name order gives the mart's order."""
    from concurrent.futures import ThreadPoolExecutor

    def export(item):
        name, df = item
        return name, write_csv(df.orderBy(*mart_order(name)), os.path.join(export_dir, name))
    with ThreadPoolExecutor(max_workers=max(1, len(marts))) as pool:
        written = list(pool.map(export, marts.items()))
    return spark.createDataFrame(written, "mart_name string, row_count bigint")


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with the mart's schema."""
    skipped = ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace", "emptyValue")
    return (spark.read.options(**{k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in skipped})
            .schema(schema).csv(path))


def kpi_json_sink(kpis: DataFrame, path: str) -> None:
    """Write the one-row KPI summary as one JSON object."""
    kpis.coalesce(1).write.mode("overwrite").json(path)
