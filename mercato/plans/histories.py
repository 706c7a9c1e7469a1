"""Histories reconstructed from purchases: persons' addresses and sellers' price lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import as_number, parse_timestamp
from mercato.operators.runs import (MONTH, RUN, monthly_runs, numbered_versions, with_valid_to)
from mercato.plans.sqltext import ts
from mercato.sources.tables import read_table

PERSON, ZIP = "customer_unique_id", "customer_zip_code_prefix"


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's zip prefixes in the order their purchases show them, with the period in
    which each was in use and its number of orders.  Moving back starts a new version."""
    purchases = (orders.select("customer_id", "order_id",
                               parse_timestamp("order_purchase_timestamp").alias("bought_at"))
                 .where(F.col("bought_at").isNotNull()))
    addresses = (customers.where(F.col(PERSON).isNotNull() & F.col(ZIP).isNotNull())
                 .select("customer_id", PERSON, ZIP).distinct())
    rows = (purchases.join(addresses, "customer_id")
            .select(PERSON, "order_id", "bought_at", ZIP).distinct())
    rows = monthly_runs(rows, [PERSON], "bought_at", ZIP)
    runs = rows.groupBy(PERSON, MONTH, RUN).agg(F.min(ZIP).alias(ZIP))
    numbers = numbered_versions(runs, [PERSON], ZIP).select(PERSON, MONTH, RUN, "version")
    # An order can show up at several times, in several months: it counts once in a version.
    versions = (rows.join(numbers, [PERSON, MONTH, RUN]).groupBy(PERSON, "version", "order_id")
                .agg(F.min(ZIP).alias(ZIP), F.min("bought_at").alias("first_at"))
                .groupBy(PERSON, "version")
                .agg(F.min(ZIP).alias(ZIP), F.min("first_at").alias("valid_from"),
                     F.count(F.lit(1)).alias("orders")))
    return with_valid_to(versions, [PERSON]).select(PERSON, "version", ZIP, "valid_from",
                                                    "valid_to", "orders")


def product_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every price at which a seller sold a product, with the period in which it held and the
    items sold.  A price that returns starts a new version; a sale's time is its order's first
    valid purchase time."""
    keys = ["product_id", "seller_id"]
    purchases = (orders.select("order_id",
                               parse_timestamp("order_purchase_timestamp").alias("bought_at"))
                 .where(F.col("bought_at").isNotNull())
                 .groupBy("order_id").agg(F.min("bought_at").alias("sold_at")))
    sales = (items.distinct().select("order_id", *keys, as_number("price").alias("price"))
             .where(F.col("price").isNotNull()).join(purchases, "order_id")
             .groupBy(*keys, "sold_at", "price").agg(F.count(F.lit(1)).alias("items")))
    runs = (monthly_runs(sales, keys, "sold_at", "price").groupBy(*keys, MONTH, RUN)
            .agg(F.min("price").alias("price"), F.min("sold_at").alias("sold_at"),
                 F.sum("items").alias("items")))
    versions = (numbered_versions(runs, keys, "price").groupBy(*keys, "version")
                .agg(F.min("price").alias("price"), F.min("sold_at").alias("valid_from"),
                     F.sum("items").alias("items")))
    return with_valid_to(versions, keys).select(*keys, "version", "price", "valid_from",
                                                "valid_to", "items")


def customer_address_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_address_history(read_table(spark, folder, "orders"),
                                    read_table(spark, folder, "customers"))


def product_price_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_history(read_table(spark, folder, "order_items"),
                                 read_table(spark, folder, "orders"))


# Reference SQL: address versions as runs of purchases with the same zip prefix.
CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH p AS (
    SELECT DISTINCT c.customer_unique_id AS u, o.order_id, {ts('o.order_purchase_timestamp')} AS t,
           c.customer_zip_code_prefix AS z
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE c.customer_zip_code_prefix IS NOT NULL AND {ts('o.order_purchase_timestamp')} IS NOT NULL
), s AS (
    SELECT *, CASE WHEN z = LAG(z) OVER w THEN 0 ELSE 1 END AS changed FROM p
    WINDOW w AS (PARTITION BY u ORDER BY t, z, order_id)
), v AS (
    SELECT *, SUM(changed) OVER (PARTITION BY u ORDER BY t, z, order_id) AS version FROM s
), g AS (
    SELECT u, version, MIN(z) AS z, MIN(t) AS t, COUNT(DISTINCT order_id) AS orders
    FROM v GROUP BY u, version
)
SELECT u AS customer_unique_id, CAST(version AS INTEGER) AS version, z AS customer_zip_code_prefix,
       t AS valid_from, LEAD(t) OVER (PARTITION BY u ORDER BY version) AS valid_to, orders
FROM g
"""

# Reference SQL: price versions as runs of sales at the same price.
PRODUCT_PRICE_HISTORY_SQL = f"""
WITH o AS (
    SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS t FROM order_headers GROUP BY order_id
), i AS (
    SELECT product_id, seller_id, price, t, ROW_NUMBER() OVER (ORDER BY t, price) AS n
    FROM (SELECT DISTINCT * FROM order_items) JOIN o USING (order_id)
    WHERE price IS NOT NULL AND t IS NOT NULL
), s AS (
    SELECT *, CASE WHEN price = LAG(price) OVER w THEN 0 ELSE 1 END AS changed FROM i
    WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY n)
), v AS (
    SELECT *, SUM(changed) OVER (PARTITION BY product_id, seller_id ORDER BY n) AS version FROM s
), g AS (
    SELECT product_id, seller_id, version, MIN(price) AS price, MIN(t) AS t, COUNT(*) AS items
    FROM v GROUP BY ALL
)
SELECT product_id, seller_id, CAST(version AS INTEGER) AS version, price, t AS valid_from,
       LEAD(t) OVER (PARTITION BY product_id, seller_id ORDER BY version) AS valid_to, items
FROM g
"""
