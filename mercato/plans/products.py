"""Product and category analytics over silver and raw order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import exact_sum, label_or_unknown, line_revenue, month_start
from mercato.operators.graph import connected_components
from mercato.plans.marts import top_products
from mercato.plans.silver import silver_from_folder
from mercato.plans.sqltext import over_silver
from mercato.session import shared_dir
from mercato.sources.tables import read_table


def _product_rows(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("product_id").isNotNull())
            .withColumn("product_category_name", label_or_unknown("product_category_name")))


def category_revenue_share(silver: DataFrame) -> DataFrame:
    """Gross item revenue per category, its share of the total and its rank.
    The window runs over one row per category, after aggregation."""
    cats = (_product_rows(silver).groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("items"), exact_sum(line_revenue()).alias("gross_revenue")))
    everything = Window.partitionBy()
    return cats.select(
        "product_category_name", "items", "gross_revenue",
        (F.col("gross_revenue") / F.sum("gross_revenue").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.col("gross_revenue").desc())).cast("int").alias("rank"))


def freight_ratio_by_category(silver: DataFrame) -> DataFrame:
    """Freight relative to item price per category, and items shipped free."""
    cats = (_product_rows(silver).groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight"),
                 F.sum("item_price").alias("price"),
                 F.count_if(F.col("freight_value") == 0).alias("free_freight_items")))
    return cats.select("product_category_name", "items", "freight", "price",
                       F.when(F.col("price") != 0, F.col("freight") / F.col("price"))
                       .alias("freight_ratio"), "free_freight_items")


def price_outliers_by_category(silver: DataFrame, z: float = 3.0) -> DataFrame:
    """Item rows priced more than ``z`` population standard deviations from their
    category mean.  Category statistics are one row per category; adaptive execution
    broadcasts them once their real size is known, or else splits the dominant
    category's rows across tasks in the inner join, so counting them up front (which
    would compute silver twice) is not needed."""
    rows = _product_rows(silver)
    stats = (rows.groupBy("product_category_name")
             .agg(F.avg("item_price").alias("_mean"), F.stddev_pop("item_price").alias("_sd"))
             .where(F.col("_sd") > 0))
    score = (F.col("item_price") - F.col("_mean")) / F.col("_sd")
    return (rows.join(stats, "product_category_name")
            .where(F.abs(F.col("item_price") - F.col("_mean")) > F.lit(z) * F.col("_sd"))
            .select("order_id", "order_item_id", "product_id", "product_category_name",
                    "item_price", score.alias("z_score")))


def top_products_english(silver: DataFrame, translation: DataFrame) -> DataFrame:
    """``top_products`` with each category's English name (exact match), if any."""
    names = translation.select("product_category_name", "product_category_name_english")
    return (top_products(silver).join(names, "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english",
                    "units_sold", "gross_revenue")
            .orderBy(F.col("gross_revenue").desc_nulls_last(), "product_id",
                     "product_category_name"))


def top_products_per_category(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most gross revenue in each category.  Spark keeps
    only the top ``k`` per category in each partition before the shuffle."""
    w = Window.partitionBy("product_category_name").orderBy(
        F.col("gross_revenue").desc(), F.col("product_id").asc())
    products = (_product_rows(silver).groupBy("product_category_name", "product_id")
                .agg(F.count(F.lit(1)).alias("units_sold"),
                     exact_sum(line_revenue()).alias("gross_revenue")))
    return (products.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("product_category_name", "rank", "product_id", "units_sold",
                    "gross_revenue"))


def approx_distinct_products_per_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per purchase month (HyperLogLog++ sketches,
    merged across partitions; memory per month is fixed by ``rsd``)."""
    return (silver.where(F.col("product_id").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.approx_count_distinct("product_id", rsd).cast("double")
                 .alias("products_estimate")))


def basket_size_histogram(items: DataFrame) -> DataFrame:
    """Orders per number of distinct items, and the items they hold."""
    sizes = (items.where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count_distinct("order_item_id").alias("n_items"))
             .where(F.col("n_items") > 0))
    return (sizes.groupBy("n_items").agg(F.count(F.lit(1)).alias("orders"))
            .select("n_items", "orders", (F.col("orders") * F.col("n_items")).alias("items")))


def order_products(items: DataFrame) -> DataFrame:
    """Distinct (order, product) memberships."""
    return (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_pair_co_purchase(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    A pair can only qualify if both products are in ``min_orders`` orders, so rare
    products are removed first and orders left with one qualifying product are dropped;
    only then are pairs formed, and pair counts are partially aggregated before the
    shuffle."""
    shared_dir(items.sparkSession)
    memberships = order_products(items).checkpoint()  # read four times below
    product_orders = (memberships.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= min_orders))
    frequent = memberships.join(product_orders.select("product_id"), "product_id", "left_semi")
    baskets = (frequent.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
               .where(F.col("k") >= 2).select("order_id"))
    frequent = frequent.join(baskets, "order_id", "left_semi")
    a, b = frequent.alias("a"), frequent.alias("b")
    pairs = (a.join(b, "order_id")
             .where(F.col("a.product_id") < F.col("b.product_id"))
             .groupBy(F.col("a.product_id").alias("product_a"),
                      F.col("b.product_id").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    counts_a = product_orders.select(F.col("product_id").alias("product_a"),
                                     F.col("n").alias("orders_a"))
    counts_b = product_orders.select(F.col("product_id").alias("product_b"),
                                     F.col("n").alias("orders_b"))
    return (pairs.join(counts_a, "product_a").join(counts_b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


def co_purchase_components(items: DataFrame) -> DataFrame:
    """Connected components of the bought-together graph, labelled by their smallest
    product id, with component sizes."""
    memberships = order_products(items)
    products = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    edges = products.join(memberships, "product_id", "left")
    comps = connected_components(edges, "product_id", "order_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select("product_id", F.col("component").alias("component_id"), "component_size"))


def category_revenue_share_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue_share(silver_from_folder(spark, folder))


def freight_ratio_by_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return freight_ratio_by_category(silver_from_folder(spark, folder))


def price_outliers_by_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return price_outliers_by_category(silver_from_folder(spark, folder))


def top_products_english_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_english(silver_from_folder(spark, folder),
                                read_table(spark, folder, "category_translation"))


def top_products_per_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_category(silver_from_folder(spark, folder))


def approx_distinct_products_per_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_products_per_month(silver_from_folder(spark, folder))


def basket_size_histogram_at(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_histogram(read_table(spark, folder, "order_items"))


def product_pair_co_purchase_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_co_purchase(read_table(spark, folder, "order_items"))


def co_purchase_components_at(spark: SparkSession, folder: str) -> DataFrame:
    return co_purchase_components(read_table(spark, folder, "order_items"))


_CATS = """
, cats AS (SELECT product_id, COALESCE(product_category_name, 'unknown') AS product_category_name,
                  order_id, order_item_id, item_price, freight_value
           FROM silver WHERE product_id IS NOT NULL)
"""

# Reference SQL: revenue share and rank per category.
CATEGORY_REVENUE_SHARE_SQL = over_silver(_CATS + """
SELECT product_category_name, COUNT(*) AS items,
       SUM(item_price + freight_value) AS gross_revenue,
       SUM(item_price + freight_value) / SUM(SUM(item_price + freight_value)) OVER () AS share,
       CAST(RANK() OVER (ORDER BY SUM(item_price + freight_value) DESC) AS INTEGER) AS rank
FROM cats GROUP BY 1
""")

# Reference SQL: freight ratio per category.
FREIGHT_RATIO_BY_CATEGORY_SQL = over_silver(_CATS + """
SELECT product_category_name, COUNT(*) AS items, SUM(freight_value) AS freight,
       SUM(item_price) AS price,
       CASE WHEN SUM(item_price) <> 0 THEN SUM(freight_value) / SUM(item_price) END AS freight_ratio,
       COUNT(*) FILTER (WHERE freight_value = 0) AS free_freight_items
FROM cats GROUP BY 1
""")

# Reference SQL: price outliers per category.
PRICE_OUTLIERS_BY_CATEGORY_SQL = over_silver(_CATS + """
, stats AS (SELECT product_category_name, AVG(item_price) AS m, STDDEV_POP(item_price) AS sd
            FROM cats GROUP BY 1)
SELECT order_id, order_item_id, product_id, product_category_name, item_price,
       (item_price - m) / sd AS z_score
FROM cats JOIN stats USING (product_category_name)
WHERE sd > 0 AND abs(item_price - m) > 3 * sd
""")

# Reference SQL: the five best products per category.
TOP_PRODUCTS_PER_CATEGORY_SQL = over_silver(_CATS + """
SELECT product_category_name, rank, product_id, units_sold, gross_revenue FROM (
    SELECT product_category_name, product_id, COUNT(*) AS units_sold,
           SUM(item_price + freight_value) AS gross_revenue,
           CAST(ROW_NUMBER() OVER (PARTITION BY product_category_name
                ORDER BY SUM(item_price + freight_value) DESC, product_id) AS INTEGER) AS rank
    FROM cats GROUP BY 1, 2)
WHERE rank <= 5
""")

# Reference SQL: top_products with English category names.
TOP_PRODUCTS_ENGLISH_SQL = over_silver(_CATS + """
SELECT product_id, c.product_category_name, t.product_category_name_english,
       COUNT(*) AS units_sold, SUM(item_price + freight_value) AS gross_revenue
FROM cats c LEFT JOIN category_translation t USING (product_category_name)
GROUP BY 1, 2, 3 ORDER BY gross_revenue DESC
""")

# Reference SQL: basket sizes.
BASKET_SIZE_HISTOGRAM_SQL = """
SELECT n_items, COUNT(*) AS orders, COUNT(*) * n_items AS items FROM (
    SELECT order_id, COUNT(DISTINCT order_item_id) AS n_items FROM order_items
    WHERE order_id IS NOT NULL GROUP BY 1)
WHERE n_items > 0 GROUP BY 1
"""

# Reference SQL: co-purchased product pairs.
PRODUCT_PAIR_CO_PURCHASE_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_items
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
cnt AS (SELECT product_id, COUNT(*) AS n FROM op GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(ca.n) AS orders_a, ANY_VALUE(cb.n) AS orders_b
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN cnt ca ON ca.product_id = a.product_id JOIN cnt cb ON cb.product_id = b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
