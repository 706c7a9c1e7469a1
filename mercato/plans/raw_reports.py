"""Reports over the raw tables: profiles, duplicates, referential integrity,
timestamp parsing, status funnel, quarantine and current-order snapshots.

Each report scans a table once per aggregation and returns a few rows per table or
column.  Column statistics come from one count per different value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import (clean_status, epoch_micros, is_unparseable,
                                       parse_timestamp)
from mercato.sources.entities import ORDER_TIMESTAMP_COLUMNS
from mercato.sources.tables import read_table
from mercato.plans.sqltext import ts
from mercato.session import scratch_path
from mercato.sources.storage import layer_scan, table_exists, table_overwrite

RAW_TABLES = ("order_headers", "customers", "order_payments", "order_items", "products",
              "sellers", "geolocation", "category_translation")

ORDER_TEXT_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMP_COLUMNS

PROFILE_SCHEMA = ("table_name string, column_name string, rows bigint, nulls bigint, "
                  "distinct_values bigint, min_length int, max_length int")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and text lengths for every column of every table.

    Each column is read alone and counted per value, mostly before the shuffle, so no row is
    copied once per column and a value that fills the table costs one row per partition."""
    parts = []
    for name, df in tables.items():
        for column, kind in df.dtypes:
            values = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            length = F.char_length("value") if kind == "string" else F.lit(None).cast("int")
            parts.append(values.agg(
                F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                F.count("value").alias("distinct_values"),
                F.min(length).alias("min_length"), F.max(length).alias("max_length"))
                .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                        F.coalesce("rows", F.lit(0)).alias("rows"),
                        F.coalesce("nulls", F.lit(0)).alias("nulls"),
                        "distinct_values", "min_length", "max_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact duplicate rows and repeated or conflicting values of the first column.

    Rows are first collapsed to distinct rows with multiplicities, then to one row per
    key with (rows, distinct rows); both steps aggregate partially before shuffling,
    so a key repeated millions of times costs one row per partition."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("_m"))
        per_key = distinct_rows.groupBy(F.col(f"`{key}`").alias("_k")).agg(
            F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        known = F.col("_k").isNotNull()
        parts.append(per_key.agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_distinct").cast("long").alias("distinct_rows"),
            F.count_if(known).cast("long").alias("distinct_keys"),
            F.count_if(known & (F.col("_rows") >= 2)).cast("long").alias("repeated_keys"),
            F.count_if(known & (F.col("_distinct") >= 2)).cast("long").alias("conflicting_keys"))
            .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                    .alias("duplicate_rows"),
                    F.lit(key).alias("key_column"), "distinct_keys", "repeated_keys",
                    "conflicting_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Key relations between the raw tables: (child, column, parent, column).
RELATIONS = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows and keys whose reference finds no parent row, per key relation.
    Child keys are counted per key first, so a hot key is one row in the anti join."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        keys = (tables[child].where(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull())
        orphans = keys.join(parents, "_k", "left_anti")
        total = keys.agg(F.sum("_n").alias("child_rows"))
        missing = orphans.agg(F.sum("_n").alias("orphan_rows"),
                              F.count(F.lit(1)).alias("orphan_keys"))
        parts.append(total.crossJoin(missing).select(  # two one-row aggregates
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
            F.col("orphan_keys").cast("long").alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_parse_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Filled and unparseable values and parsed range of each raw timestamp column."""
    def report(df, table, cols):
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"f{i}"), F.count_if(is_unparseable(c)).alias(f"u{i}"),
                     F.min(parse_timestamp(c)).alias(f"lo{i}"),
                     F.max(parse_timestamp(c)).alias(f"hi{i}")]
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"f{i}").cast("long").alias("non_null"),
                                  F.col(f"u{i}").cast("long").alias("unparseable"),
                                  F.col(f"lo{i}").alias("min_ts"), F.col(f"hi{i}").alias("max_ts"))
                         for i, c in enumerate(cols)])
        return df.agg(*aggs).select(F.inline(rows))
    return (report(orders, "order_headers", ORDER_TIMESTAMP_COLUMNS)
            .unionByName(report(items, "order_items", ("shipping_limit_date",))))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders, rows and raw spellings per cleaned status (NULL is its own status)."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy(clean_status("order_status").alias("status"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_status").alias("raw_spellings")))


def rejection_reason(orders: DataFrame) -> DataFrame:
    """Every order row with the first reason silver would reject it, or NULL."""
    purchase = parse_timestamp("order_purchase_timestamp")
    reason = (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
              .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
              .when(purchase.isNull(), F.lit("bad_purchase_timestamp")))
    return orders.select(*ORDER_TEXT_COLUMNS, reason.alias("reason"))


def orders_quarantine(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order rows into (accepted, quarantined-with-reason); every input row lands
    in exactly one of the two."""
    tagged = rejection_reason(orders)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def latest_order_snapshot(orders: DataFrame) -> DataFrame:
    """One current row per order: the latest delivery, then carrier, then approval
    time (unparseable or NULL lowest); ties go to the smallest row text, NULL first.

    The choice is a ``min`` over a struct whose first fields are negated epoch
    microseconds, a partially aggregated reduction with no sort per order."""
    def rank_key(c):
        micros = epoch_micros(parse_timestamp(c))
        return F.coalesce(-micros, F.lit(2 ** 63 - 1))
    best = F.min(F.struct(rank_key("order_delivered_customer_date").alias("k1"),
                          rank_key("order_delivered_carrier_date").alias("k2"),
                          rank_key("order_approved_at").alias("k3"),
                          *[F.col(c).alias(c) for c in ORDER_TEXT_COLUMNS]))
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy(F.col("order_id").alias("_oid")).agg(best.alias("_best"))
            .select(*[F.col(f"_best.{c}").alias(c) for c in ORDER_TEXT_COLUMNS]))


def column_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile({t: read_table(spark, folder, t)
                           for t in RAW_TABLES + ("landed_files",)})


def duplicate_rows_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows_report({t: read_table(spark, folder, t) for t in RAW_TABLES})


def referential_integrity_report_at(spark: SparkSession, folder: str) -> DataFrame:
    names = {t for rel in RELATIONS for t in (rel[0], rel[2])}
    return referential_integrity_report({t: read_table(spark, folder, t) for t in names})


def timestamp_parse_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return timestamp_parse_report(read_table(spark, folder, "orders"),
                                  read_table(spark, folder, "order_items"))


def order_status_funnel_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_funnel(read_table(spark, folder, "orders"))


# Reference SQL: status funnel.
ORDER_STATUS_FUNNEL_SQL = """
SELECT lower(trim(order_status)) AS status, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS rows, COUNT(DISTINCT order_status) AS raw_spellings
FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1
"""

# Reference SQL: quarantined order rows.
ORDERS_QUARANTINE_SQL = f"""
SELECT {', '.join(ORDER_TEXT_COLUMNS)},
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN customer_id IS NULL THEN 'null_customer_id'
            ELSE 'bad_purchase_timestamp' END AS reason
FROM order_headers
WHERE order_id IS NULL OR customer_id IS NULL OR {ts('order_purchase_timestamp')} IS NULL
"""

# Reference SQL: timestamp parse report.
TIMESTAMP_PARSE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) AS non_null, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({ts(c)}) IS NULL) AS unparseable, "
    f"MIN({ts(c)}) AS min_ts, MAX({ts(c)}) AS max_ts FROM {t}"
    for t, cols in (("order_headers", ORDER_TIMESTAMP_COLUMNS),
                    ("order_items", ("shipping_limit_date",))) for c in cols)

# Reference SQL: referential integrity per relation.
REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"'{pc}' AS parent_column, COUNT(*) AS child_rows, "
    f"COUNT(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows, "
    f"COUNT(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys "
    f"FROM {c} WHERE {cc} IS NOT NULL"
    for c, cc, p, pc in RELATIONS)


def orders_quarantine_at(spark: SparkSession, folder: str, lake_dir: str | None = None) -> DataFrame:
    """Write accepted and quarantined order rows to two silver-layer tables and return
    the stored quarantine."""
    lake = lake_dir or scratch_path(spark, "lake")
    accepted, rejected = orders_quarantine(read_table(spark, folder, "orders"))
    table_overwrite(accepted, lake, "silver", "orders_accepted")
    table_overwrite(rejected, lake, "silver", "orders_quarantine")
    return layer_scan(spark, lake, "silver", "orders_quarantine")


def merge_current_orders(spark: SparkSession, batch: DataFrame, lake_dir: str,
                         name: str = "current_orders") -> DataFrame:
    """Upsert a batch of raw order rows into the current-orders table keyed by order_id:
    stored and new rows are reduced together with :func:`latest_order_snapshot`."""
    rows = batch.select(*ORDER_TEXT_COLUMNS)
    if table_exists(spark, lake_dir, "silver", name):
        rows = layer_scan(spark, lake_dir, "silver", name).unionByName(rows)
    table_overwrite(latest_order_snapshot(rows), lake_dir, "silver", name)
    return layer_scan(spark, lake_dir, "silver", name)


def latest_order_snapshot_at(spark: SparkSession, folder: str,
                             lake_dir: str | None = None) -> DataFrame:
    lake = lake_dir or scratch_path(spark, "lake")
    return merge_current_orders(spark, read_table(spark, folder, "orders"), lake)


# Reference SQL: one current row per order.
LATEST_ORDER_SNAPSHOT_SQL = f"""
SELECT {', '.join(ORDER_TEXT_COLUMNS)} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
        {ts('order_delivered_customer_date')} DESC NULLS LAST,
        {ts('order_delivered_carrier_date')} DESC NULLS LAST,
        {ts('order_approved_at')} DESC NULLS LAST,
        {', '.join(c + ' ASC NULLS FIRST' for c in ORDER_TEXT_COLUMNS)}) AS rn
    FROM order_headers WHERE order_id IS NOT NULL)
WHERE rn = 1
"""
