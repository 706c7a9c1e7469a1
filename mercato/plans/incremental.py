"""Incremental maintenance of silver and gold as new raw rows arrive.

Bronze keeps every load in its own ``load_id`` partition, so re-applying a load
replaces that partition instead of appending twice.  A batch *touches* an order when
it brings rows of the order, its payments or items, or of the customer, product or
seller those rows point to.  Only touched orders are rebuilt; their new silver rows
replace their old ones, and all other silver rows are left as they were; months without
touched orders keep their files.  The old and
new rows of touched orders are kept as the change set, from which gold finds the mart
groups to recompute.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import label_or_unknown, order_date
from mercato.operators.ids import pack_ids, packed_id, plain_id, split_by_orders
from mercato.plans.marts import build_marts
from mercato.plans.silver import SILVER_COLUMNS, orders_enriched_to_store
from mercato.session import shared_dir, stored
from mercato.sources.entities import ENTITIES
from mercato.sources.snapshots import COMPRESSION, part_names
from mercato.sources.storage import layer_path, layer_scan, purchase_month, table_overwrite

SILVER = "orders_enriched"


def store_bronze_load(spark: SparkSession, lake_dir: str, tables: dict[str, DataFrame],
                      load_id: str, at: dt.datetime) -> None:
    """Write one load of raw rows into the ``load_id`` partition of each bronze table,
    replacing that partition only (so the same load applied twice is stored once)."""
    for entity, df in tables.items():
        (df.withColumns({"ingestion_timestamp": F.lit(at).cast("timestamp_ntz"),
                         "load_id": F.lit(load_id)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy("load_id").parquet(layer_path(lake_dir, "bronze", entity)))


def bronze_loads(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    """All stored loads of every entity."""
    return {e: layer_scan(spark, lake_dir, "bronze", e) for e in ENTITIES}


def touched_orders(bronze: dict[str, DataFrame], batch: dict[str, DataFrame]) -> DataFrame:
    """Order ids whose silver rows a batch can change."""
    def ids(df, col, name="k"):
        return df.where(F.col(col).isNotNull()).select(packed_id(col).alias(name))

    direct = ids(batch["orders"], "order_id").unionByName(ids(batch["order_items"], "order_id")) \
        .unionByName(ids(batch["order_payments"], "order_id"))

    def through(child, key, parent):
        return (bronze[child].select(packed_id("order_id").alias("k"), packed_id(key).alias("p"))
                .join(ids(batch[parent], key, "p"), "p", "left_semi").select("k"))

    return (direct.unionByName(through("orders", "customer_id", "customers"))
            .unionByName(through("order_items", "product_id", "products"))
            .unionByName(through("order_items", "seller_id", "sellers"))
            .distinct().select(plain_id("k").alias("order_id")))


def stored_orders(spark: SparkSession, lake_dir: str, touched: DataFrame) -> DataFrame:
    """The silver rows of the orders in ``touched`` as stored."""
    return split_by_orders(layer_scan(spark, lake_dir, "silver", SILVER).select(*SILVER_COLUMNS), touched, inside=True)


def rebuilt_orders(bronze: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """The silver rows of the orders in ``touched`` as built anew from ``bronze``."""
    return orders_enriched_to_store(bronze, only=touched).select(*SILVER_COLUMNS)


def replace_orders(spark: SparkSession, lake_dir: str, touched: DataFrame, before: DataFrame, rebuilt: DataFrame,
                   before_write: Callable[[], None]) -> None:
    """Put ``rebuilt`` in the place of ``before``, the stored silver rows of the orders in ``touched``.
    Only the months of either are rewritten."""
    months = sorted({*part_names(before, purchase_month()), *part_names(rebuilt, purchase_month())})
    old = layer_scan(spark, lake_dir, "silver", SILVER, months)
    merged = split_by_orders(old.select(*SILVER_COLUMNS), touched, inside=False).unionByName(rebuilt)
    table_overwrite(merged, lake_dir, "silver", SILVER, months, before_write)


def changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Rows that only one of the two has, repeats counted."""
    both = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    return pack_ids(both).groupBy(*before.columns).agg(F.sum("_sign").alias("_more")).agg(F.sum(F.abs("_more"))).first()[0] or 0


def upsert_silver(spark: SparkSession, lake_dir: str, batch: dict[str, DataFrame],
                  load_id: str, at: dt.datetime) -> DataFrame:
    """Merge a batch of raw rows (one DataFrame per entity) into stored silver so that
    it equals a full rebuild over all loads.  Returns the stored, merged silver."""
    from mercato.plans.pipeline import RunLock

    with RunLock(spark, lake_dir) as lock:
        _upsert_silver(spark, lake_dir, batch, load_id, at, lock.check)
    return layer_scan(spark, lake_dir, "silver", SILVER)


def _upsert_silver(spark: SparkSession, lake_dir: str, batch: dict[str, DataFrame],
                   load_id: str, at: dt.datetime, before_write: Callable[[], None]) -> None:
    shared_dir(spark)
    before_write()
    store_bronze_load(spark, lake_dir, batch, load_id, at)
    bronze = bronze_loads(spark, lake_dir)
    touched = stored(touched_orders(bronze, batch), "touched")
    before, after = (os.path.join(lake_dir, "_changes", load_id, side) for side in ("before", "after"))
    # A batch may be applied again before gold is refreshed: earlier states stay known.
    stored_orders(spark, lake_dir, touched).write.mode("append").option("compression", COMPRESSION).parquet(before)
    rebuilt_orders(bronze, touched).write.mode("overwrite").option("compression", COMPRESSION).parquet(after)
    replace_orders(spark, lake_dir, touched, spark.read.parquet(before), spark.read.parquet(after), before_write)


def mart_keys() -> dict[str, tuple[dict[str, Column], Column | None]]:
    """Group keys of each mart, as expressions over silver rows, with the rows that count."""
    return {
        "revenue_daily": ({"order_date": order_date("order_purchase_timestamp")}, None),
        "top_products": ({"product_id": F.col("product_id"),
                          "product_category_name": label_or_unknown("product_category_name")},
                         F.col("product_id").isNotNull()),
        "customer_metrics": ({"customer_id": F.col("customer_id"),
                              "customer_unique_id": F.col("customer_unique_id")}, None),
        "seller_performance": ({c: F.col(c) for c in ("seller_id", "seller_city", "seller_state")},
                               F.col("seller_id").isNotNull()),
        "delivery_performance": ({"customer_state": label_or_unknown("customer_state")}, None),
    }


def _keyed(rows: DataFrame, mart: str) -> DataFrame:
    exprs, cond = mart_keys()[mart]
    rows = rows.where(cond) if cond is not None else rows
    return rows.withColumns({f"_k_{k}": e for k, e in exprs.items()})


def _null_safe_on(left: DataFrame, right: DataFrame, keys, prefix: str = "") -> Column:
    cond = None
    for k in keys:
        c = left[f"{prefix}{k}"].eqNullSafe(right[f"_a_{k}"])
        cond = c if cond is None else cond & c
    return cond


def refresh_gold(spark: SparkSession, lake_dir: str, load_id: str) -> DataFrame:
    """Recompute only the mart groups that the change set of ``load_id`` touches and
    replace them in each stored mart.  Returns ``(mart_name, row_count, rows_changed)``,
    where changed rows are rows added plus rows removed, comparing whole rows."""
    from mercato.plans.pipeline import RunLock

    with RunLock(spark, lake_dir) as lock:
        return _refresh_gold(spark, lake_dir, load_id, lock.check)


def _refresh_gold(spark: SparkSession, lake_dir: str, load_id: str, before_write: Callable[[], None]) -> DataFrame:
    from mercato.plans.pipeline import run_concurrently

    shared_dir(spark)
    changes = os.path.join(lake_dir, "_changes", load_id)
    change_rows = (spark.read.parquet(os.path.join(changes, "before"))
                   .unionByName(spark.read.parquet(os.path.join(changes, "after"))))
    silver = layer_scan(spark, lake_dir, "silver", SILVER)

    def refresh(mart: str, keys: list[str]) -> tuple[str, int, int]:
        affected = (_keyed(change_rows, mart)
                    .select(*[F.col(f"_k_{k}").alias(f"_a_{k}") for k in keys]).distinct())
        affected = stored(affected, "affected")
        keyed = _keyed(silver, mart)
        scope = keyed.join(affected, _null_safe_on(keyed, affected, keys, "_k_"), "left_semi")
        old = layer_scan(spark, lake_dir, "gold", mart)
        recomputed = stored(build_marts(scope.select(*SILVER_COLUMNS), ordered=False)[mart].select(*old.columns), mart)
        in_scope = _null_safe_on(old, affected, keys)
        old_groups = old.join(affected, in_scope, "left_semi")
        kept = old.join(affected, in_scope, "left_anti")
        new = kept.unionByName(recomputed)
        changed = changed_rows(old_groups, recomputed)
        table_overwrite(new, lake_dir, "gold", mart, before_write=before_write)
        return mart, layer_scan(spark, lake_dir, "gold", mart).count(), changed

    # The five marts are independent; their jobs run side by side.
    report = run_concurrently([lambda m=mart, e=exprs: refresh(m, list(e))
                               for mart, (exprs, _) in mart_keys().items()])
    return spark.createDataFrame(report, "mart_name string, row_count bigint, rows_changed bigint")
