"""Layered table storage (bronze, silver, gold) under one lake folder.

A table lives in ``<lake>/<layer>/<name>`` and always changes as a whole (see
``mercato.sources.snapshots``).  Silver is kept by purchase month, so an incremental load rewrites
only the months it touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.snapshots import PART, WHOLE, part_folders, read_snapshot, snapshot_scan, write_parts

LAYERS = ("bronze", "silver", "gold")


def purchase_month() -> Column:
    """The part of silver that an order belongs to."""
    return F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("none"))


PARTS = {"orders_enriched": purchase_month}


def layer_path(lake_dir: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return os.path.join(lake_dir, layer, name)


def table_overwrite(df: DataFrame, lake_dir: str, layer: str, name: str, touched: Iterable[str] | None = None,
                    before_write: Callable[[], None] = lambda: None) -> None:
    """Replace table ``name`` of ``layer`` with ``df``, which may read the table itself, or only its
    ``touched`` parts."""
    part = PARTS[name]() if name in PARTS else None
    write_parts(df, layer_path(lake_dir, layer, name), part, touched, before_write)


def register_table(spark: SparkSession, lake_dir: str, layer: str, name: str) -> None:
    """Expose a stored table in the session catalog as ``<layer>.<name>``, creating the
    layer's database if absent.  The table is external: dropping it keeps the data.  A table kept in
    parts has them as an additional column, ``_part``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    table = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{layer}.{name} is a table of another kind ({kind}); it is left as it is")
        spark.sql(f"DROP TABLE {table}")
    quoted = lambda path: "'" + path.replace("'", "\\'") + "'"
    path = layer_path(lake_dir, layer, name)
    folders = part_folders(spark, path)
    if list(folders) == [WHOLE]:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {quoted(folders[WHOLE])}")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot_scan(spark, path).schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) "
              f"LOCATION {quoted(path)}")
    if folders:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"PARTITION ({PART} = '{part}') LOCATION {quoted(folder)}" for part, folder in folders.items()))


def layer_scan(spark: SparkSession, lake_dir: str, layer: str, name: str,
               parts: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table of a layer, or some parts of it.  Also reads a table kept as partitions, one
    for each load."""
    path = layer_path(lake_dir, layer, name)
    return snapshot_scan(spark, path, parts) if table_exists(spark, lake_dir, layer, name) else spark.read.parquet(path)


def table_exists(spark: SparkSession, lake_dir: str, layer: str, name: str) -> bool:
    """True when the table has been written completely."""
    return read_snapshot(spark, layer_path(lake_dir, layer, name)) is not None
