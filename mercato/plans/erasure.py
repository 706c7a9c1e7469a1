"""Erasing persons from the raw customers file, every layer of the lake and the exports.

Their orders and revenue stay; only the customer record behind them goes.  Silver rows of their
orders are built anew from what remains, months without such orders keep their files, and marts and
exports follow.  Then earlier copies are cleaned: the places of a table that are not in use,
and the change sets of incremental loads.

Every step may be repeated.  After a stop, the same call finishes the job.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ids import pack_ids
from mercato.plans.incremental import SILVER, rebuilt_orders, replace_orders, stored_orders
from mercato.plans.marts import MART_NAMES
from mercato.plans.pipeline import KPI_SCHEMA, RunLock, build_gold, register_layers, run_time_now, write_exports
from mercato.session import stored
from mercato.sources.entities import ENTITIES, candidate_files
from mercato.sources.exports import CSV_WRITE_OPTIONS
from mercato.sources.files import delete_path, file_system, list_folders, path_exists, rename_over
from mercato.sources.raw_files import read_raw_csv
from mercato.sources.snapshots import snapshot_scan, unused_copies
from mercato.sources.storage import layer_path, layer_scan, table_overwrite

PERSON = "customer_unique_id"
PERSONAL_COLUMNS = (PERSON, "customer_city", "customer_state")
REPORT_SCHEMA = "table_name string, row_count bigint, rows_changed bigint"


def without(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """``rows`` but for those of ``persons``; rows without a person stay."""
    return rows.join(persons, PERSON, "left_anti").select(*rows.columns)


def holds(rows: DataFrame, persons: DataFrame) -> bool:
    return not rows.join(persons, PERSON, "left_semi").isEmpty()


def compared(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows of ``after``, and rows that only one of the two has, repeats counted.  Numbers that differ by
    rounding are equal."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in before.dtypes],
                           F.lit(sign).alias("_sign"))
    both = pack_ids(signed(before, -1).unionByName(signed(after, 1))).groupBy(*before.columns).agg(
        F.sum("_sign").alias("_more"), F.sum(F.greatest("_sign", F.lit(0))).alias("_rows"))
    found = both.agg(F.sum("_rows"), F.sum(F.abs("_more"))).first()
    return found[0] or 0, found[1] or 0


def clean_raw_file(spark: SparkSession, path: str, persons: DataFrame) -> None:
    """Take the rows of ``persons`` out of a raw CSV file.  Its new content is swapped in whole; a
    file in parts is replaced part by part, and parts in gzip stay so."""
    fs, jpath = file_system(spark, path)
    parts = [os.path.join(path, n) for n in list_folders(spark, path, files=True)] if fs.isDirectory(jpath) else [path]
    # Only files that name such a person are written again.
    named = read_raw_csv(spark, path).select(PERSON, F.col("_metadata.file_name").alias("_file"))
    named = {r[0] for r in named.join(persons, PERSON, "left_semi").select("_file").distinct().collect()}
    for part in parts:
        if os.path.basename(part) in named:
            staged = os.path.join(os.path.dirname(path), f"_cleaned-{uuid.uuid4().hex}")
            kind = "gzip" if part.endswith(".gz") else "none"
            (without(read_raw_csv(spark, part), persons).coalesce(1)
             .write.options(**CSV_WRITE_OPTIONS).csv(staged, compression=kind))
            rename_over(spark, os.path.join(staged, list_folders(spark, staged, files=True)[0]), part)
            delete_path(spark, staged)


def clean_unused_copies(spark: SparkSession, path: str, persons: DataFrame) -> None:
    """Fill earlier states of a table's parts that name one of ``persons`` with its present content."""
    for part, folder in unused_copies(spark, path).items():
        old = spark.read.parquet(folder)
        if PERSON in old.columns and holds(old, persons):
            snapshot_scan(spark, path, [part]).write.mode("overwrite").parquet(folder)


def clean_in_place(rows: DataFrame, path: str) -> None:
    """Replace the data in ``path``, from which ``rows`` may be read."""
    by = [c for c in ("load_id",) if c in rows.columns]
    stored(rows, "cleaned").write.mode("overwrite").partitionBy(*by).parquet(path)


def clean_change_sets(spark: SparkSession, lake_dir: str, persons: DataFrame) -> None:
    """Blank the personal columns of ``persons`` in the change sets of incremental loads."""
    root = os.path.join(lake_dir, "_changes")
    for load in list_folders(spark, root):
        for side in list_folders(spark, os.path.join(root, load)):
            path = os.path.join(root, load, side)
            rows = spark.read.parquet(path)
            if holds(rows, persons):
                marked = rows.join(persons.withColumn("_gone", F.lit(True)), PERSON, "left")
                clean_in_place(marked.select(*[
                    F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c
                    for c in rows.columns]), path)


def erase_persons(spark: SparkSession, raw_dir: str, lake_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the persons in column ``customer_unique_id`` of ``requests`` from the raw folder and the lake.

    Ids match exactly; NULL, unknown and repeated ones change nothing.  Returns ``table_name``,
    ``row_count`` (rows afterwards) and ``rows_changed`` (rows that the table had only before or has only
    now) for customers, silver and the marts.  A lake without a table of customers is refused."""
    persons = stored(requests.select(PERSON).where(F.col(PERSON).isNotNull()).distinct(), "erased")
    with RunLock(spark, lake_dir) as lock:
        before = {"customers": layer_scan(spark, lake_dir, "bronze", "customers"),
                  SILVER: layer_scan(spark, lake_dir, "silver", SILVER),
                  **{m: layer_scan(spark, lake_dir, "gold", m) for m in MART_NAMES}}
        for name in candidate_files("customers"):
            if path_exists(spark, os.path.join(raw_dir, name)):
                lock.check()
                clean_raw_file(spark, os.path.join(raw_dir, name), persons)
        customers = before["customers"]
        if "load_id" not in customers.columns:
            table_overwrite(without(customers, persons), lake_dir, "bronze", "customers", before_write=lock.check)
        elif holds(customers, persons):  # kept as partitions, one for each load
            customers = before["customers"] = stored(customers, "customers")
            lock.check()
            clean_in_place(without(customers, persons), layer_path(lake_dir, "bronze", "customers"))
        bronze = {e: layer_scan(spark, lake_dir, "bronze", e) for e in ENTITIES}
        touched = before[SILVER].join(persons, PERSON, "left_semi").select("order_id").distinct()
        touched = stored(touched, "touched")
        replaced = stored_orders(spark, lake_dir, touched)  # not stored: it holds what must go
        rebuilt = stored(rebuilt_orders(bronze, touched), "rebuilt")
        replace_orders(spark, lake_dir, touched, replaced, rebuilt, lock.check)
        build_gold(spark, lake_dir, lock.check)
        after = {"customers": layer_scan(spark, lake_dir, "bronze", "customers"),
                 SILVER: layer_scan(spark, lake_dir, "silver", SILVER),
                 **{m: layer_scan(spark, lake_dir, "gold", m) for m in MART_NAMES}}
        # Silver rows of other orders are the same as before.
        report = [(name, after[name].count(), compared(replaced, rebuilt)[1]) if name == SILVER
                  else (name, *compared(before[name], after[name])) for name in before]
        exported = os.path.join(lake_dir, "exports", "kpi_summary")
        if path_exists(spark, exported):  # the run that the exports belong to stays the same
            at = spark.read.schema(KPI_SCHEMA).json(exported).select(F.to_timestamp_ntz("generated_at")).first()[0]
            lock.check()
            write_exports(spark, lake_dir, at or run_time_now())
        lock.check()
        for layer, names in (("bronze", ["customers"]), ("silver", [SILVER]), ("gold", MART_NAMES)):
            for name in names:
                clean_unused_copies(spark, layer_path(lake_dir, layer, name), persons)
        clean_change_sets(spark, lake_dir, persons)
        if "load_id" not in customers.columns:
            register_layers(spark, lake_dir)
    delete_path(spark, persons.inputFiles()[0].rsplit("/", 1)[0])
    return spark.createDataFrame(report, REPORT_SCHEMA)
