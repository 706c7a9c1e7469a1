"""Reading stored entity extracts (one Parquet dataset per table)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.entities import EXTRACT_TABLE

SILVER_INPUTS = ("orders", "customers", "order_payments", "order_items", "products", "sellers")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; ``orders`` resolves to its extract name."""
    stored = EXTRACT_TABLE.get(name, name)
    return spark.read.parquet(os.path.join(folder, f"{stored}.parquet"))


def read_tables(spark: SparkSession, folder: str,
                names: Iterable[str] = SILVER_INPUTS) -> dict[str, DataFrame]:
    """Read several entity tables from one folder, keyed by entity name."""
    return {name: read_table(spark, folder, name) for name in names}
