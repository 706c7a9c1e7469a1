"""Erased persons are gone from every file of the raw and lake folders; their orders stay."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import pipeline
from mercato.plans.erasure import clean_raw_file
from mercato.sources.entities import ENTITIES
from mercato.sources.raw_files import read_raw_csv
from mercato.sources.tables import read_table
from tests.conftest import data_dir

AT = dt.datetime(2021, 4, 1, 6)
CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def rows(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def files_naming(spark, folder, persons):
    """Files below ``folder`` in which a person's id stands, as text or in a column."""
    found = set()
    for path in glob.glob(folder + "/**/*", recursive=True):
        if os.path.isfile(path) and path.endswith(".parquet"):
            stored = spark.read.parquet(path)
            if "customer_unique_id" in stored.columns and not stored.where(
                    F.col("customer_unique_id").isin(persons)).isEmpty():
                found.add(path)
        elif os.path.isfile(path) and any(p.encode() in open(path, "rb").read() for p in persons):
            found.add(path)
    return found


@pytest.fixture
def refreshed(spark, tmp_path):
    raw, lake = str(tmp_path / "raw"), str(tmp_path / "lake")
    for e in ENTITIES:
        table = read_table(spark, data_dir("sf0.001"), e)
        table.repartition(3).write.options(**CSV).csv(f"{raw}/{e}.csv")
    one = read_table(spark, data_dir("sf0.001"), "customers").toPandas()
    one.to_csv(f"{raw}/mkt_customers_dataset.csv", index=False)
    pipeline.full_refresh(spark, raw, lake, AT)
    pipeline.full_refresh(spark, raw, lake, AT + dt.timedelta(1))  # leaves an earlier copy of each table
    return raw, lake


def test_a_raw_file_in_gzip_parts_stays_readable(spark, tmp_path):
    path = str(tmp_path / "customers.csv")
    rows = spark.createDataFrame([(f"c{i}", f"u{i}") for i in range(6)], "customer_id string, customer_unique_id string")
    rows.repartition(2).write.option("header", True).csv(path, compression="gzip")
    clean_raw_file(spark, path, spark.createDataFrame([("u1",), ("u4",)], "customer_unique_id string"))
    assert sorted(r.customer_id for r in read_raw_csv(spark, path).collect()) == ["c0", "c2", "c3", "c5"]
