"""Trained-model jobs, measured on held-out data against trivial baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.plans import models
from mercato.sources.tables import read_table
from tests.conftest import data_dir


def test_category_imputation_fills_only_missing_categories(spark):
    folder = data_dir("sf0.01")
    products, items = read_table(spark, folder, "products"), read_table(spark, folder, "order_items")
    got = models.product_category_imputation(products, items)
    missing = products.groupBy("product_id").agg(F.max("product_category_name").alias("c")) \
        .where("c is null").select("product_id")
    assert got.select("product_id").exceptAll(missing).count() == 0
    known = {r[0] for r in products.select("product_category_name").distinct().collect() if r[0]}
    assert {r.predicted_category for r in got.collect()} <= known
    held = models.category_holdout(products, items).toPandas()
    accuracy = (held.category == held.predicted_category).mean()
    majority = held.category.value_counts(normalize=True).iloc[0]
    assert accuracy >= 0.5 * majority
