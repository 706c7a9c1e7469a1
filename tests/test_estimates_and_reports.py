"""Queries without reference SQL, checked against exact or brute-force answers."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from mercato.plans import products, raw_reports, revenue, sellers
from mercato.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_sellers_bounds(spark, scale):
    items = read_table(spark, data_dir(scale), "order_items")
    n = items.count()
    got = {r.seller_id: r.items_estimate for r in sellers.approx_heavy_hitter_sellers(items).collect()}
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    assert all(s in got for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.005 * n for s in got)


def _city_key(s):
    if s is None:
        return None
    d = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(d.lower().split())


@pytest.mark.parametrize("scale", SCALES)
def test_co_purchase_components_match_union_find(spark, scale):
    from tests.test_operators import _components
    items = read_table(spark, data_dir(scale), "order_items")
    edges = [(r.product_id, r.order_id) for r in items.select("product_id", "order_id").collect()
             if r.product_id is not None]
    want = _components(edges)
    got = {r.product_id: r for r in products.co_purchase_components(items).collect()}
    assert {p: r.component_id for p, r in got.items()} == want
    sizes = pd.Series(list(want.values())).value_counts().to_dict()
    assert all(r.component_size == sizes[r.component_id] for r in got.values())


@pytest.mark.parametrize("scale", SCALES)
def test_column_profile_matches_pandas(spark, scale):
    folder = data_dir(scale)
    got = {(r.table_name, r.column_name): r for r in raw_reports.column_profile_at(spark, folder).collect()}
    for table in ("customers", "order_items", "geolocation"):
        pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        for col in pdf.columns:
            r, s = got[(table, col)], pdf[col]
            assert r.rows == len(pdf)
            if s.dtype == object:
                assert r.nulls == int(s.isna().sum())
                assert r.distinct_values == s.dropna().nunique()
                lengths = s.dropna().map(len)
                assert (r.min_length, r.max_length) == (
                    (int(lengths.min()), int(lengths.max())) if len(lengths) else (None, None))
            else:
                assert (r.min_length, r.max_length) == (None, None)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_rows_report_matches_pandas(spark, scale):
    folder = data_dir(scale)
    got = {r.table_name: r for r in raw_reports.duplicate_rows_report_at(spark, folder).collect()}
    for table in ("order_headers", "customers", "sellers"):
        pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        key = pdf.columns[0]
        r = got[table]
        distinct = pdf.drop_duplicates()
        assert (r.rows, r.distinct_rows, r.key_column) == (len(pdf), len(distinct), key)
        keyed = pdf[pdf[key].notna()]
        assert r.distinct_keys == keyed[key].nunique()
        assert r.repeated_keys == int((keyed[key].value_counts() >= 2).sum())
        assert r.conflicting_keys == int((distinct[distinct[key].notna()][key].value_counts() >= 2).sum())


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_names_winners(spark, scale):
    from mercato.sources.raw_files import normalized_table_names_at
    got = normalized_table_names_at(spark, data_dir(scale)).toPandas()
    assert got["table_name"].str.fullmatch("[a-z_][a-z0-9_]*").all()
    assert (got.groupby(["folder", "table_name"])["wins"].sum() == 1).all()
