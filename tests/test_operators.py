"""Operators checked against brute-force versions on small inputs built here."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from mercato.operators.graph import connected_components
from mercato.operators.kmeans import kmeans
from mercato.operators.regression import least_squares


def _components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = {}
    for item, group in edges:
        parent.setdefault(item, item)
        if group is not None:
            groups.setdefault(group, []).append(item)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for x in parent:
        comp.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comp.values() for x in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"p{rng.randrange(60)}", f"o{rng.randrange(70)}") for _ in range(120)]
    edges += [("p_alone", None), ("p_chain0", "c0"), ("p_chain1", "c0"), ("p_chain1", "c1"),
              ("p_chain2", "c1"), ("p_chain2", "c2"), ("p_chain3", "c2"), ("p_chain3", "c2")]
    df = spark.createDataFrame(edges, "item string, grp string")
    got = {r.item: r.component for r in connected_components(df, "item", "grp").collect()}
    assert got == _components(edges)


def test_kmeans_reaches_a_fixed_point(spark):
    rng = random.Random(5)
    pts = [(f"z{i}", rng.gauss(cx, 1.0), rng.gauss(cy, 1.0))
           for i, (cx, cy) in enumerate([(0, 0), (10, 10), (-10, 5)] * 40)]
    pts += [("dup_a", 3.0, 3.0), ("dup_b", 3.0, 3.0)]
    df = spark.createDataFrame(pts, "key string, x double, y double")
    assigned, centres = kmeans(df, 4, "x", "y", "key")
    rows = assigned.collect()
    assert {r.cluster_id for r in rows} == set(range(4))
    for c in range(4):
        members = [(r.x, r.y) for r in rows if r.cluster_id == c]
        mx = sum(p[0] for p in members) / len(members)
        my = sum(p[1] for p in members) / len(members)
        assert math.isclose(mx, centres[c][0], abs_tol=1e-6)
        assert math.isclose(my, centres[c][1], abs_tol=1e-6)
    for r in rows:
        d = [(r.x - cx) ** 2 + (r.y - cy) ** 2 for cx, cy in centres]
        assert d[r.cluster_id] <= min(d) + 1e-6


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 3.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    beta, r2 = least_squares(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(200), x])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(beta, want, atol=1e-8)
    resid = y - design @ want
    assert math.isclose(r2, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
    collinear = df.withColumn("c", F.col("a") * 2)
    assert least_squares(collinear, "y", ["a", "b", "c"]) == (None, None)


def test_components_of_long_chains(spark):
    # One chain in shuffled order, one in rising order, and items without a shared group.
    rng = random.Random(8)
    chain = rng.sample(range(1000, 1160), 160)
    pairs = [(a, f"c{i}") for i in range(159) for a in chain[i:i + 2]]
    pairs += [(a, f"d{i}") for i in range(150) for a in (i, i + 1)] + [(5000, None), (5001, "alone")]
    got = {r.item: r.component for r in connected_components(
        spark.createDataFrame(pairs, "item long, g string"), "item", "g").collect()}
    assert got == ({a: 1000 for a in chain} | {i: 0 for i in range(151)} | {5000: 5000, 5001: 5001})
