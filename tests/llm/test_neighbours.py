import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.neighbours import nearest_neighbours
from tests.conftest import data_dir

COLUMNS = "vec_id long, embedding array<float>"


def all_pairs(vectors, asked, k=10):
    """Neighbours by comparing every query with every vector."""
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in asked:
        distance = np.sqrt(((points - np.array(vectors[q], np.float32).astype(float)) ** 2).sum(1))
        order = [n for n in np.lexsort((ids, distance)) if ids[n] != q][:k]
        out[q] = [(int(ids[n]), float(distance[n])) for n in order]
    return out


def found(rows):
    out = {}
    for r in sorted(rows.collect()):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def recall(got, true):
    return np.mean([n in {i for i, _ in got[q]} for q in true for n, _ in true[q]])


def test_recall_on_stored_embeddings(spark):
    rows = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    got = found(nearest_neighbours(rows, F.col("vec_id") % 10 == 0))
    true = all_pairs(vectors, [i for i in vectors if i % 10 == 0])
    assert got.keys() == true.keys() and {len(g) for g in got.values()} == {10}
    assert recall(got, true) >= 0.9
    for q, near in got.items():
        for n, score in near:
            assert score == pytest.approx(math.dist(vectors[q], vectors[n]), abs=1e-12)


def test_many_copies_of_one_vector(spark):
    draw = np.random.default_rng(3)
    vectors = {i: [1.0, 2.0, 3.0] if i % 3 == 0 else draw.normal(size=3).tolist() for i in range(9000)}
    rows = spark.createDataFrame(list(vectors.items()), COLUMNS).repartition(6)
    got = found(nearest_neighbours(rows, F.col("vec_id") % 100 == 0))
    true = all_pairs(vectors, range(0, 9000, 100))
    assert recall(got, true) >= 0.9
    assert all(got[q] == true[q] for q in true if q % 3 == 0)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([
        (0, [1.0, 0.0], "a"), (1, [1.0, 0.1], "b"), (2, None, "c"), (3, [0.0, 0.0], "d"), (4, [nan, 1.0], "e"),
        (5, [None, 1.0], "f"), (6, [inf, 1.0], "g"), (7, [1.0], "h"), (8, [], "i"), (None, [1.0, 0.0], "j"),
        (9, [1.0, 0.1], "k"), (10, [-1.0, 0.0], None)], COLUMNS + ", shard string")
    got = found(nearest_neighbours(rows, F.lit(True), k=2))
    assert got == all_pairs({0: [1, 0], 1: [1, .1], 9: [1, .1], 10: [-1, 0]}, [0, 1, 9, 10], k=2)
    assert nearest_neighbours(rows.where("vec_id = 2"), F.lit(True)).collect() == []
    assert nearest_neighbours(rows.where("vec_id = 1"), F.lit(True)).collect() == []
