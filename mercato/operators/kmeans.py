"""Lloyd's k-means over a DataFrame of 2-D points.

The ``k`` centres (a list bounded by ``k``) live on the driver between rounds.  Each
round assigns every point to its nearest centre with one column expression (no join
with the centres), then recomputes centres with a partially-aggregated ``groupBy``.
The loop ends at a fixed point: the recomputed centres equal the ones used for the
assignment (to ``tol``), so every centre is the mean of its members and every point
sits with a nearest centre.  A centre left without members is moved onto the point
farthest from its own centre, so all ``k`` clusters stay in use.  Starting centres come
from MLlib's k-means, which leaves few rounds for the exact loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import shared_dir


def _assign(points: DataFrame, centres: list[tuple[float, float]], x: str, y: str):
    dists = [F.struct(((F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2).alias("d"),
                      F.lit(i).alias("c"))
             for i, (cx, cy) in enumerate(centres)]
    best = F.array_min(F.array(*dists))
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.c").alias("cluster_id"), F.col("_best.d").alias("_dist"))


def _initial_centres(pts: DataFrame, k: int, x: str, y: str) -> list[tuple[float, float]]:
    """Starting centres from MLlib's k-means (k-means|| seeding, a bounded number of
    rounds); the exact fixed point is then reached by the loop below."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=[x, y], outputCol="_v").transform(pts)
    model = KMeans(k=k, featuresCol="_v", seed=7, maxIter=100, tol=0.0).fit(vectors)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    if len(set(centres)) < k:
        seeds = pts.select(x, y).distinct().orderBy(F.xxhash64(x, y), x, y).limit(k).collect()
        centres = [(float(r[x]), float(r[y])) for r in seeds]
    return centres


def kmeans(points: DataFrame, k: int, x: str, y: str, key: str,
           tol: float = 1e-9) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Cluster ``points`` (columns ``key``, ``x``, ``y``).  Returns the points with
    ``cluster_id`` and the final centres (index = cluster id)."""
    shared_dir(points.sparkSession)
    pts = points.select(key, x, y).checkpoint()
    distinct_xy = pts.select(x, y).distinct()
    k = min(k, distinct_xy.count())
    if k == 0:
        return pts.withColumn("cluster_id", F.lit(None).cast("int")), []
    centres = _initial_centres(pts, k, x, y)
    seen = set()
    while True:
        # Centres are literals in the plan, so each round's lineage is the checkpointed
        # points plus one projection; one aggregation job per round.
        assigned = _assign(pts, centres, x, y)
        stats = {r["cluster_id"]: (r["mx"], r["my"]) for r in
                 assigned.groupBy("cluster_id").agg(F.avg(x).alias("mx"), F.avg(y).alias("my"))
                 .collect()}
        empty = [i for i in range(k) if i not in stats]
        if empty:
            far = (assigned.orderBy(F.col("_dist").desc(), key).limit(len(empty))
                   .select(x, y).collect())
            for i, r in zip(empty, far):
                stats[i] = (float(r[x]), float(r[y]))
        new_centres = [stats[i] for i in range(k)]
        # Unchanged centres give unchanged assignments: a fixed point.  Centres that come back
        # after some rounds (points at equal distances) would come back for ever.
        settled = not empty and all(abs(a - c) <= tol and abs(b - d) <= tol
                                    for (a, b), (c, d) in zip(centres, new_centres))
        centres = new_centres
        if settled or tuple(centres) in seen:
            return assigned.drop("_dist"), centres
        seen.add(tuple(centres))
