"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: k-means splits it into branches, each branch into its own,
down to leaves of a few sampled vectors.  Every vector of the table then goes down to a leaf.  A
query visits leaves best bin first: a priority queue holds the branches not yet taken, and the
one whose centre is nearest comes next.  How many leaves a query must visit is measured: for some
sampled queries the true neighbours are looked up in the whole table, and visits are widened
until they reach the share of them that ``recall`` asks for.

Leaves are packed into shards of bounded size, and large leaves are cut into several.  A shard's
vectors are held by one task, past which its queries stream.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.sampling import STEPS
from mercato.session import stored

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 400
FAN, LEAF_VECTORS, ROUNDS = 16, 16, 10
RECALL = 0.95
SHARD_ROWS, LEAST_SHARDS = 65_536, 32
CELLS = 1 << 22


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and of ``b``, up to rounding."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def k_means(points: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Centres of at most ``k`` clusters, none of them empty."""
    centres = np.unique(points[draw.permutation(len(points))[:k]], axis=0)
    for _ in range(ROUNDS):
        nearest = squared_distances(points, centres).argmin(1)
        centres = np.stack([points[nearest == c].mean(0) for c in np.unique(nearest)])
    return centres


class Tree:
    """``centres[n]`` is the centre of node ``n``; node 0 is the root.  ``children[n]`` lists the nodes
    below it, none for a leaf; ``leaf[n]`` numbers the leaves from left to right."""

    def __init__(self, sample: np.ndarray):
        self.centres, self.children, self.leaf, self.leaves = [sample.mean(0)], [[]], [-1], 0
        self._grow(0, sample, np.random.default_rng(7))
        self.centres = np.stack(self.centres)

    def _grow(self, node: int, points: np.ndarray, draw: np.random.Generator) -> None:
        centres = k_means(points, FAN, draw) if len(points) > LEAF_VECTORS else points[:1]
        if len(centres) == 1:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        nearest = squared_distances(points, centres).argmin(1)
        for c in np.unique(nearest):
            self.children[node].append(len(self.centres))
            self.centres.append(centres[c])
            self.children.append([])
            self.leaf.append(-1)
        for c, child in zip(np.unique(nearest), list(self.children[node])):
            self._grow(child, points[nearest == c], draw)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: down the nearest branch at every node."""
        out, open_ = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            below = self.children[node]
            if not below:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = squared_distances(vectors[rows], self.centres[below]).argmin(1)
                open_ += [(child, rows[nearest == c]) for c, child in enumerate(below)]
        return out

    def visits(self, vectors: np.ndarray) -> Iterator[Iterator[int]]:
        """For each vector, all leaves, best bin first."""
        for distance in squared_distances(vectors, self.centres):
            yield self._visit(distance.tolist())

    def _visit(self, distance: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (distance[child], child))
            else:
                yield self.leaf[node]


def vectors_of(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no NULL, NaN or infinite component, and not all 0."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def smallest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest of ``scores`` and of all that equal the last of them, but for rounding."""
    if len(scores) <= k:
        return np.flatnonzero(np.isfinite(scores))
    last = np.partition(scores, k - 1)[k - 1]
    return np.flatnonzero((scores <= last + 1e-9 * (1 + abs(last))) & np.isfinite(scores))


def _survey(rows: DataFrame, tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """One pass over all vectors: how many each leaf has (``query`` -1), and of each task's vectors
    the ``k`` nearest to every query, with their leaves."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree.leaves, np.int64)
        best, where = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), np.int64)
        for batch in batches:
            vectors = vectors_of(batch.column("vector"))
            for at in range(0, len(vectors), 4096):
                part, own = vectors[at:at + 4096], batch.column("id").to_numpy()[at:at + 4096]
                leaf = tree.leaf_of(part)
                counts += np.bincount(leaf, minlength=tree.leaves)
                near = squared_distances(queries, part)
                near[ids[:, None] == own] = np.inf
                near = np.concatenate([best, near], axis=1)
                leaf = np.concatenate([where, np.broadcast_to(leaf, (len(ids), len(leaf)))], axis=1)
                first = np.argpartition(near, k - 1, axis=1)[:, :k]
                best, where = np.take_along_axis(near, first, 1), np.take_along_axis(leaf, first, 1)
        used, found = np.flatnonzero(counts), np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.full(len(used), -1), found[0]])),
            pa.array(np.concatenate([used, where[found]])),
            pa.array(np.concatenate([counts[used].astype(float), best[found]]))], ["query", "leaf", "value"])
    return stored(rows.mapInArrow(scan, "query long, leaf long, value double"), "survey")


def _enough_visits(tree: Tree, queries: np.ndarray, found: list, recall: float) -> int:
    """The fewest leaves to visit for ``recall`` of the true neighbours, given as (query, leaf)."""
    turn = [{leaf: n for n, leaf in enumerate(order, 1)} for order in tree.visits(queries)]
    needed = sorted(turn[query][leaf] for query, leaf in found)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else tree.leaves


def _shards(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shard and number of shards of each leaf.  Small neighbouring leaves share one."""
    limit = min(SHARD_ROWS, max(1, int(counts.sum()) // LEAST_SHARDS))
    first, pieces = np.zeros(len(counts), np.int64), np.maximum(1, -(-counts // limit))
    shard, filled = 0, 0
    for leaf, count in enumerate(counts):
        if filled and filled + count > limit:
            shard, filled = shard + 1, 0
        first[leaf], filled = shard, filled + count
        if pieces[leaf] > 1:
            shard, filled = shard + int(pieces[leaf]), 0
    return first, pieces


ENTRY = "shard long, asks boolean, id long, leaves array<long>, vector array<{}>"


def _entries(shard, asks: bool, ids: pa.Array, leaves: pa.Array, vectors: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array([asks] * len(ids)), ids, leaves, vectors],
                                      ["shard", "asks", "id", "leaves", "vector"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each shard from its vectors, which come before them."""
    shard, parts, held = None, [], None
    for batch in batches:
        kind = np.stack([batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)], 1)
        cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(1)) + 1), len(kind)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if kind[start, 0] != shard:
                shard, parts, held = kind[start, 0], [], None
            ids, vectors = part.column("id").to_numpy(), vectors_of(part.column("vector"))
            if not kind[start, 1]:
                parts.append((ids, part.column("leaves").flatten().to_numpy(), vectors))
                continue
            if held is None and parts:
                held, parts = [np.concatenate(x) for x in zip(*parts)], []
                order = np.argsort(held[1], kind="stable")
                held = [x[order] for x in held]
            if held is not None:
                step = max(1, CELLS // len(held[0]))
                for at in range(0, len(ids), step):
                    yield _nearest(held, ids[at:at + step], part.column("leaves").slice(at, step),
                                   vectors[at:at + step], k)


def _nearest(held: list[np.ndarray], asked: np.ndarray, leaves: pa.ListArray, queries: np.ndarray,
             k: int) -> pa.RecordBatch:
    ids, leaf, vectors = held
    distance = np.full((len(asked), len(ids)), np.inf)
    who = np.repeat(np.arange(len(asked)), leaves.value_lengths().to_numpy())
    visited = leaves.flatten().to_numpy()
    order = np.argsort(visited, kind="stable")
    different, starts = np.unique(visited[order], return_index=True)
    for number, rows in zip(different, np.split(who[order], starts[1:])):
        a, b = np.searchsorted(leaf, [number, number + 1])
        if a < b:
            distance[rows, a:b] = squared_distances(queries[rows], vectors[a:b])
    distance[asked[:, None] == ids] = np.inf
    found = [smallest(row, k) for row in distance]
    query, near = np.repeat(np.arange(len(asked)), [len(f) for f in found]), np.concatenate(found)
    score = np.sqrt(((queries[query] - vectors[near]) ** 2).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ids[near]), pa.array(score)],
                                      ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows to every row of ``vectors`` that meets the condition ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance; ties go to the smaller id.  A query isn't its own neighbour.
    About ``recall`` of the true neighbours are found; every query gets ``k`` rows if there are as many
    others.  Vectors that are NULL, zero, or hold a NULL or non-finite component take no part,
    nor do those without an id or of another length than most.  Ids should be unique: repeated ones are
    taken for one row with several vectors, each of which can be found.

    The tree learns from about 20,000 vectors, and visits are measured with 400 of them against all rows."""
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    picked = F.pmod(F.xxhash64("id", F.lit("tree")), F.lit(STEPS)) < F.lit(SAMPLE_VECTORS / lengths["count"] * STEPS)
    sample = rows.where(picked).select("id", "vector").toArrow().combine_chunks().sort_by("id")
    if not len(sample):  # few rows can all miss a sample
        sample = rows.select("id", "vector").limit(SAMPLE_VECTORS).toArrow()
    points = vectors_of(sample.column("vector").combine_chunks())
    tree = Tree(points)
    some = np.random.default_rng(11).permutation(len(points))[:CALIBRATION_QUERIES]
    survey = _survey(rows.select("id", "vector"), tree, sample.column("id").to_numpy()[some], points[some], k)
    counts = np.zeros(tree.leaves, np.int64)
    for r in survey.where("query = -1").groupBy("leaf").agg(F.sum("value").alias("n")).collect():
        counts[r.leaf] = r.n
    nearest = Window.partitionBy("query").orderBy("value", "leaf")
    true = (survey.where("query >= 0").withColumn("_rank", F.row_number().over(nearest))
            .where(F.col("_rank") <= k).select("query", "leaf").collect())
    visits = _enough_visits(tree, points[some], true, recall)
    first, pieces = _shards(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf = batch.column("id"), tree.leaf_of(vectors_of(batch.column("vector")))
            yield _entries(first[leaf] + ids.to_numpy() % pieces[leaf], False, ids, pa.ListArray.from_arrays(
                np.arange(len(leaf) + 1, dtype=np.int32), pa.array(leaf)), batch.column("vector"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                row, shards, leaves = [], [], []
                for n, order in enumerate(tree.visits(vectors_of(part.column("vector")))):
                    seen, by_shard = 0, {}
                    for turn, leaf in enumerate(order):
                        if turn >= visits and seen > k:
                            break
                        seen += counts[leaf]
                        for shard in range(first[leaf], first[leaf] + pieces[leaf]):
                            by_shard.setdefault(shard, []).append(leaf)
                    row += [n] * len(by_shard)
                    shards += by_shard
                    leaves += by_shard.values()
                yield _entries(shards, True, part.column("id").take(pa.array(row)),
                               pa.array(leaves, pa.list_(pa.int64())), part.column("vector").take(pa.array(row)))

    entry = ENTRY.format(rows.schema["vector"].dataType.elementType.simpleString())
    # Of equal vectors, only the first k + 1 ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    held = rows.select("id", "vector", F.row_number().over(copies).alias("_copy")).where(F.col("_copy") <= k + 1)
    entries = (held.select("id", "vector").mapInArrow(place, entry)
               .unionByName(rows.where("asks").select("id", "vector").mapInArrow(ask, entry)))
    found = entries.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(
        lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each hundredth one, among all embeddings."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
