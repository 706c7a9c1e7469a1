"""Merkle manifest of a dataset: one root that stands for every record, and a proof for each.

A record's digest is a leaf.  The leaves of a source stand in order; every 16 neighbours are
hashed into a parent until one node, the source's subroot, remains.  The subroots make the
dataset's root in the same way.  A record's proof lists its siblings on the way up, so the root
can be computed again from the record and its proof alone.

All digests are hexadecimal text of fixed width, and a level of a tree is one string of them.  An
aligned block of 4096 nodes keeps its levels as such strings: a parent is the hash of a
substring, and the siblings of a node are what flanks it there.  The tops of the blocks are the
leaves of the next, much smaller table of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import stored

DIGITS = 64
FAN = 16
LEVELS = 3
BLOCK = FAN ** LEVELS


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(*columns: str) -> Column:
    """Hash of a record: each value as its length in bytes, a colon and its text; NULL as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the row's position from 0 in its group, and ``total``, the group's rows.

    All rows are sorted over all tasks, so a group of any size is spread out; only the number of
    rows that each task holds of each group is added up."""
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_place", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    along = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_of", "_first", F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(Window.partitionBy("_group")).alias("total"))
    return placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))).select(
        *rows.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias("at"), "total")


def _with_parents(levels: Column, total: Column) -> Column:
    """Add levels on top of the first until the tree ends or the block's height is reached."""
    width = FAN * DIGITS

    def parents(level: Column) -> Column:
        last = F.floor((F.length(level) - 1) / width).cast("int")
        return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: digest(
            F.substring(level, i * width + 1, F.lit(width)))), "")
    return F.aggregate(
        F.array(*[F.lit(FAN ** k).cast("long") for k in range(LEVELS)]), levels,
        lambda made, nodes: F.when(total > nodes, F.concat(made, F.array(parents(F.element_at(made, -1))))
                                   ).otherwise(made))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from the leaves up to the one where every group is a single block.
    ``nodes`` has ``group``, ``at``, ``total``, ``node`` and ``row``."""
    tables = []
    while True:
        blocks = nodes.groupBy("group", "total", F.floor(F.col("at") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("_nodes"))
        blocks = blocks.select("group", "total", "block", F.col("_nodes.row").alias("rows"), _with_parents(
            F.array(F.array_join("_nodes.node", "")), F.col("total")).alias("levels"))
        tables.append(stored(blocks, "blocks"))
        if tables[-1].where(F.col("total") > BLOCK).isEmpty():
            return tables
        nodes = tables[-1].select(
            "group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.element_at("levels", -1).alias("node"), F.lit(None).cast("int").alias("row"))


def _run(number: Column) -> Column:
    """The leaves of a block's run of siblings, and the runs above it on each level."""
    above = [F.substring(F.get("levels", F.lit(k)), F.floor(number / FAN ** k).cast("int") * FAN * DIGITS + 1,
                         F.lit(FAN * DIGITS)) for k in range(LEVELS)]
    return F.struct(number.alias("_run"), F.slice("rows", number * FAN + 1, FAN).alias("_rows"),
                    F.array(*above).alias("_levels"))


def _descend(tables: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Every leaf's ``group``, ``row``, ``node`` and ``proof``.  ``ends`` has ``group``, ``top``, a value
    handed down to all leaves of the group, and ``proof``, the steps above its top."""
    above = ends.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(tables):
        above = above.select(F.col("group").alias("_group"), F.col("at").alias("_at"), "top", "proof")
        joined = blocks.join(above, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_at")))
        # Cut the block into runs of siblings first, so that no leaf's row carries whole levels.
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("rows") - 1) / FAN).cast("int")), _run)
        runs = joined.select("group", "block", "top", "proof", F.size("levels").alias("_height"), F.inline(runs))
        runs = runs.select("group", "block", "top", "proof", "_height", "_run", "_levels",
                           F.posexplode("_rows").alias("_in", "row"))
        place = F.col("_run") * FAN + F.col("_in")

        def step(k: int) -> Column:
            before = F.pmod(F.floor(place / FAN ** k), F.lit(FAN)).cast("int") * DIGITS
            text = F.get("_levels", F.lit(k))
            return F.struct(F.substring(text, F.lit(1), before).alias("left"),
                            F.substring(text, before + DIGITS + 1, F.lit(FAN * DIGITS)).alias("right"))
        steps = F.slice(F.array(*[step(k) for k in range(LEVELS)]), F.lit(1), F.col("_height") - 1)
        above = runs.select(
            "group", (F.col("block") * BLOCK + place).alias("at"), "row", "top",
            F.substring(F.get("_levels", F.lit(0)), F.col("_in") * DIGITS + 1, F.lit(DIGITS)).alias("node"),
            F.concat(steps, "proof").alias("proof"))
    return above


def merkle_manifest(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Manifest of ``records``, which have ``source``, ``doc_id`` and ``leaf``, their digest.

    Returns one row per record: ``doc_id``, ``source``, the columns named by ``keep``, ``leaf``,
    ``subroot`` (of its source), ``root``, and ``proof``: for each level from the leaf to the root,
    the digests of the siblings to the ``left`` and to the ``right``.  Leaves ascend by ``doc_id``,
    NULL first, and equal ids by leaf; sources ascend by their bytes, NULL first.  An empty table
    gives no rows."""
    leaves = stored(records.select("source", "doc_id", "leaf", F.struct("doc_id", *keep).alias("row")), "leaves")
    placed = numbered(leaves, "source", ["doc_id", "leaf"])
    trees = _climb(placed.select(F.col("source").alias("group"), "at", "total", F.col("leaf").alias("node"), "row"))
    subroots = trees[-1].select(F.lit(0).alias("group"), F.col("group").alias("source"),
                                F.element_at("levels", -1).alias("subroot"))
    placed = numbered(subroots, "group", ["source"])
    crown = _climb(placed.select("group", "at", "total", F.col("subroot").alias("node"),
                                 F.struct("source", "subroot").alias("row")))
    root = crown[-1].select("group", F.element_at("levels", -1).alias("top"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("proof"))
    sources = stored(_descend(crown, root), "subroots").select(
        F.col("row.source").alias("group"), F.struct(F.col("row.subroot"), F.col("top").alias("root")).alias("top"),
        "proof")
    return _descend(trees, sources).select(
        "row.doc_id", F.col("group").alias("source"), *[F.col("row")[c].alias(c) for c in keep],
        F.col("node").alias("leaf"), "top.subroot", "top.root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: that of the manifest if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One hash over all digests of a proof, level by level, from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))
