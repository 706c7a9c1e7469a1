"""Mixing document sources to target weights by weighted fair queueing.

Each source has a target, its share of the budget.  Its documents queue in shuffled order; the
source's running token count divided by its target is virtual time.  All copies of all sources
are sorted by virtual time, which interleaves the sources in proportion, and the mix ends where the
running total over that order reaches the budget.  A source may be read more than once, up to
``repeats`` times.

A document counts as served at its middle, so that sources end half a document off their targets
at most, not a whole one too low.

Running counts never gather a source in one task: every source is cut into ranges of the
shuffle order, counts run inside a range, and range totals are added up in a small table.  The total
over all sources adds up the tasks of a range sort in the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir, stored

WEIGHTS = (5.0, 2.0, 1.0)
RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """From ``(source, source_size)``, one row per source, derive ``target``.

    Sources in code point order, NULL last, take the weights in turn and split ``share``
    times all tokens.  No target exceeds ``repeats`` times its source: what is above is
    split among the rest by weight.  That is the level at which ``min(cap, level * weight)``
    adds up to the budget, found by running sums over sources ordered by cap per weight."""
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    rows = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     (turn + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("_fill", F.col("_cap") / F.col("_weight")))
    full = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("_cap").over(full.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("_weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = rows.withColumn("_level", (budget - capped) / open_weight)
    # The level is set by the first source that stays below its cap.
    level = F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "_level"))
                  ).over(everything)["_level"]
    return levels.select("source", "source_size", F.least(
        "_cap", F.coalesce(level * F.col("_weight"), F.col("_cap"))).alias("target"))


def fair_schedule(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                  repeats: int = 2, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document, and when.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of its
    source, and ``finish``, the virtual finish times of the copies taken, none or up to
    ``repeats``.  The last document is taken if most of it fits; sources miss their targets by about half
    a document at most.  Texts that are NULL or blank have size 0
    and are taken only where their place in the queue comes before the end.  An empty table
    gives no rows.  The same rows give the same mix."""
    shared_dir(docs.sparkSession)
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    queue = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        order.alias("_order")).checkpoint()
    bits = max(0, (queue.count() // RANGE_ROWS).bit_length())
    cut = F.shiftright(F.shiftright("_order", 1), 63 - bits) if bits else F.lit(0).cast("long")
    queue = queue.withColumn("_range", cut)
    ranges = queue.groupBy("source", "_range").agg(F.sum("size").alias("_tokens"))
    targets = source_targets(ranges.groupBy("source")
                             .agg(F.sum("_tokens").alias("source_size")), weights, share, repeats)
    earlier = (Window.partitionBy("source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (ranges.withColumn("_before", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
              .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select("r.source", "_range", "_before", "source_size", "target"))
    inside = (Window.partitionBy("source", "_range").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    queue = queue.withColumn("_within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = queue.alias("q").join(ranges.alias("r"), F.expr(
        "q.source <=> r.source AND q._range = r._range"))
    start = F.col("_before") + F.col("_within")
    turn = F.struct("_order", "doc_id")
    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda n: _copy(
        start + n * F.col("source_size"), turn, n))
    placed = stored(placed.select("doc_id", "size", "source_size", "target", copies.alias("_copies")), "queue")
    budget = targets.agg(F.sum("target").alias("_budget"))
    end = first_beyond(placed.select("size", F.explode("_copies.place").alias("place")), budget)
    taken = F.filter("_copies", lambda c: F.coalesce(c["place"] < F.col("_end"), F.lit(True)))
    return placed.crossJoin(F.broadcast(end)).select(
        "doc_id", "size", "source_size", "target", F.transform(taken, lambda c: c["finish"]).alias("finish"))


def _copy(start: Column, turn: Column, n: Column) -> Column:
    """Place of a copy in the order of all sources, and the virtual time at which it ends."""
    time = lambda tokens: F.coalesce(F.try_divide(tokens, F.col("target")), F.lit(0.0))
    return F.struct(F.struct(time(start + F.col("size") / 2).alias("time"), turn.alias("turn"), n.alias("n")).alias("place"),
                    time(start + F.col("size")).alias("finish"))


def first_beyond(copies: DataFrame, budget: DataFrame) -> DataFrame:
    """Sort ``copies`` (``place``, ``size``) by place over all tasks and find the first one, ``_end``, of which
    less than half fits into ``budget`` by the running total of sizes; NULL if all fit.

    Each task's total shows in which task that happens; only its rows are counted one by one."""
    ordered = stored(copies.repartitionByRange("place").withColumn("_part", F.spark_partition_id()), "copies")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("_part").agg(F.sum("size").alias("_size"), F.max_by("size", "place").alias("_last"))
             .withColumn("_earlier", F.coalesce(F.sum("_size").over(before(Window.orderBy("_part"))), F.lit(0)))
             .crossJoin(F.broadcast(budget))
             .where(F.col("_earlier") + F.col("_size") - F.col("_last") / 2 > F.col("_budget"))
             .orderBy("_part").limit(1))
    rows = ordered.join(F.broadcast(parts.select("_part", "_earlier", "_budget")), "_part")
    inside = F.sum("size").over(before(Window.partitionBy("_part").orderBy("place")))
    served = F.col("_earlier") + F.coalesce(inside, F.lit(0)) + F.col("size") / 2
    return rows.select("place", (served > F.col("_budget")).alias("_late")).where("_late").agg(F.min("place").alias("_end"))


def mixed_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The mix itself: every copy taken, as a row of ``docs``, sorted by finish time across
    the cluster.  Rows with the same ``doc_id``, or with none, are taken together, at the times
    of that one among them which is taken most and last."""
    turns = (schedule.groupBy("doc_id").agg(F.max(F.struct(F.size("finish"), "finish")).alias("last"))
             .select(F.col("doc_id").alias("taken_id"), F.explode("last.finish").alias("finish")))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (rows.join(turns, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .sort("finish", "doc_id").select("row.*"))


def mixed_source_words_at(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return fair_schedule(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("finish")).alias("taken"), "finish")
