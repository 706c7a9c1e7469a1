"""A quality classifier made of readable rules.

Statistics of the whole text feed a random forest of shallow trees.  Each path in a tree is a
rule, such as "few symbols and many different words".  A logistic regression with an L1
penalty gives most rules the weight 0; the rest become one Spark expression over the
statistics.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.sampling import about, held_out
from mercato.llm.textbytes import IS_WORD, mixed, sliced, words_of
from mercato.llm.trees import read_trees
from mercato.session import shared_dir

SAMPLE_ROWS = 12_000
GOOD = 0.7
STATISTICS = (
    "log_bytes", "words", "word_bytes", "digits", "capitals", "symbols", "spaces", "same_symbols",
    "bars", "different_words", "repeated_next", "different_pairs", "lines", "different_lines")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The statistics named in ``STATISTICS``, one row per text; all finite, also for empty
    texts.  Shares of bytes, of words or of lines lie between 0 and 1."""
    size = np.diff(offsets)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)

    words, lines = words_of(data, offsets), words_of(data, offsets, _IN_LINE)
    count, n_lines = np.diff(words.first), np.diff(lines.first)
    text = np.repeat(np.arange(len(size)), count)

    def different(code: np.ndarray, of: np.ndarray, total: np.ndarray) -> np.ndarray:
        key = np.unique(mixed(code + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                        return_index=True)[1]
        return np.bincount(of[key], minlength=len(size)) / np.maximum(total, 1)

    same_text = text[1:] == text[:-1]
    pairs = mixed(words.hash[:-1] * np.uint64(3) + words.hash[1:])[same_text]
    again = np.bincount(text[1:][same_text & (words.hash[1:] == words.hash[:-1])],
                        minlength=len(size))
    symbol = ~IS_WORD[data] & (data > 32)
    same = np.zeros(len(data), bool)
    same[1:] = symbol[1:] & (data[1:] == data[:-1])
    letters = np.bincount(text, weights=words.end - words.start, minlength=len(size))
    return np.column_stack([
        np.log1p(size), np.log1p(count), letters / np.maximum(count, 1),
        share((data >= 48) & (data < 58)), share((data >= 65) & (data < 91)), share(symbol),
        share(data <= 32), share(same), share(data == ord("|")),
        different(words.hash, text, count), again / np.maximum(count, 1),
        different(pairs, text[1:][same_text], count), np.log1p(n_lines),
        different(lines.hash, np.repeat(np.arange(len(size)), n_lines), n_lines)])


_IN_LINE = np.ones(256, bool)
_IN_LINE[10] = False


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in sliced(batch, "text"):
            values = text_statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *[pa.array(values[:, k]) for k in range(values.shape[1])]],
                [rows.schema.names[0], *STATISTICS])


def measured(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The column ``keep`` and the statistics of the whole ``text``; NULL counts as empty."""
    schema = docs.select(keep).schema
    for name in STATISTICS:
        schema = schema.add(name, "double")
    return docs.select(keep, "text").mapInArrow(_measured, schema)


@dataclass
class RuleModel:
    """Conditions ``(statistic, is_above, threshold)`` that hold together, with weights."""

    rules: list[tuple[tuple[tuple[int, bool, float], ...], float]]
    base: float

    def score(self) -> Column:
        """Probability that the label is 1, over the statistics."""
        total = reduce(lambda a, b: a + b, [
            F.when(holds(rule), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules],
            F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[int, bool, float], ...]) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(STATISTICS[k]) > t if above else F.col(STATISTICS[k]) <= t for k, above, t in rule])


def learn_rules(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> RuleModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 0 or 1;
    others are ignored), using about ``most`` labelled rows.  With one label only, every text
    gets nearly that label as its score; with none, 0.5."""
    shared_dir(docs.sparkSession)
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double"))
    chosen = about(known, most)
    rows = docs.select("doc_id", "text").where(chosen).join(known.where(chosen), "doc_id")
    rows = measured(rows, "label").repartition(4).checkpoint()
    good, count = rows.agg(F.sum("label"), F.count("*")).first()
    if not count or good in (0, count):
        return RuleModel([], 0.0 if not count else 10.0 if good else -10.0)
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, seed=5, subsamplingRate=0.7,
                                    featureSubsetStrategy="0.5").fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted({path for tree in read_trees(forest) for path in tree.paths()})
    held = rows.select("label", array_to_vector(F.array(*[
        holds(rule).cast("double") for rule in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=0.001, maxIter=60,
                                standardization=False).fit(held)
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel([(r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6], fitted.intercept)


def scored(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    return measured(docs).select("doc_id", model.score().alias("score"))


def learned_from(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn ``labels.quality`` from the documents that aren't held out."""
    return learn_rules(docs, labels.where(~held_out(F.col("doc_id")))
                       .select("doc_id", F.col("quality").alias("label")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """``docs`` without those that score below ``least``.  Each row is judged by its text alone,
    so ids may be NULL or repeated."""
    rows = measured(docs.select(F.struct("*").alias("row"), "text"), "row")
    return rows.where(learned_from(docs, labels).score() >= least).select("row.*")


def document_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
                    for t in ("documents", "labels"))
    return scored(docs, learned_from(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
