"""From raw documents to a training mix, in five stages.

Each stage works on what the one before kept.  Results are stored between stages, so a lost
executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, mixing, quality, secrets, similarity
from mercato.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(os.path.join(folder, "labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity.one_per_class(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages from texts, and drop documents that consist of them."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return recounted(decontamination.decontaminated(docs, items))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, keys and tokens in texts."""
    return recounted(secrets.without_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources by their weights, repeating small ones at most once."""
    return mixing.mixed_documents(docs, mixing.fair_schedule(docs))


def recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_each),
    ("benchmarks", remove_benchmarks),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
