"""Token counts of a corpus for every context limit, from one exact histogram of lengths.

Each text is encoded once.  The number of documents by length is all that is kept; sums from
the longest length down then give, for any limit, how many documents exceed it, how many
tokens remain after truncation, and which quantile it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.textbytes import sliced

VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer white space than the tokenizer's pattern can take at once.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks are in the file at ``path``."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_count(encoder: tiktoken.Encoding, text: str) -> int:
    """Tokens of a whole text.  Very long white space is a piece of its own, but for its last
    character, which goes with the word that follows."""
    count = at = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(encoder.encode_ordinary(text[at:space.start()]))
        count += len(encoder._encode_single_piece(text[space.start():end]))
        at = end
    return count + len(encoder.encode_ordinary(text[at:]))


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document; NULL has 0.  ``vocabulary`` is a file of
    ranks that every executor can read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        for batch in batches:
            for rows, _, _ in sliced(batch, "text"):
                counts = [token_count(encoder, t or "") for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(counts, pa.int64())],
                                                 ["doc_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs in ``tokens``, taken as a context limit.

    ``n_docs`` have that length; ``n_longer`` exceed it; ``kept_tokens`` remain of
    ``all_tokens`` if every document is cut at the limit; ``quantile`` is the share of documents
    that fit.  NULL lengths are ignored; no rows give no rows."""
    histogram = (lengths.where(F.col("tokens").isNotNull()).groupBy("tokens")
                 .agg(F.count("*").alias("n_docs")))
    above = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    tokens = F.col("tokens") * F.col("n_docs")
    rows = histogram.select(
        F.col("tokens").alias("limit"), "n_docs",
        F.coalesce(F.sum("n_docs").over(above), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(tokens).over(above), F.lit(0)).alias("_longer_tokens"),
        F.sum("n_docs").over(whole).alias("_docs"), F.sum(tokens).over(whole).alias("all_tokens"))
    return rows.select(
        "limit", "n_docs", "n_longer",
        (F.col("all_tokens") - F.col("_longer_tokens") + F.col("limit") * F.col("n_longer")
         ).alias("kept_tokens"), "all_tokens",
        (1 - F.col("n_longer") / F.col("_docs")).alias("quantile"))


def document_context_limits_at(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every context limit.  The environment variable
    ``TOKENIZER_DIR`` names the folder with the vocabulary."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return context_limits(token_lengths(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
