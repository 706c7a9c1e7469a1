"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def about(rows: DataFrame, most: int, by: str | None = None) -> Column:
    """A condition on ``doc_id`` that about ``most`` rows of ``rows`` meet; with ``by``, it also
    looks at that column, and each of its values gets about the same number of rows.  The same
    rows give the same sample."""
    groups = rows.groupBy(by).count().collect() if by else [(None, max(1, rows.count()))]
    share = F.lit(0.0)
    for value, count in groups:
        here = F.col(by).eqNullSafe(F.lit(value)) if by else F.lit(True)
        share = F.when(here, F.lit(most / len(groups) / count)).otherwise(share)
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(STEPS)) < share * STEPS
