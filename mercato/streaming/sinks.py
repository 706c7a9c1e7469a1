"""Keyed upsert into a stored table, for use inside ``foreachBatch``.

A micro-batch is stored as changes beside the older rows, and on reading the newest row of a key
counts.  Changes are merged by size: a batch takes in the stored parts that are no larger than
itself and what it has taken in so far.  So each part is smaller than all older ones, their number
grows with the logarithm of the table, and a small batch leaves the files of a large table alone.

All of a micro-batch counts at once, when the table's snapshot is swapped: a stop at any moment
loses no key.  Structured Streaming replays a micro-batch after a failure; applying it again gives
the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import shared_dir
from mercato.sources.snapshots import read_snapshot, snapshot_scan, write_parts

KEY = "key"


def _newest(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The newest row of each key.  Parts are named by the binary digits of their row count, and newer ones
    are smaller."""
    digits = F.regexp_extract(F.col("_metadata.file_path"), r".*/_part=([0-9]+)/", 1).cast("int")
    return (rows.select(F.struct(*rows.columns).alias("_row"), digits.alias("_digits"))
            .groupBy(*[F.col("_row")[k].alias(f"_key_{i}") for i, k in enumerate(keys)])
            .agg(F.min_by("_row", "_digits").alias("_row")).select("_row.*"))


def _matching(rows: DataFrame, batch: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows whose keys are (``left_semi``) or aren't (``left_anti``) in ``batch``; NULL matches NULL."""
    wanted = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    return rows.join(wanted, [rows[k].eqNullSafe(wanted[f"_new_{k}"]) for k in keys], how)


def upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
           combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Replace the rows of ``batch``'s keys in the table at ``path`` (NULL keys match NULL).
    ``batch`` holds each key once.  With ``combine(old_rows, batch)``, the stored rows of those
    keys are merged with the batch instead of replaced."""
    shared_dir(spark)
    snapshot = read_snapshot(spark, path)
    if combine is not None:
        old = batch.limit(0) if snapshot is None else _matching(read_keyed(spark, path), batch, keys, "left_semi")
        batch = combine(old, batch)
    changed = batch.checkpoint()
    rows, merged = changed.count(), []
    for digits in sorted(int(part) for part in (snapshot or {"parts": {}})["parts"]):
        if digits > rows.bit_length():
            break
        merged.append(str(digits))
        rows += 2 ** digits
    if merged:
        older = _newest(snapshot_scan(spark, path, merged), keys)
        changed = _matching(older, changed, keys, "left_anti").unionByName(changed).checkpoint()
    part = F.lit(str(changed.count().bit_length()))
    for key in keys:
        changed = changed.withMetadata(key, {KEY: True})
    write_parts(changed, path, part, merged)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`upsert`: one row per key."""
    filled = (read_snapshot(spark, path) or {}).get("parts")
    rows = snapshot_scan(spark, path)
    return _newest(rows, [field.name for field in rows.schema if field.metadata.get(KEY)]) if filled else rows
