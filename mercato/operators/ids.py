"""Ids in half the space while rows move between tasks.

Most ids are 32 hexadecimal digits.  Random digits don't compress, so in wide tables they are most of
what a join or a rewrite moves.  As 16 bytes they take half of that.  Any other id keeps its text behind
a fixed prefix, so different ids stay different and each comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_ID = r"\A[0-9a-f]{32}\z"
OTHER = b"\0" * 17  # longer than a packed id


def packed_id(c: Column | str) -> Column:
    """An id as bytes; NULL stays NULL."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.rlike(HEX_ID), F.unhex(text)).otherwise(
        F.concat(F.lit(OTHER), text.cast("binary")))


def plain_id(c: Column | str) -> Column:
    """The text that :func:`packed_id` was given."""
    data = F.col(c) if isinstance(c, str) else c
    return F.when(F.octet_length(data) == 16, F.lower(F.hex(data))).otherwise(
        F.substring(data, len(OTHER) + 1, 2**31 - 1).cast("string"))


def _ids(df: DataFrame) -> list[str]:
    return [c for c, kind in df.dtypes if kind == "string" and c.endswith("_id")]


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its text columns named ``..._id`` packed."""
    return df.withColumns({c: packed_id(c) for c in _ids(df)})


def plain_ids(df: DataFrame, like: DataFrame) -> DataFrame:
    """Undo :func:`pack_ids` for the columns that it packed in ``like``."""
    return df.withColumns({c: plain_id(c) for c in _ids(like) if c in df.columns})


def split_by_orders(rows: DataFrame, orders: DataFrame, inside: bool) -> DataFrame:
    """The ``rows`` whose order is in ``orders`` (distinct ``order_id``), or all others."""
    marks = orders.select(packed_id("order_id").alias("order_id"), F.lit(True).alias("_listed"))
    listed = F.col("_listed").isNotNull()
    joined = pack_ids(rows.withColumn("order_id", F.col("order_id").cast("string"))).join(marks, "order_id", "left")
    return plain_ids(joined.where(listed if inside else ~listed), rows).select(*rows.columns)
