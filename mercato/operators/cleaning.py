"""Typed projection, NULL-key filters and row de-duplication for silver inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Fail with a clear message when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks column(s) {', '.join(missing)}")


def strict_int(c: Column | str, what: str) -> Column:
    """Cast to int, failing the job on a non-NULL value that is not an integer.

    The check does not depend on the session's ANSI setting."""
    c = F.col(c) if isinstance(c, str) else c
    as_int = c.try_cast("int")
    return F.when(c.isNotNull() & as_int.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not an integer: "),
                                         c.cast("string")))).otherwise(as_int)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep rows where every key is non-NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def typed_projection(df: DataFrame, spec: dict[str, Column]) -> DataFrame:
    """Select, rename and type columns: ``spec`` maps output name to expression."""
    return df.select(*[expr.alias(name) for name, expr in spec.items()])


def dedup_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove whole-row duplicates (after projection, so the column list matters).  With ``key``, rows
    are dealt by that column alone, so that a join on it needn't move them again; no value of it
    should hold a large share of the rows."""
    return (df.repartition(key) if key else df).distinct()
