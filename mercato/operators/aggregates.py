"""Grouped aggregations shared by the marts and reports.

All are ordinary two-phase aggregates: partial results are formed before the shuffle,
and distinct counts shuffle on (group, order) pairs, so a group holding a large share
of the rows is reduced inside each task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import exact_sum


def order_grain(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Collapse item rows so order-level values count once: distinct ``(order_id, *cols)``."""
    return df.select("order_id", *cols).distinct()


def grouped_sum_count(df: DataFrame, keys: Sequence[Column | str], value: Column,
                      sum_name: str, count_name: str) -> DataFrame:
    """Order-independent sum of ``value`` and row count per group; NULL keys group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 exact_sum(value).alias(sum_name))


def distinct_order_count(name: str = "orders", order_col: str = "order_id") -> Column:
    """Exact number of distinct orders in a group (an aggregate expression)."""
    return F.count_distinct(order_col).alias(name)


def grouped_avg(value: Column | str, name: str) -> Column:
    """Mean that skips NULLs; NULL when every value is NULL."""
    return F.avg(value).alias(name)


def first_last(ts: Column | str, first_name: str, last_name: str) -> list[Column]:
    """Earliest and latest value of a timestamp in a group."""
    return [F.min(ts).alias(first_name), F.max(ts).alias(last_name)]


def flag_rate(flag: Column | str, denominator: Column | str, count_name: str,
              rate_name: str) -> tuple[Column, Column]:
    """(sum of a 0/1 flag with NULL as 0, expression for its share of ``denominator``);
    the share is computed after aggregation from the two named columns."""
    total = F.sum(F.coalesce(F.col(flag) if isinstance(flag, str) else flag, F.lit(0))) \
        .cast("long").alias(count_name)
    rate = F.try_divide(F.col(count_name).cast("double"),
                        F.col(denominator) if isinstance(denominator, str) else denominator) \
        .alias(rate_name)
    return total, rate


def mart_sort(df: DataFrame, key: str, descending: bool, tie_keys: Sequence[str] = (),
              ordered: bool = True) -> DataFrame:
    """Full sort on one column (NULLs last), ties broken on the group keys; none unless ``ordered``."""
    if not ordered:
        return df
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    return df.orderBy(order, *tie_keys)
