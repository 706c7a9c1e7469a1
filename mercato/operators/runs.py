"""Versions of a value over time: the longest runs of consecutive rows that share it.

Runs are found month by month first, then joined across months.  The second step sees one row
for each run and month only, so a key that holds a large share of all rows never has to be
sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MONTH, RUN = "_month", "_run"


def _starts_run(value: str, window: WindowSpec) -> Column:
    """1 where a non-NULL ``value`` differs from the row before or has none before it, else 0."""
    return (~F.col(value).eqNullSafe(F.lag(value).over(window))).cast("int")


def monthly_runs(rows: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Add ``_month`` and ``_run``, the number of the row's run within its month.  Rows at the
    same time are taken in ascending order of ``value``."""
    rows = rows.withColumn(MONTH, F.trunc(F.col(time).cast("date"), "month"))
    window = Window.partitionBy(*keys, MONTH).orderBy(time, value)
    return (rows.withColumn("_change", _starts_run(value, window))
            .withColumn(RUN, F.sum("_change").over(window)).drop("_change"))


def numbered_versions(runs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``version`` (1, 2, ... for each key) to a table of one row for each run and month: a
    run that goes on in the next month stays one version."""
    window = Window.partitionBy(*keys).orderBy(MONTH, RUN)
    return (runs.withColumn("_change", _starts_run(value, window))
            .withColumn("version", F.sum("_change").over(window).cast("int")).drop("_change"))


def with_valid_to(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_to``: the start of the key's next version, NULL for the last."""
    following = Window.partitionBy(*keys).orderBy("version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(following))
