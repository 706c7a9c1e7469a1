"""Data-quality checks over bronze, silver and gold tables.

Every check returns report rows ``(table_name, column_name, check_name, violations,
passed)``.  Value checks on one table are fused into a single aggregation, so each
table is scanned once no matter how many rules apply to it; only the report (a few
dozen rows) ever reaches the driver, and only when a gate decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import is_non_numeric_text, is_number_below

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityGateError(RuntimeError):
    """Raised when a quality gate finds failed checks; lists every failure."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        lines = [f"{t}.{c or '*'} {chk}: {v} violation(s)" for t, c, chk, v in failures]
        super().__init__("quality gate failed:\n  " + "\n  ".join(lines))


def _literal_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Report rows decided from metadata alone (presence of tables and columns)."""
    return spark.createDataFrame(
        [(t, c, chk, int(v), v == 0) for t, c, chk, v in rows], REPORT_SCHEMA)


def _fused_counts(df: DataFrame, table: str,
                  checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregation over ``df`` counting rows where each check's condition holds."""
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(name).alias("check_name"), F.col(f"c{i}").cast("long").alias("violations"))
        for i, (col, name, _) in enumerate(checks)])
    return (counts.select(F.inline(rows))
            .withColumn("passed", F.col("violations") == 0))


def _union(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_tables_present(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                         names: Iterable[str]) -> DataFrame:
    """One row per expected table: 0 violations if present, 1 if missing."""
    return _literal_rows(spark, [(n, None, "table_present", 0 if tables.get(n) is not None else 1)
                                 for n in names])


def check_required_columns(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                           required: Mapping[str, Iterable[str]]) -> DataFrame:
    """One row per required column of each present table; extra columns are allowed."""
    rows = []
    for table, cols in required.items():
        df = tables.get(table)
        if df is None:
            continue
        rows += [(table, c, "column_present", 0 if c in df.columns else 1) for c in cols]
    return _literal_rows(spark, rows)


def not_null_rules(df: DataFrame, cols: Iterable[str]) -> list[tuple[str, str, Column]]:
    return [(c, "not_null", F.col(c).isNull()) for c in cols if c in df.columns]


def non_negative_rules(df: DataFrame, cols: Iterable[str]) -> list[tuple[str, str, Column]]:
    """A number below 0 fails; non-empty text that is not a number fails too."""
    return [(c, "non_negative", is_number_below(c, 0.0) | is_non_numeric_text(c))
            for c in cols if c in df.columns]


def range_rules(df: DataFrame, specs: Iterable[tuple[str, float, float]]
                ) -> list[tuple[str, str, Column]]:
    """Inclusive bounds; NULL and NaN are ignored; non-numeric text fails."""
    rules = []
    for c, lo, hi in specs:
        if c not in df.columns:
            continue
        v = F.col(c).try_cast("double")
        outside = F.coalesce(~F.isnan(v) & ((v < F.lit(lo)) | (v > F.lit(hi))), F.lit(False))
        rules.append((c, "range", outside | is_non_numeric_text(c)))
    return rules


def value_checks(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                 rules_by_table: Mapping[str, list]) -> DataFrame:
    """Fused value checks: ``rules_by_table`` maps table → list of
    ``(column, check_name, condition)``; tables absent or without rules are skipped."""
    parts = [_fused_counts(tables[t], t, rules) for t, rules in rules_by_table.items()
             if tables.get(t) is not None and rules]
    return _union(parts, spark)


def check_not_null(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                   columns: Mapping[str, Iterable[str]]) -> DataFrame:
    return value_checks(spark, tables, {
        t: not_null_rules(tables[t], cols) for t, cols in columns.items()
        if tables.get(t) is not None})


def check_non_negative(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                       columns: Mapping[str, Iterable[str]]) -> DataFrame:
    return value_checks(spark, tables, {
        t: non_negative_rules(tables[t], cols) for t, cols in columns.items()
        if tables.get(t) is not None})


def check_range(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                specs: Mapping[str, Iterable[tuple[str, float, float]]]) -> DataFrame:
    return value_checks(spark, tables, {
        t: range_rules(tables[t], s) for t, s in specs.items() if tables.get(t) is not None})


def failures(report: DataFrame) -> list[tuple]:
    """The failed rows of a report (bounded by the number of checks)."""
    return [(r.table_name, r.column_name, r.check_name, r.violations)
            for r in report.where(~F.col("passed")).collect()]


def counted(report: DataFrame) -> DataFrame:
    """``report`` with its checks carried out, once.  It has a row for each check."""
    return report.sparkSession.createDataFrame(report.collect(), REPORT_SCHEMA)


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` listing every failed check; else return ``report``."""
    failed = failures(report)
    if failed:
        raise QualityGateError(failed)
    return report
