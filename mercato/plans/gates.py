"""The bronze quality gate and the model tests on silver and gold."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import quality as Q
from mercato.sources.entities import (ENTITIES, NON_NEGATIVE_COLUMNS, NOT_NULL_COLUMNS,
                                      RANGE_COLUMNS, REQUIRED_COLUMNS)
from mercato.sources.files import path_exists
from mercato.sources.tables import read_table
from mercato.sources.entities import EXTRACT_TABLE

# Not-null tests run after silver and gold are built: (table, column).
MODEL_TESTS = (
    ("orders_enriched", "order_id"), ("orders_enriched", "customer_id"),
    ("orders_enriched", "total_order_value"),
    ("revenue_daily", "order_date"), ("revenue_daily", "revenue"),
    ("top_products", "product_id"), ("customer_metrics", "customer_id"),
    ("seller_performance", "seller_id"), ("delivery_performance", "customer_state"),
)


def bronze_quality_report(spark: SparkSession,
                          tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """All 47 bronze checks as one report.  A missing table yields only its presence
    row; a missing column yields its column row and no value checks.  Each table is
    scanned once for all of its value checks."""
    present = {t: df for t, df in tables.items() if df is not None}
    rules = {}
    for t, df in present.items():
        rules[t] = (Q.not_null_rules(df, NOT_NULL_COLUMNS.get(t, ()))
                    + Q.non_negative_rules(df, NON_NEGATIVE_COLUMNS.get(t, ()))
                    + Q.range_rules(df, RANGE_COLUMNS.get(t, ())))
    return (Q.check_tables_present(spark, tables, ENTITIES)
            .unionByName(Q.check_required_columns(spark, tables, REQUIRED_COLUMNS))
            .unionByName(Q.value_checks(spark, present, rules)))


def bronze_quality_gate(spark: SparkSession,
                        tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Run every bronze check, then stop (raise) if any failed.  No row is removed."""
    return Q.enforce(Q.counted(bronze_quality_report(spark, tables)))


def model_tests(spark: SparkSession, built: Mapping[str, DataFrame]) -> DataFrame:
    """The nine not-null tests over silver and gold tables (by name)."""
    by_table: dict[str, list[str]] = {}
    for t, c in MODEL_TESTS:
        by_table.setdefault(t, []).append(c)
    return Q.check_not_null(spark, built, by_table)


def stored_entity_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    """Entity tables stored as Parquet in ``folder``; a missing table maps to None."""
    out = {}
    for e in ENTITIES:
        path = os.path.join(folder, f"{EXTRACT_TABLE[e]}.parquet")
        out[e] = read_table(spark, folder, e) if path_exists(spark, path) else None
    return out


def check_tables_present_at(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_tables_present(spark, stored_entity_tables(spark, folder), ENTITIES)


def check_required_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_required_columns(spark, stored_entity_tables(spark, folder),
                                    REQUIRED_COLUMNS)


def check_not_null_at(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(spark, stored_entity_tables(spark, folder), NOT_NULL_COLUMNS)


def check_non_negative_at(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_non_negative(spark, stored_entity_tables(spark, folder),
                                NON_NEGATIVE_COLUMNS)


def check_coordinate_range_at(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_range(spark, stored_entity_tables(spark, folder), RANGE_COLUMNS)


def bronze_quality_gate_at(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_quality_gate(spark, stored_entity_tables(spark, folder))


def model_tests_at(spark: SparkSession, folder: str) -> DataFrame:
    from mercato.plans.marts import build_marts
    from mercato.plans.silver import silver_from_folder

    silver = silver_from_folder(spark, folder)
    return model_tests(spark, {"orders_enriched": silver, **build_marts(silver)})


def _not_null_sql(pairs) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {src}"
        for t, c, src in pairs)


# Reference SQL: NULL counts of the ten bronze id columns.
CHECK_NOT_NULL_SQL = _not_null_sql(
    [(t, c, EXTRACT_TABLE[t]) for t, cols in NOT_NULL_COLUMNS.items() for c in cols])

# Reference SQL: negative amounts.
CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'non_negative' AS check_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} < 0) AS BIGINT) AS violations, "
    f"COUNT(*) FILTER (WHERE {c} < 0) = 0 AS passed FROM {EXTRACT_TABLE[t]}"
    for t, cols in NON_NEGATIVE_COLUMNS.items() for c in cols)

# Reference SQL: coordinates outside their inclusive bounds (NULL and NaN ignored).
CHECK_COORDINATE_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'range' AS check_name, "
    f"CAST(COUNT(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi})) AS BIGINT) "
    f"AS violations, COUNT(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi})) = 0 "
    f"AS passed FROM {EXTRACT_TABLE[t]}"
    for t, specs in RANGE_COLUMNS.items() for c, lo, hi in specs)


def _column_values_sql(columns) -> str:
    """SQL VALUES rows (entity, stored table, column, position) for expected columns."""
    return ", ".join(f"('{t}', '{EXTRACT_TABLE[t]}', '{c}', {i})"
                     for i, (t, c) in enumerate(columns))


# Reference SQL: presence of the seven entity tables.
CHECK_TABLES_PRESENT_SQL = f"""
WITH expected(table_name, source, pos) AS (VALUES {", ".join(
    f"('{t}', '{EXTRACT_TABLE[t]}', {i})" for i, t in enumerate(ENTITIES))})
SELECT e.table_name, CAST(NULL AS VARCHAR) AS column_name, 'table_present' AS check_name,
       CAST(CASE WHEN t.table_name IS NULL THEN 1 ELSE 0 END AS BIGINT) AS violations,
       t.table_name IS NOT NULL AS passed
FROM expected e LEFT JOIN information_schema.tables t ON t.table_name = e.source
ORDER BY e.pos
"""

# Reference SQL: required columns of the bronze tables.
CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH expected(table_name, source, column_name, pos) AS (VALUES {_column_values_sql(
    [(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols])})
SELECT e.table_name, e.column_name, 'column_present' AS check_name,
       CAST(CASE WHEN c.column_name IS NULL THEN 1 ELSE 0 END AS BIGINT) AS violations,
       c.column_name IS NOT NULL AS passed
FROM expected e LEFT JOIN information_schema.columns c
  ON c.table_name = e.source AND c.column_name = e.column_name
ORDER BY e.pos
"""

# Reference SQL: all 47 bronze checks.
BRONZE_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (CHECK_TABLES_PRESENT_SQL, CHECK_REQUIRED_COLUMNS_SQL,
                                     CHECK_NOT_NULL_SQL, CHECK_NON_NEGATIVE_SQL,
                                     CHECK_COORDINATE_RANGE_SQL))
