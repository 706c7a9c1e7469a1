"""Small SQL text builders shared by the reference SQL of several queries.

The reference SQL is plain SQL over the raw tables (``order_headers``, ``customers``,
``order_items``, ``order_payments``, ``products``, ``sellers``, ``geolocation``, ...), as
a second, independent statement of what a query returns.  Tests run it on DuckDB.
"""

from __future__ import annotations

from mercato.functions.columns import TIMESTAMP_TEXT


def ts(col: str) -> str:
    """SQL for the strict timestamp parse of a text column."""
    return (f"CASE WHEN regexp_matches(CAST({col} AS VARCHAR), '{TIMESTAMP_TEXT}') "
            f"THEN TRY_CAST(replace(CAST({col} AS VARCHAR), 'T', ' ') AS TIMESTAMP) END")


def over_silver(body: str) -> str:
    """SQL over a table ``silver`` that holds the orders_enriched rows.  A body that begins
    with a comma starts with common table expressions."""
    body = body.strip()
    return f"WITH {body[1:]}" if body.startswith(",") else body
