"""Column expressions shared by the silver table, the marts and the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally followed by a space or ``T`` and a
# 24-hour time with seconds.  Calendar validity (no 30 February) is checked by the cast.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(c: Column | str) -> Column:
    """Order status with edge spaces removed, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c).cast("string")))


def parse_timestamp(c: Column | str) -> Column:
    """Strict text → ``timestamp_ntz``: ``YYYY-MM-DD HH:MM:SS`` (space or ``T``) or a bare
    date (midnight).  Anything else, including impossible dates, becomes NULL.
    Typed timestamps pass through unchanged."""
    text = _col(c).cast("string")
    typed = F.typeof(_col(c)).isin("timestamp", "timestamp_ntz", "date")
    return F.when(typed | text.rlike(TIMESTAMP_TEXT),
                  F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def safe_timestamp(c: Column | str) -> Column:
    """A timestamp, or NULL when the text is not one (see :func:`parse_timestamp`)."""
    return parse_timestamp(c)


def is_unparseable(c: Column | str) -> Column:
    """True for a non-NULL value that :func:`parse_timestamp` rejects."""
    return _col(c).isNotNull() & parse_timestamp(c).isNull()


def as_number(c: Column | str) -> Column:
    """A number as double, or NULL.  Text such as ``12d``, a way to write numbers in program
    code, is not a number here."""
    raw = _col(c)
    suffixed = (F.typeof(raw) == "string") & raw.cast("string").rlike(r"[0-9.][dDfF]\s*\z")
    return F.when(~F.coalesce(suffixed, F.lit(False)), raw.try_cast("double"))


def safe_amount(c: Column | str) -> Column:
    """A number as double; text that is not a number and NULL both become 0."""
    return F.coalesce(as_number(c), F.lit(0.0))


def exact_sum(c: Column | str) -> Column:
    """Sum of money amounts that does not depend on row order: amounts are added as
    decimals (10 fractional digits) and the total is returned as a double, so any
    partitioning, and any incremental recomputation, gives the same bits.  Amounts that no
    decimal can hold (NaN, infinite, 1e28 and more) make it a plain sum of doubles."""
    amount = _col(c)
    exact = amount.try_cast("decimal(38,10)")
    whole = ~F.coalesce(F.bool_or(amount.isNotNull() & exact.isNull()), F.lit(False))
    return F.coalesce(F.when(whole, F.try_sum(exact).cast("double")), F.sum(amount.cast("double")))


def order_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return _col(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(_col(ts).cast("date"), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when ``end`` is earlier);
    NULL if either side is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def delayed_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """1 if delivered strictly after the estimate, else 0; NULL if either is NULL."""
    return (_col(delivered) > _col(estimated)).cast("int")


def label_or_unknown(c: Column | str) -> Column:
    """Replace a NULL label with ``'unknown'``."""
    return F.coalesce(_col(c), F.lit("unknown"))


def line_revenue(price: Column | str = "item_price",
                 freight: Column | str = "freight_value") -> Column:
    """Gross item revenue: price plus freight."""
    return _col(price) + _col(freight)


def purchase_frequency(n: Column | str, first: Column | str, last: Column | str) -> Column:
    """Orders per day of the purchase span; the order count itself when the span is 0."""
    span = days_between(first, last)
    n = _col(n)
    return F.when(span == 0, n.cast("double")).otherwise(F.try_divide(n, span))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts))


def is_number_below(c: Column | str, bound: float) -> Column:
    """True where the value is a number below ``bound``; NaN and NULL are False."""
    v = as_number(c)
    return F.coalesce(~F.isnan(v) & (v < F.lit(bound)), F.lit(False))


def is_non_numeric_text(c: Column | str) -> Column:
    """True for non-empty text that does not read as a number (typed numbers: False)."""
    raw = _col(c)
    return F.coalesce((raw.cast("string") != F.lit("")) & as_number(raw).isNull(),
                      F.lit(False))
