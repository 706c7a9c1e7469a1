"""Document fingerprints: Merkle trees over sections, paragraphs and short runs of words.

Leaves are runs of up to eight words with the white space before them, so they cover the
whole text.  A line is a paragraph; paragraphs up to a blank line are a section, and long
stretches without blank lines are cut where a paragraph's own hash says so, which keeps cuts
in place when text elsewhere changes.  Hashes of leaves make the hash of a paragraph, those
the hash of a section, and those the root.

As text, a fingerprint reads ``root:leaves``; leaves have twelve digits each, ``.`` ends a
paragraph and ``/`` a section.  Equal roots mean equal texts; otherwise the branches that
differ show where texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_DIGITS = 12
CUTS = 1000
RANGE_ROWS = 2048


def _digest(text: Column) -> Column:
    """Twelve hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(text), 16)), LEAF_DIGITS, "0"))


def _paragraph(line: Column) -> Column:
    leaves = F.regexp_extract_all(line, F.lit(r"(?:\s*+\S++){1,8}+|\s++"), F.lit(0))
    return F.array_join(F.transform(leaves, _digest), "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; NULL counts as empty."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), _paragraph)
    # A section ends at an empty line, or after a paragraph whose last digit is 0.
    body = F.array_join(F.transform(lines, lambda p: F.when(
        (p == "") | p.endswith("0"), F.concat(p, F.lit("/"))).otherwise(
            F.concat(p, F.lit(".")))), "")
    return F.concat(root(body), F.lit(":"), body)


def root(body: Column) -> Column:
    """Hash of the section hashes, each the hash of its paragraph hashes."""
    sections = F.transform(F.split(body, "/", -1), lambda s: _digest(
        F.array_join(F.transform(F.split(s, r"\.", -1), _digest), "")))
    return F.md5(F.array_join(sections, ""))


def leaves(print_: Column) -> Column:
    """Different leaf hashes of a fingerprint."""
    plain = F.regexp_replace(F.substring_index(print_, ":", -1), "[./]", "")
    return F.array_distinct(F.regexp_extract_all(plain, F.lit("[0-9a-f]{12}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """From 0, no leaf in common, to 1: equal roots."""
    x, y = leaves(a), leaves(b)
    shared = 2.0 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), F.lit(1.0)
                  ).otherwise(shared)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``a`` that ``b`` doesn't have."""
    split = lambda x: F.split(F.substring_index(x, ":", -1), "[./]", -1)
    other = split(b)
    return F.filter(F.transform(split(a), lambda p, i: F.when(~F.array_contains(other, p), i)),
                    lambda i: i.isNotNull())


def even_ranges(rows: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Add ``_range``, which ascends with ``key`` and has about ``RANGE_ROWS`` rows for each value.  Ranges are
    cut at quantiles, so keys may lie as unevenly as they like; equal keys share a range.  Where
    a thousand ranges are too few, each is cut again at its own quantiles."""
    wanted = rows.count() // RANGE_ROWS + 1

    def cuts(pieces: int) -> Column:
        shares = F.array(*[F.lit(k / pieces) for k in range(1, pieces)])
        return F.array_distinct(F.percentile_approx(key, shares, F.lit(10 * pieces)))

    def passed(points: Column) -> Column:
        return F.coalesce(F.size(F.filter(points, lambda p: p < F.col(key))), F.lit(0)).cast("long")
    if wanted == 1:
        return rows.withColumn("_range", F.lit(0).cast("long"))
    pieces = min(CUTS, wanted)
    first = rows.agg(cuts(pieces).alias("_cuts"))
    placed = rows.crossJoin(F.broadcast(first)).withColumn("_range", passed(F.col("_cuts"))).drop("_cuts")
    if wanted > CUTS:
        finer = min(CUTS, -(-wanted // CUTS))
        second = placed.groupBy(F.col("_range").alias("_in")).agg(cuts(finer).alias("_cuts"))
        placed = placed.join(F.broadcast(second), F.col("_range") == F.col("_in")).withColumn(
            "_range", F.col("_range") * CUTS + passed(F.col("_cuts"))).drop("_in", "_cuts")
    return placed


def with_next(rows: DataFrame, key: str, columns: list[str], ties: str) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row gets the
    first row's.  Rows with equal keys follow each other in the order of column ``ties``.

    Keys are cut into ranges, each ordered on its own.  The rows with a range's first key are also
    sent to the range before it.  There are at most a million ranges, so the table of first
    keys stays small enough for a broadcast.  ``key`` must be a number; NULL comes first."""
    placed = even_ranges(rows, key)
    firsts = placed.groupBy("_range").agg(
        F.min(F.struct(F.col(key).isNotNull().alias("_there"), F.col(key).alias("_key"))
              ).alias("_first"))
    along = Window.orderBy("_range")
    ends = firsts.agg(F.max("_range").alias("_end"))
    guests = (firsts.crossJoin(F.broadcast(ends)).select(
        F.col("_first._key").alias("_key"),
        F.coalesce(F.lag("_range").over(along), "_end").alias("_guest")))
    sent = placed.join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("_key")), "left")
    stays = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visits = F.struct(F.col("_guest").alias("range"), F.lit(True).alias("guest"))
    sent = sent.select(*rows.columns, F.explode(F.when(
        F.col("_guest").isNull(), F.array(stays)).otherwise(F.array(stays, visits))).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.col(key).asc_nulls_first(), ties)
    return (sent.select(*rows.columns, "_at", *[
        F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where(~F.col("_at.guest")).drop("_at"))
