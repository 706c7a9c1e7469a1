"""Spelling variants: which words of a corpus are a slip of the pen away from a commoner one.

Two words are near if one inserted, deleted or replaced character turns one into the other.
They are found in a permuterm index.  Every word gets an end mark and is rotated: ``word`` has
the rotations ``word$``, ``ord$w``, ``rd$wo`` and so on.  Rotated so that the edited character
comes last, two near words begin alike: ``rd$w`` leads to both ``rd$wo`` (word) and ``rd$wa``
(ward), and is itself the whole rotation of ``wrd``.  So after sorting, near words stand side by
side.  A group holds one word for each possible last character, which bounds its size, however
many words there are; each word keeps the number of its neighbours and the best of them, and no
pairs are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import stored

RUN = r"[A-Za-zÀ-ÿ]+"
END = "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT, LEAD = 5, 3, 2


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z lower-cased and all else as it is."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, UPPER, LOWER)).otherwise(word)


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, a row for every run of Latin letters in the whole texts, lower-cased."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("_run"))
    return runs.select("doc_id", lower_ascii(F.col("_run")).alias("word"))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words that are long and common enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def rotations(counts: DataFrame) -> DataFrame:
    """All rotations of all words, each cut in two ways: ``key`` is the rotation without its last
    character, ``last``, or the whole one, with an empty ``last``."""
    marked = F.concat("word", F.lit(END))
    turned = counts.select("word", "n", F.posexplode(F.sequence(F.lit(1), F.length(marked))).alias("_", "_at"))
    whole = F.concat(F.substring(marked, F.col("_at") + 1, F.length(marked)),
                     F.substring(marked, F.lit(1), F.col("_at")))
    last = F.right(whole, F.lit(1))
    # A rotation that ends with the mark has no character to skip.
    cuts = F.when(last == END, F.array(F.struct(whole.alias("key"), F.lit("").alias("last")))).otherwise(
        F.array(F.struct(whole.alias("key"), F.lit("").alias("last")),
                F.struct(F.left(whole, F.length(whole) - 1).alias("key"), last.alias("last"))))
    return turned.select("word", "n", F.inline(cuts))


def nearest_words(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` that has near words: ``n_near``, their number, and ``near``, the
    most frequent one as ``(less, word)`` with ``less`` its negative count; ties go to the word
    that comes first."""
    group = Window.partitionBy("key")
    scan = group.orderBy("last")
    entry = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    whole = F.col("last") == ""
    # Of equal characters in a row, any may be the inserted one.  Only the first counts, so
    # that a pair of words meets once.
    repeats = F.right("key", F.lit(1)) == F.col("last")
    replaced = F.when(~whole, entry)
    inserted = F.when(~whole & ~repeats, entry)
    rows = rotations(counts).select(
        "word", whole.alias("_whole"), repeats.alias("_repeats"),
        F.count(replaced).over(group).alias("_replaced"),
        F.count(inserted).over(group).alias("_inserted"),
        F.min(inserted).over(group).alias("_longer"),
        F.min(F.when(whole, entry)).over(group).alias("_shorter"),
        F.min(replaced).over(scan.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min(replaced).over(scan.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    shorter = F.when(~F.col("_repeats"), F.col("_shorter"))
    rows = rows.select(
        "word",
        F.when(F.col("_whole"), F.col("_inserted")).otherwise(
            F.col("_replaced") - 1 + shorter.isNotNull().cast("int")).alias("_near"),
        F.when(F.col("_whole"), F.col("_longer")).otherwise(
            F.least("_before", "_after", shorter)).alias("_best"))
    return (rows.where("_near > 0").groupBy("word")
            .agg(F.sum("_near").alias("n_near"), F.min("_best").alias("near")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, from ``word`` and ``form``.  Each
    round doubles the steps taken.  Forms must not run in circles."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = stored(ends.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
            "forms")
        if ends.where("_moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, lead: float = LEAD) -> DataFrame:
    """Group the words in column ``word`` (a row for each occurrence) by spelling.

    Returns one row for each word of at least ``least_length`` characters and ``least_count``
    occurrences: ``word``; ``form``, its most frequent near word, if that occurs at least ``lead``
    times as often (more than once), else NULL; ``root``, the end of the chain of forms, or the
    word itself; ``n``, its occurrences; ``n_near``, its near words; ``form_n``, the occurrences
    of its form.  Words must not contain ``$``.  NULL is no word; an empty table gives no rows."""
    if lead <= 1:
        raise ValueError("lead must be above 1, or forms could run in circles")
    counts = stored(word_counts(words, least_length, least_count), "words")
    found = counts.join(nearest_words(counts), "word", "left")
    form_n = -F.col("near.less")
    leads = form_n >= F.col("n") * F.lit(lead)
    found = stored(found.select(
        "word", F.when(leads, F.col("near.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, form_n).alias("form_n")), "variants")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
