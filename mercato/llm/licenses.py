"""Licence notices in documents, found with a positional index of licence texts.

Licence texts and standard file headers are indexed by word: which text holds it, and where.  Of the
licence words in a document, those that are rarest in the corpus (highest inverse document
frequency) are looked up.  Their positions in the document, less those in a licence text, are
possible starts of that text; a start on which three words agree is taken, even if other words
differ.  The key phrases of the licence must then stand there word for word.

A few base notices are reported at every place where they stand.  All of it is row-local, except one
count per licence word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.licence_texts import TEMPLATES, Template

# Notices that are always reported by place.
BASE_NOTICES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
ANCHORS = 3
LOOKED_UP = 6
# Words by which a notice may be longer than its template.
SLACK = 6
INDEX = "array<struct<label: string, length: int, postings: map<string, array<int>>, keys: array<string>>>"


def plain_words(text: str) -> list[str]:
    """What :func:`words` makes of an ASCII text."""
    return re.findall("[a-z0-9]+", text.lower())


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; NULL has
    none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")),
                              r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.filter(F.split(F.lower(spaced), " ", -1), lambda w: w != "")


def document_frequency(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many documents each word of the vocabulary occurs; as many numbers as there
    are words."""
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(words(F.col("text")), known)).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def places(found: Column, phrase: Sequence[str], frequency: dict[str, int]) -> Column:
    """Word positions in ``found`` at which ``phrase`` stands."""
    rarest = sorted(range(len(phrase)), key=lambda k: (frequency.get(phrase[k], 0), k))[:ANCHORS]

    def starts(k: int) -> Column:
        at = F.transform(found, lambda w, i: F.when(w == phrase[k], i - k))
        return F.filter(at, lambda i: i >= 0)

    agreed = reduce(F.array_intersect, map(starts, rarest))
    whole = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda i: F.slice(found, i + 1, len(phrase)) == whole)


def positional_index(templates: Sequence[Template]) -> str:
    """For each licence text: where each of its words stands, and its key phrases."""
    out = []
    for label, text, keys in templates:
        postings: dict[str, list[int]] = {}
        for k, word in enumerate(plain_words(text)):
            postings.setdefault(word, []).append(k)
        out.append({"label": label, "length": len(plain_words(text)), "postings": postings,
                    "keys": [f" {' '.join(plain_words(key))} " for key in keys]})
    return json.dumps(out)


def template_starts(template: Column, found: Column, rare: Column) -> Column:
    """Word positions in ``found`` at which a licence text begins.  ``rare`` are the licence words of
    the document, the rarest first."""
    postings = template["postings"]
    shared = F.filter(rare, lambda w: F.map_contains_key(postings, w))

    def starts(word: Column) -> Column:
        at = F.filter(F.transform(found, lambda w, i: F.when(w == word, i)), lambda i: i.isNotNull())
        return F.array_distinct(F.flatten(F.transform(at, lambda i: F.transform(postings[word], lambda p: i - p))))

    votes = F.array_sort(F.flatten(F.transform(F.slice(shared, 1, LOOKED_UP), starts)))
    needed = F.least(F.lit(ANCHORS), F.size(F.map_keys(postings)))
    # Sorted votes: a start that enough words agree on is followed by itself.
    agreed = F.transform(F.array(votes), lambda v: F.array_distinct(F.filter(
        v, lambda at, i: F.coalesce(F.get(v, i + needed - 1) == at, F.lit(False)))))[0]

    def holds_keys(at: Column) -> Column:
        first = F.greatest(at - SLACK, F.lit(0))
        there = F.concat(F.lit(" "), F.array_join(F.slice(
            found, first + 1, at + template["length"] + SLACK - first), " "), F.lit(" "))
        return F.forall(template["keys"], lambda key: F.contains(there, key))

    enough = F.size(shared) >= F.greatest(needed, F.ceil(F.size(F.map_keys(postings)) * 0.6))
    return F.when(enough, F.filter(agreed, lambda at: (at + template["length"] > 0) & holds_keys(at)))


def licence_notices(docs: DataFrame, base: Sequence[tuple[str, str]] = BASE_NOTICES,
                    templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Scan every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_words``, ``notices`` (array of ``label``,
    ``base``, ``length`` and ``places``, the word positions from 0 in ascending order) for
    the notices found.  NULL and empty texts have no words and no notices."""
    phrases = [(label, phrase.split()) for label, phrase in base]
    vocabulary = sorted({w for _, phrase in phrases for w in phrase} | {w for t in templates for w in plain_words(t.text)})
    frequency = document_frequency(docs, vocabulary)
    rarest = F.array(*map(F.lit, sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))))
    parsed = docs.select("doc_id", words(F.col("text")).alias("_words"))
    parsed = parsed.withColumn("_known", F.array_intersect(rarest, "_words"))

    def notice(label: str, phrase: list[str]) -> Column:
        here = F.size(F.array_intersect("_known", F.array(*map(F.lit, sorted(set(phrase)))))
                      ) == len(set(phrase))
        return F.when(here, F.struct(
            F.lit(label).alias("label"), F.lit(True).alias("base"), F.lit(len(phrase)).alias("length"),
            F.sort_array(places(F.col("_words"), phrase, frequency)).alias("places")))

    index = F.from_json(F.lit(positional_index(templates)), INDEX)
    further = F.transform(index, lambda t: F.struct(
        t["label"].alias("label"), F.lit(False).alias("base"), t["length"].alias("length"),
        template_starts(t, F.col("_words"), F.col("_known")).alias("places")))
    found = F.filter(F.concat(F.array(*[notice(*x) for x in phrases]), further),
                     lambda x: F.coalesce(F.size(x["places"]) > 0, F.lit(False)))
    return parsed.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                         found.alias("notices"))


def licence_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the base notices.  The score is
    the length of the longest notice found, against six words."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = licence_notices(docs)
    base = F.filter("notices", lambda x: x["base"])
    at = F.flatten(F.transform(base, lambda x: x["places"]))
    label = lambda kinds: F.array_join(F.array_sort(F.array_distinct(
        F.transform(kinds, lambda x: x["label"]))), ",")
    longest = F.coalesce(F.array_max(F.transform("notices", lambda x: x["length"])), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        label(base).alias("base_labels"), label(F.col("notices")).alias("labels"),
        F.least(F.lit(1.0), longest / F.lit(6.0)).alias("score"))
