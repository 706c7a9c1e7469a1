"""Language identification in two steps: first the family, then the language within it.

Features are the frequencies of byte trigrams in the whole text.  Each choice, among families
or among the languages of one family, is made by linear support vector machines for every two
classes; the class with most wins is taken.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.sampling import about, held_out
from mercato.llm.textbytes import IS_WORD, LOWER, sliced

# Families of ISO 639-1 codes; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "sl", "cs", "sk", "pl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "bn", "mr", "ur", "pa", "gu", "ne"),
    "semitic": ("ar", "he", "mt"),
}
SAMPLE_ROWS = 4000
BUCKETS = 2048
PENALTY, STEPS = 1e-3, 30
UNKNOWN = "und"

# Letters in lower case; everything else is a gap.
_LETTER = np.where(IS_WORD, LOWER, 32).astype(np.uint32)
_LETTER[48:58] = 32


@dataclass
class Choice:
    """Support vector machines for every two of ``classes``."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the winning class for each row, and how sure its narrowest win is."""
        wins = np.zeros((len(profiles), len(self.classes)))
        sure = np.ones((len(profiles), len(self.classes)))
        margins = profiles @ self.weights.T + self.bias
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            chance = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -50, 50)))
            wins[:, b] += (chance > 0.5) + chance / 1000
            wins[:, a] += (chance <= 0.5) + (1 - chance) / 1000
            sure[:, b], sure[:, a] = np.minimum(sure[:, b], chance), np.minimum(sure[:, a], 1 - chance)
        best = wins.argmax(axis=1)
        return best, sure[np.arange(len(best)), best]


def trigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: hashed trigram counts, scaled to length 1."""
    letters = _LETTER[data]
    texts = len(offsets) - 1
    code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) if len(data) > 2 else letters[:0]
    bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(21)).astype(np.int64)
    bucket += np.repeat(np.arange(texts), np.diff(offsets))[:len(code)] * BUCKETS
    whole = np.ones(len(code), bool)
    inner = offsets[1:-1]
    for back in (1, 2):
        cut = inner - back
        whole[cut[(cut >= 0) & (cut < len(code))]] = False
    whole &= (letters[1:len(code) + 1] != 32)
    counts = np.bincount(bucket[whole], minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    return counts / np.maximum(np.sqrt((counts.astype(float) ** 2).sum(axis=1)), 1)[:, None]


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in sliced(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang"), pa.array(list(trigram_profiles(data, offsets)),
                                               pa.list_(pa.float64()))], ["lang", "profile"])


def support_vector_machine(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights, the last of them the bias, that separate ``positive`` rows from the others with squared
    hinge loss.  Each step solves least squares for the rows inside the margin, until they stay
    the same."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    sign = np.where(positive, 1.0, -1.0)
    weights, inside = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(STEPS):
        near = rows[inside]
        target = near.T @ np.linalg.solve(near @ near.T + PENALTY * len(rows) * np.eye(len(near)), sign[inside])
        losses = []
        for share in (1.0, 0.5, 0.25, 0.125):  # a full step may overshoot
            at = weights + share * (target - weights)
            losses.append((np.square(np.maximum(0, 1 - sign * (rows @ at))).sum()
                           + PENALTY * len(rows) * at @ at, share))
        weights = weights + min(losses)[1] * (target - weights)
        now = sign * (rows @ weights) < 1
        if (now == inside).all() and min(losses)[1] == 1.0:
            break
        inside = now
    return weights


def _machines(spark: SparkSession, profiles: np.ndarray, labels: dict[str, np.ndarray],
              choices: list[tuple[str, list[str]]]) -> list[Choice]:
    """Train the machines of all choices side by side, in one job.  A choice is a key of ``labels`` and
    its classes.  Every task gets the whole sample, whose size is bounded."""
    pairs = [(n, column, a, b) for n, (column, classes) in enumerate(choices) for a, b in combinations(classes, 2)]
    sample = spark.sparkContext.broadcast((profiles, labels))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = sample.value
        for batch in batches:
            for pair in batch.column("id").to_pylist():
                _, column, a, b = pairs[pair]
                here = np.isin(names[column], [a, b])
                found = support_vector_machine(rows[here], names[column][here] == b)
                yield pa.RecordBatch.from_arrays([pa.array([pair]), pa.array([found.tolist()])], ["id", "weights"])
    trained = {}
    if pairs:
        tasks = spark.range(len(pairs), numPartitions=min(len(pairs), 1000))
        trained = {r["id"]: r["weights"] for r in tasks.mapInArrow(train, "id long, weights array<double>").collect()}
    out = []
    for n, (_, classes) in enumerate(choices):
        own = np.array([trained[k] for k, pair in enumerate(pairs) if pair[0] == n]).reshape(-1, BUCKETS + 1)
        out.append(Choice(classes, own[:, :-1], own[:, -1]))
    return out


def learn_languages(labelled: DataFrame, most: int = SAMPLE_ROWS) -> tuple[Choice, list[Choice]]:
    """Learn from ``doc_id``, ``text`` and ``lang``.  About ``most`` rows are used, shared evenly
    among languages.  Returns the choice of family and those of language, in family order."""
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = (known.where(about(known, most, "lang")).select("text", "lang")
            .mapInArrow(_profiled, "lang string, profile array<double>").toArrow())
    spoken = np.array(rows.column("lang").to_pylist(), object)
    profiles = rows.column("profile").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    families: dict[str, list[str]] = {}
    for code in sorted(set(spoken)):
        families.setdefault(family_of.get(code, code), []).append(code)
    labels = {"lang": spoken, "family": np.array([family_of.get(code, code) for code in spoken], object)}
    family, *languages = _machines(
        labelled.sparkSession, profiles.reshape(-1, BUCKETS).astype(np.float32), labels,
        [("family", list(families)), *[("lang", members) for members in families.values()]])
    return family, languages


def predict_languages(docs: DataFrame, model: tuple[Choice, list[Choice]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) from ``doc_id`` and the whole ``text``.
    A text that is NULL or has no letter is ``und`` with score 0, as is every text if nothing
    was learned."""
    families, languages = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in sliced(batch, "text"):
                profiles = trigram_profiles(data, offsets)
                names = np.full(len(profiles), UNKNOWN, object)
                score = np.zeros(len(profiles))
                if languages:
                    family, sure = families.decide(profiles)
                    for k, choice in enumerate(languages):
                        here = np.flatnonzero(family == k)
                        best, within = choice.decide(profiles[here])
                        names[here] = np.array(choice.classes, object)[best]
                        score[here] = np.minimum(sure[here], within)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("_spoken"), pa.array(names, pa.string()),
                     pa.array(score)], ["doc_id", "_spoken", "lang_pred", "score"])

    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", "text", spoken.alias("_spoken")).mapInArrow(
        run, "doc_id long, _spoken boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("_spoken"), F.col("lang_pred")).otherwise(UNKNOWN)
                        .alias("lang_pred"),
                        F.when(F.col("_spoken"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with a model learned from three quarters of
    them."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
