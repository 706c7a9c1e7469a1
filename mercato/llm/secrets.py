"""Secrets in documents: random-looking strings and assigned values, sorted out by a random forest.

Patterns find candidates: long runs of key characters, and whole values that are quoted or
follow a sign.  Most are words, numbers or names; the forest tells them from
secrets by their length, how their characters follow each other, how much of them consists of
common words, the path of the document, and the words beside them.

Formats that services give to their keys are secrets whatever the forest says.  Where no reviewed
findings are at hand, clear cases label themselves: such formats and values given to something
named a password or a token, against plain words, numbers, digests and ids.  They are looked for in all
documents, so that the forest also learns from secrets that are very rare.  Generated lines add
the shapes that the documents don't show.  Every kind of case weighs the same.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.llm.secret_examples import generated_lines
from mercato.llm.textbytes import sliced
from mercato.llm.trees import Tree, forest_share, read_trees
from mercato.session import shared_dir

SAMPLE_FINDINGS = 2000
COMMON_WORDS = 3000
LEAST_SCORE = 0.5
MASK = "<secret>"

RUN = re.compile(rb"[A-Za-z0-9+/_\-]{16,}={0,2}|(?<=[=:\"'])[A-Za-z0-9+/_\-!@#$%^&*]{8,15}(?![\w+/\-])")
# A value without quotes ends at white space, at a quote, or where the next assignment begins.
BARE = rb"(?:(?![&,;?({\[][\"']?[\w.\-]{1,60}[\"']?[=:])[^\s\"']|(?<=[\w\x80-\xff])[\"'](?=[\w\x80-\xff]))++"
# Whole values, whatever their length and symbols: after a sign, also with spaces if quoted, or
# between quotes.  Quoted text is only looked at, so that assignments inside it are found too.
VALUE = re.compile(
    rb"[=:\"'](?:(?<=[=:])(?![=:])>?+\s*+(?!//)"
    rb"(?:(?=\"((?:\\.|[^\"\\\r\n])++)\")|(?='((?:\\.|[^'\\\r\n])++)')|[\"']?+(" + BARE + rb"))"
    rb"|(?<=\")(?=[^\s\"]*[\w\x80-\xff])(?=([^\s\"]++)\")|(?<=')(?=[^\s']*[\w\x80-\xff])(?=([^\s']++)'))")
# Formats that services give to their keys, and signed web tokens.
KEY_FORMATS = re.compile(
    rb"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,}"
    rb"|xox[abeoprs]-[A-Za-z0-9\-]{10,}|AIza[A-Za-z0-9_\-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{20,}"
    rb"|glpat-[A-Za-z0-9_\-]{20,}|npm_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_\-]{8,}(?:\.[A-Za-z0-9_\-]+){1,2})")
NAMED = re.compile(rb"(?i)(password|passwd|passphrase|pwd|secret|token|(api|access|auth|private)[_-]?key|credential|bearer|basic)"
                   rb"s?[\"']?\s*[=:(]{0,2}>?\s*[\"']?$")
HARMLESS = re.compile(rb"(?i)(commit|sha-?\d*|md5|hash|digest|checksum|etag|rev|revision|integrity|tree|parent|[gu]uid|id|trace"
                      rb"|version|build|date|time|src|href|path|file|image|url)[\"']?\s*[=:]{0,2}>?\s*[\"']?$")
DIGEST = re.compile(rb"(?:[0-9a-fA-F]{7,12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(rb"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
KINDS_OF_LETTERS = re.compile(rb"[0-9]+|[A-Z]+|[^0-9A-Z]+")
SAMPLES = re.compile(r"(?i)test|example|sample|fixture|mock|dummy")
FEATURES = ("length", "digits", "capitals", "changes", "different", "surprise", "common", "separators", "brackets",
            "only_hex", "like_id", "sample_path", "named_before", "harmless_before", "assigned", "key_words_near",
            "address")


FINDINGS = ("n_candidates bigint, secrets array<struct<start: bigint, end: bigint, score: double, "
            "sha256: string>>, clean_text string")


@dataclass
class Vocabulary:
    """Common words, and how usual each pair of neighbouring letters is in them."""

    words: frozenset[bytes]
    surprise: np.ndarray

    @classmethod
    def of(cls, counts: dict[str, int]) -> "Vocabulary":
        pairs = np.ones((256, 256))
        for word, count in counts.items():
            letters = np.frombuffer(word.encode(), np.uint8)
            np.add.at(pairs, (letters[:-1], letters[1:]), count)
        return cls(frozenset(w.encode() for w in counts),
                   -np.log(pairs / pairs.sum(axis=1, keepdims=True)))

    def coverage(self, text: bytes) -> float:
        """Share of ``text`` made up of common words, longest first from the left."""
        at = covered = 0
        while at < len(text):
            size = next((n for n in range(7, 2, -1) if text[at:at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / max(len(text), 1)


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> dict[str, int]:
    """The ``most`` frequent words of three to seven letters a to z, counted over all texts."""
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z])[a-z]{3,7}(?![a-z])"),
                                           F.lit(0)))
    return {r["word"]: r["n"] for r in docs.select(found.alias("word")).groupBy("word")
            .agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()}


def candidates(text: bytes) -> list[tuple[int, int]]:
    """Start and end of all candidates in ``text``, in ascending order; they may overlap."""
    runs = {m.span() for m in RUN.finditer(text)}
    keys = {m.span() for a, b in runs if (m := KEY_FORMATS.search(text, a)) and m.start() < b}
    return sorted(runs | keys | {m.span(m.lastindex) for m in VALUE.finditer(text)})


def describe(text: bytes, start: int, end: int, path: str | None, words: Vocabulary) -> list[float]:
    """The values named in ``FEATURES`` for one candidate."""
    value = text[start:end]
    size = max(len(value), 1)
    count = lambda letters: size - len(value.translate(None, letters)) if value else 0
    low = value.lower()
    letters = np.frombuffer(low, np.uint8)
    before, after = text[max(0, start - 40):start], text[end:end + 40]
    return [float(len(value)), count(b"0123456789") / size, count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
            (len(KINDS_OF_LETTERS.findall(value)) - 1) / size, len(set(value)) / min(size, 64),
            float(words.surprise[letters[:-1], letters[1:]].mean()) if size > 1 else 0.0, words.coverage(low),
            count(b"-_./:") / size, float(count(b"()[]{}<>$*%")), float(count(b"0123456789abcdefABCDEF-") == size),
            float(bool(UUID.fullmatch(value))), float(bool(SAMPLES.search(path or ""))),
            float(bool(NAMED.search(before))), float(bool(HARMLESS.search(before))),
            float(before.rstrip(b" \t\r\n\"'")[-1:] in (b"=", b":")),
            float(len(re.findall(rb"(?i)key|auth|login|secret|token|pass", before + after))),
            float(before[-1:] in (b"@", b".") or after[:1] == b"@" or b"://" in before[-12:])]


def clear_case(text: bytes, start: int, end: int) -> tuple[str, float] | None:
    """Kind and label of a candidate that can only be a secret (1) or something plain (0)."""
    value, before = text[start:end], text[max(0, start - 40):start]
    if KEY_FORMATS.fullmatch(value):
        return "key format", 1.0
    if NAMED.search(before):
        real = len(value) >= 8 and re.search(rb"\d", value) and not re.search(rb"[\s()\[\]{}<>$/]", value)
        return ("named value", 1.0) if real and not UUID.fullmatch(value) else None
    if UUID.fullmatch(value):
        return "id", 0.0
    if DIGEST.fullmatch(value) and HARMLESS.search(before):
        return "digest", 0.0
    plain = value.strip(b".,:;!?()*_- ").decode(errors="replace")
    return ("word", 0.0) if plain.isalpha() else ("number", 0.0) if plain.isdigit() else None


def labelled_findings(docs: DataFrame, words: Vocabulary, most: int = SAMPLE_FINDINGS) -> DataFrame:
    """``kind``, ``label`` and ``features`` of clear cases in all of ``docs`` (``doc_id``, ``text``, ``path``):
    of each kind up to ``most``, those with the smallest hash of document and place.  Every task
    keeps no more than that, so one pass is enough.  The same rows give the same sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[str, float], list] = {}
        for batch in batches:
            for rows, data, offsets in sliced(batch, "text"):
                ids, paths = rows.column("doc_id").to_pylist(), rows.column("path").to_pylist()
                for k, (doc_id, path) in enumerate(zip(ids, paths)):
                    text = data[offsets[k]:offsets[k + 1]].tobytes()
                    for start, end in candidates(text):
                        case = clear_case(text, start, end)
                        if case is None:
                            continue
                        turn, found = crc32(text[start:end], crc32(f"{doc_id} {start}".encode())), kept.setdefault(case, [])
                        if len(found) < most or turn < found[most - 1][0]:
                            found.append((turn, describe(text, start, end, path, words)))
                        if len(found) >= 2 * most or len(found) == most:
                            found.sort()
                            del found[most:]
        rows = [(*case, *entry) for case, found in kept.items() for entry in sorted(found)[:most]]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(
            columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.float64()))], ["kind", "label", "turn", "features"])
    found = docs.select("doc_id", "text", "path").mapInArrow(
        run, "kind string, label double, turn long, features array<double>")
    # Many tasks bring many cases of a kind: they are thinned out in groups first.
    for group in (["kind", "label", F.pmod("turn", F.lit(256))], ["kind", "label"]):
        first = Window.partitionBy(*group).orderBy("turn", "features")
        found = found.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= most).drop("_rank")
    return found.select("kind", "label", "features")


def generated_findings(spark: SparkSession, words: Vocabulary) -> DataFrame:
    """``kind``, ``label`` and ``features`` of generated secrets and look-alikes."""
    rows = []
    for kind, label, before, value in generated_lines():
        text, start = (before + value + " ").encode(), len(before.encode())
        rows += [(f"generated {kind}", label, describe(text, a, b, None, words))
                 for a, b in candidates(text) if a < start + len(value.encode()) and b > start]
    return spark.createDataFrame(rows, "kind string, label double, features array<double>")


def learn_filter(findings: DataFrame) -> list[Tree]:
    """Train the forest on ``label`` (1: a secret) and ``features``.  Both labels weigh the same, and
    so do all values of ``kind`` within a label.  With one label only, every
    candidate gets that label; without findings, none is a secret."""
    shared_dir(findings.sparkSession)
    rows = findings.checkpoint().coalesce(4)  # merged after storing, so that all tasks scan texts
    sizes = {(r.label, r.kind): r["count"] for r in rows.groupBy("label", "kind").count().collect()}
    seen = {label for label, _ in sizes}
    if len(seen) < 2:
        return [Tree([-1], [0.0], [0], [0], [seen.pop() if seen else 0.0])]
    kinds = {label: sum(1 for other, _ in sizes if other == label) for label in seen}
    weight = F.lit(0.0)
    for (label, kind), n in sizes.items():
        weight = F.when((F.col("label") == label) & F.col("kind").eqNullSafe(F.lit(kind)),
                        1000.0 / kinds[label] / n).otherwise(weight)
    return read_trees(RandomForestClassifier(
        numTrees=40, maxDepth=9, seed=3, weightCol="weight", featureSubsetStrategy="0.4").fit(
        rows.select("label", array_to_vector("features").alias("features"), weight.alias("weight"))))


def find_secrets(docs: DataFrame, words: Vocabulary, forest: list[Tree], path: str | None = None,
                 keep: tuple[str, ...] = ("doc_id",), into: str = "scan") -> DataFrame:
    """Scan every whole ``text``; ``path`` names a column with the document's path, if any.

    Returns the columns ``keep`` and a struct ``into`` (it replaces a column of that name):
    ``n_candidates``, ``secrets`` (``start`` and ``end`` in bytes of UTF-8, ``score`` and
    ``sha256``, so that a finding can be tracked without showing it; overlapping ones are
    joined) and ``clean_text``, where
    secrets are masked, or NULL if there are none.  NULL and empty texts have no candidates."""
    keep = tuple(c for c in keep if c != into)
    schema = docs.select(*keep).schema.add(into, StructType.fromDDL(FINDINGS))
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in sliced(batch, "_text"):
                yield _scanned(rows, data, offsets, words, forest, into)

    return docs.select(*keep, F.col("text").alias("_text"), where.alias("_path")).mapInArrow(run, schema)


def _scanned(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, words: Vocabulary,
             forest: list[Tree], into: str) -> pa.RecordBatch:
    texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    spans, features, owner = [], [], []
    for k, (text, path) in enumerate(zip(texts, rows.column("_path").to_pylist())):
        for span in candidates(text):
            spans.append(span)
            owner.append(k)
            features.append(describe(text, *span, path, words))
    out = [{"n_candidates": 0, "secrets": [], "clean_text": None} for _ in texts]
    scores = forest_share(forest, np.array(features)) if features else []
    for k, (start, end), score in zip(owner, spans, scores):
        out[k]["n_candidates"] += 1
        if KEY_FORMATS.fullmatch(texts[k], start, end):
            score = 1.0
        if score >= LEAST_SCORE:
            last = out[k]["secrets"][-1] if out[k]["secrets"] else None
            if last and start < last["end"]:
                last["end"], last["score"] = max(end, last["end"]), max(float(score), last["score"])
            else:
                out[k]["secrets"].append({"start": start, "end": end, "score": float(score)})
    for text, found in zip(texts, out):
        for s in found["secrets"]:
            s["sha256"] = sha256(text[s["start"]:s["end"]]).hexdigest()
        if found["secrets"]:
            cuts = [0, *[x for s in found["secrets"] for x in (s["start"], s["end"])], len(text)]
            found["clean_text"] = MASK.encode().join(
                text[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
    kind = pa.struct([
        ("n_candidates", pa.int64()),
        ("secrets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                        ("score", pa.float64()), ("sha256", pa.string())]))),
        ("clean_text", pa.string())])
    kept = [n for n in rows.schema.names if n not in ("_text", "_path")]
    return pa.RecordBatch.from_arrays([*[rows.column(n) for n in kept], pa.array(out, kind)], [*kept, into])


def learned_from(docs: DataFrame, path: str) -> tuple[Vocabulary, list[Tree]]:
    """Common words of all documents, and a forest trained on a bounded sample of each kind of
    clear case in all documents, and on generated lines."""
    words = Vocabulary.of(common_words(docs))
    texts = docs.select("doc_id", "text", F.col(path).cast("string").alias("path"))
    return words, learn_filter(labelled_findings(texts, words).unionByName(
        generated_findings(docs.sparkSession, words)))


def without_secrets(docs: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with every secret masked; all rows stay, also those with NULL or repeated ids."""
    rows = docs.select(F.struct("*").alias("row"), "text", F.col(path).alias("path"))
    found = find_secrets(rows, *learned_from(docs, path), "path", ("row",))
    text = F.coalesce("scan.clean_text", "row.text")
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Number of candidates and secrets of every document, with places and digests."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = find_secrets(docs, *learned_from(docs, "source"), "source")
    return found.select("doc_id", "scan.n_candidates",
                        F.size("scan.secrets").cast("long").alias("n_secrets"), "scan.secrets")
