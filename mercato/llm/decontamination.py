"""Finding and removing benchmark passages in training documents.

All benchmark items go into one generalised suffix automaton over words.  A document's words
are streamed through it, which gives the longest benchmark passage that ends at each word; a
word is hit if it lies in a passage of at least ``window`` words, or in a whole item that is
shorter than that.  Before streaming, stretches that hold no ``window`` words in a row whose
neighbours also stand side by side in the benchmark are passed over; no match can lie there.

Automata are held by the tasks, so their size has a bound: a benchmark of more than
``PART_WORDS`` words is dealt over several automata, and documents pass through each.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.textbytes import mixed, sliced, words_of

WINDOW = 10
PART_WORDS = 100_000
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(SPAN)), T.StructField("clean_text", T.StringType())])


class PassageIndex:
    """Generalised suffix automaton of items given as word hashes.  State 0 is the root;
    a state stands for passages that end at the same places, up to ``length`` words long."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        kept = [(name, words.tolist()) for name, words in items if len(words)]
        for _, words in kept:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The items that hold each window, by the state and length of the window.
        self.owners: dict[tuple[int, int], set[str]] = defaultdict(set)
        self.sizes = sorted({min(window, len(words)) for _, words in kept})
        for name, words in kept:
            size = min(window, len(words))
            for at, (state, length) in enumerate(self.stream(words)):
                if at + 1 >= size:
                    self.owners[self.holding(state, size), size].add(name)
        pairs = [self.pairs(np.array(words, np.uint64)) for _, words in kept]
        singles = [np.array(words, np.uint64) for _, words in kept]
        self.known_pairs, self.known_words = _Seen(pairs), _Seen(singles)

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        """Hash of each word with the one before it, from the second word on."""
        return mixed(words[:-1] * np.uint64(3) + words[1:])

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for passages of ``state`` followed by ``word``; part of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def holding(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of a passage of ``state``."""
        while self.length[self.link[state]] >= size and state:
            state = self.link[state]
        return state

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest passage that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                length = 0
            yield state, length

    def runs(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words that may hold a window.  ``starts``: where texts begin."""
        if not self.sizes or not len(words):
            return
        joined = np.zeros(len(words) + 1, bool)
        joined[1:-1] = self.known_pairs.has(self.pairs(words))
        joined[starts] = False
        edge = np.diff(joined.astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1
        long = end - begin >= self.sizes[0]
        yield from zip(begin[long].tolist(), end[long].tolist())
        if self.sizes[0] == 1:
            alone = ~joined[:-1] & ~joined[1:] & self.known_words.has(words)
            yield from ((k, k + 1) for k in np.flatnonzero(alone).tolist())

    def mark(self, words: np.ndarray, starts: np.ndarray, hit: np.ndarray
             ) -> Iterator[tuple[int, set[str]]]:
        """Set ``hit`` for the words of all windows found; yield where a window ends and the
        items that hold it."""
        for begin, end in self.runs(words, starts):
            for at, (state, length) in enumerate(self.stream(words[begin:end].tolist()), begin):
                for size in self.sizes:
                    if length < size:
                        break
                    owners = self.owners.get((self.holding(state, size), size))
                    if owners:
                        hit[at + 1 - size:at + 1] = True
                        yield at, owners


class _Seen:
    """A table of bits that says which hashes may have been seen."""

    def __init__(self, hashes: list[np.ndarray]):
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.mask = np.uint64((1 << max(16, (64 * len(every)).bit_length())) - 1)
        self.bits = np.zeros(int(self.mask) + 1, bool)
        self.bits[every & self.mask] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[hashes & self.mask]


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[str, bytes], ...], window: int) -> PassageIndex:
    return PassageIndex([(name, np.frombuffer(words, np.uint64)) for name, words in items], window)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed words of items, cut into overlapping pieces that an automaton can hold."""
    for batch in batches:
        for rows, data, offsets in sliced(batch, "text"):
            words, names = words_of(data, offsets), rows.column("item").to_pylist()
            out = [(name, words.hash[at:min(at + PART_WORDS, end)].tobytes())
                   for name, first, end in zip(names, words.first[:-1].tolist(),
                                               words.first[1:].tolist())
                   for at in range(first, end, PART_WORDS // 2)
                   if at == first or end - at > PART_WORDS // 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.string()),
                 pa.array([x[1] for x in out], pa.binary())], ["item", "words"])


def benchmark_parts(benchmark: DataFrame) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items' hashed words, in parts of about ``PART_WORDS`` words each.  Rows without an
    item id or without words are left out; repeated rows count once."""
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("string").alias("item"), "text")
             .mapInArrow(_item_words, "item string, words binary").distinct())
    total = items.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = total // (8 * PART_WORDS) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        yield tuple(sorted((r["item"], bytes(r["words"])) for r in rows.collect()))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  keep: tuple[str, ...] = ("doc_id",), into: str = "overlap") -> DataFrame:
    """Compare every whole ``text`` of ``docs`` with the benchmark (``item_id``, ``text``).

    Returns the columns ``keep`` and a struct ``into`` (it replaces a column of that name):
    ``n_words``, ``n_hit``, ``items`` (sorted ids of items found), ``spans`` (hit stretches in
    words, end exclusive) and ``clean_text``, the text without them, or NULL where nothing is
    hit.  A NULL or empty text has no words.  An empty benchmark hits nothing."""
    keep = tuple(c for c in keep if c != into)
    rows = docs.select(*keep, F.col("text").alias("_text"),
                       F.lit(None).cast(OVERLAP).alias(into))
    for items in benchmark_parts(benchmark):
        rows = rows.mapInArrow(_marker(items, window, into), rows.schema)
    return rows.drop("_text")


def _marker(items: tuple[tuple[str, bytes], ...], window: int, into: str
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items, window)
        for batch in batches:
            for rows, data, offsets in sliced(batch, "_text"):
                at = rows.schema.get_field_index(into)
                marks = _overlaps(index, data, offsets, rows.column(at), rows.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(
                    [marks if k == at else rows.column(k) for k in range(rows.num_columns)],
                    schema=rows.schema)
    return run


def _overlaps(index: PassageIndex, data: np.ndarray, offsets: np.ndarray, before: pa.Array,
              kind: pa.DataType) -> pa.Array:
    words = words_of(data, offsets)
    hit = np.zeros(len(words.hash) + 1, bool)
    items: dict[int, set[str]] = defaultdict(set)
    if before.null_count < len(before):
        for text, old in enumerate(before.to_pylist()):
            for span in old["spans"] if old else ():
                hit[words.first[text] + span["start"]:words.first[text] + span["end"]] = True
            items[text].update(old["items"] if old else ())
    for at, owners in index.mark(words.hash, words.first[:-1], hit):
        items[int(np.searchsorted(words.first, at, side="right")) - 1] |= owners
    hits = np.concatenate([[0], np.cumsum(hit[:-1])])
    out = []
    for text, (first, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        n_hit, spans, clean = int(hits[end] - hits[first]), [], None
        if n_hit:
            edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:end], [0]])))
            spans = [{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()]
            cuts = [int(offsets[text])]
            for span in spans:
                cuts += [int(words.start[first + span["start"]]), int(words.end[first + span["end"] - 1])]
            cuts.append(int(offsets[text + 1]))
            clean = b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()
        out.append({"n_words": end - first, "n_hit": n_hit, "items": sorted(items.get(text, ())),
                    "spans": spans, "clean_text": clean})
    return pa.array(out, kind)


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: hit spans are cut from the text, and a document of
    which they cover more than ``most_coverage`` goes.  Other documents stay as they are.  Each
    row is judged by its text alone, so ids may be NULL or repeated."""
    marked = find_overlaps(docs.select(F.struct("*").alias("row"), "text"), benchmark, window, ("row",))
    stays = F.col("overlap.n_hit") <= most_coverage * F.col("overlap.n_words")
    text = F.coalesce("overlap.clean_text", "row.text")
    return marked.where(stays).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def benchmark_overlaps_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, benchmark = (spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
                       for t in ("documents", "benchmark"))
    found = find_overlaps(docs, benchmark)
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))
