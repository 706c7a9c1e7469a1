"""Words and word hashes of whole text columns, computed on Arrow buffers.

A word is a run of ASCII digits, ASCII letters and non-ASCII characters; A-Z count as a-z.
The functions work on the UTF-8 bytes of many texts at once, so no Python object is made
for a word.  Memory is bounded by slicing batches by text size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    IS_WORD[first:last + 1] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """Word ``k`` covers bytes ``start[k]`` to ``end[k]``; text ``i`` has the words from
    ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes (a longer text stands
    alone); with each, the UTF-8 bytes of the column and the offsets of its texts in them.
    NULL counts as empty."""
    data, offsets = utf8(batch.column(column))
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), rows)
        yield (batch.slice(at, to - at), data[offsets[at]:offsets[to]],
               offsets[at:to + 1] - offsets[at])
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts."""
    plain = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = plain.buffers()
    offsets = np.frombuffer(offsets, np.int64)[plain.offset:plain.offset + len(plain) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": powers(BASE, 1 << 16), "down": powers(INVERSE, 1 << 16)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        _POWERS["up"], _POWERS["down"] = powers(BASE, size), powers(INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


def words_of(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = IS_WORD) -> Words:
    """Find and hash the words of the texts that ``offsets`` cuts out of ``data``.  Long
    data is handled in parts that end between words.  ``member`` says which bytes belong to
    words; other runs, such as lines, can be found with another table."""
    parts, at = [], 0
    while at < len(data):
        to = min(at + SLICE_BYTES, len(data))
        if to < len(data):
            gaps = np.flatnonzero(~member[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
            else:
                later = np.searchsorted(offsets, at, side="right")
                to = int(offsets[later]) if later < len(offsets) else len(data)
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        parts.append([x + at if k < 2 else x for k, x in enumerate(_part(data[at:to], cuts, member))])
        at = to
    start, end, code = (np.concatenate([p[k] for p in parts]) if parts
                        else np.zeros(0, (np.int64, np.int64, np.uint64)[k]) for k in range(3))
    return Words(start, end, code, np.searchsorted(start, offsets))


def _part(data: np.ndarray, cuts: np.ndarray, member: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = member[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return start, end, mixed((sums[end] - sums[start]) * down[start])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's begin.  A
    text of fewer words, but not none, is one run."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    left = np.repeat(words.first[1:], runs) - at
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = np.flatnonzero(left > k) if k and len(at) and left.min() <= k else slice(None)
        total[there] += words.hash[at[there] + k] * np.uint64(pow(INVERSE, k + 1, 1 << 64))
    return mixed(total), first
