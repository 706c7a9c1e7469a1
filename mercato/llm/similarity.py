"""Documents that share most of their word n-grams: a Jaccard similarity join.

1. Texts with the same set of n-grams become one entry with a count of copies.
2. Each entry gets a MinHash signature.  Entries that agree on a band of it are candidates.
3. Candidates are compared value by value, 32 at a time.  After each step, pairs drop out
   whose posterior probability of reaching the threshold is below ``TOLERANCE``.
4. What is left forms candidate classes; in these, n-gram sets are compared exactly.

Steps 3 and 4 work on blocks of at most a few hundred entries, so a large group of near
copies becomes many small tasks.  Blocks return one row per entry, never pairs.

Counting every link (``similar_documents``) takes work that grows with the square of a group of
different near copies.  Finding the groups alone (``similar_classes``) doesn't: entries are first
compared with one representative, and from then on only with entries that aren't joined to them yet.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from mercato.llm.textbytes import mixed, powers, sliced, windows, words_of
from mercato.operators.graph import connected_components
from mercato.session import shared_dir, stored

NGRAM = 5
THRESHOLD = 0.8
# 20 bands of 4 values miss a pair of similarity 0.8 with probability 3e-5.
BANDS, BAND_ROWS, VALUES, STEP = 20, 4, 128, 32
TOLERANCE = 1e-5
BLOCK_ENTRIES = 512
BLOCK_NGRAMS = 1_000_000
SIGNED = ["doc_id", "same", "signature", "bands"]

_MULTIPLY = (mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ADD = (mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(977)) >> np.uint64(32)).astype(np.uint32)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted different n-gram hashes of each text.  A text of fewer words is one n-gram."""
    grams, first = windows(words_of(data, offsets), n)
    return [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per set; sets must not be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), VALUES), np.uint32)
    for k in range(VALUES):
        spread = values * _MULTIPLY[k] + _ADD[k]
        spread ^= spread >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(spread * np.uint32(0x2C1B3C6D), first)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per row and band."""
    bands = signature[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = (mixed(bands + np.uint64(1)) * powers(0x9E3779B97F4A7C15, BAND_ROWS + 1)[1:]).sum(axis=2)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def least_matches(values: int, threshold: float, tolerance: float) -> int:
    """The smallest number of equal values, out of ``values``, at which a similarity of
    ``threshold`` or more keeps a posterior probability of ``tolerance`` (flat prior)."""
    total, n = 0.0, values + 1
    for matches in range(values + 1):
        total += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return values


def _signed(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in sliced(batch, "text"):
                sets = ngram_sets(data, offsets, n)
                full = pa.array([len(s) > 0 for s in sets])
                blank = rows.filter(pc.invert(full)).column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [blank, *[pa.nulls(len(blank), kind) for kind in (
                        pa.string(), pa.binary(), pa.list_(pa.int64()))]], SIGNED)
                rows, sets = rows.filter(full), [s for s in sets if len(s)]
                if not sets:
                    continue
                signature = signatures(sets)
                low = [int(s.sum(dtype=np.uint64)) for s in sets]
                high = [int(mixed(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.array([f"{a:016x}{b:016x}{len(s):x}" for a, b, s in zip(low, high, sets)]),
                    pa.array([r.tobytes() for r in signature.astype(np.uint16)], pa.binary()),
                    pa.array([r.tolist() for r in band_keys(signature).view(np.int64)],
                             pa.list_(pa.int64()))], SIGNED)
    return run


def _blocks(rows: DataFrame, group: str, count: int | str) -> DataFrame:
    """Deal each group over ``count`` parts and send every row to the blocks, pairs of parts,
    that hold its part.  Columns added: ``_i``, ``_j`` and ``_part``."""
    part = F.pmod(F.xxhash64("entry", group), F.col(count))
    return (rows.withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)))
            .withColumn("_i", F.least("_part", "_other")).withColumn("_j", F.greatest("_part", "_other")))


def _by_block(rows: DataFrame, group: str) -> GroupedData:
    """Rows by block.  The key is one value: rows that already lie together by ``group`` would
    otherwise stay there, and all blocks of a large group would fall to one task."""
    return rows.groupBy(F.struct(group, "_i", "_j").alias("_block"))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _comparable(table: pa.Table) -> np.ndarray:
    """Which pairs of rows belong to this block: all pairs of one part, or those across two.  Rows
    that a column ``joined`` gives the same value are linked already."""
    part = _column(table, "_part")
    if _column(table, "_i")[0] == _column(table, "_j")[0]:
        pairs = np.triu(np.ones((len(part), len(part)), bool), 1)
    else:
        pairs = part[:, None] < part[None, :]
    if "joined" in table.column_names:
        joined = _column(table, "joined")
        pairs &= joined[:, None] != joined[None, :]
    return pairs


def _joined(entry: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest entry that each one is linked to through the pairs ``a``, ``b``."""
    least = entry.copy()
    while len(a):
        both = np.minimum(least[a], least[b])
        before = least.copy()
        np.minimum.at(least, a, both)
        np.minimum.at(least, b, both)
        if (least == before).all():
            break
    return least


def _needed(threshold: float) -> list[tuple[int, int]]:
    """After how many values a pair needs how many equal ones to stay."""
    return [(k, least_matches(k, threshold, TOLERANCE)) for k in range(STEP, VALUES + 1, STEP)]


def _candidates(threshold: float):
    needed = _needed(threshold)

    def run(table: pa.Table) -> pa.Table:
        entry = _column(table, "entry")
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()),
                                  np.uint16).reshape(len(entry), VALUES)
        a, b = np.nonzero(_comparable(table))
        matches = np.zeros(len(a), np.int16)
        for end, least in needed:
            for k in range(end - STEP, end):
                value = np.ascontiguousarray(signature[:, k])
                matches += value[a] == value[b]
            alive = matches >= least
            a, b, matches = a[alive], b[alive], matches[alive]
        linked = np.unique(np.concatenate([a, b]))
        return pa.table({"entry": entry[linked], "root": _joined(entry, a, b)[linked]})
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in sliced(batch, "text"):
                sets = ngram_sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("entry"), rows.column("component"), rows.column("copies"),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["entry", "component", "copies", "size", "grams"])
    return run


def _verified(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        entry, copies, size = (_column(table, c) for c in ("entry", "copies", "size"))
        grams = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.uint64)
        _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(entry)), size)
        shared = times[gram] > 1
        order = np.argsort(gram[shared], kind="stable")
        gram, row = gram[shared][order], row[shared][order]
        _, gram = np.unique(gram, return_inverse=True)
        common = np.zeros((len(entry), len(entry)), np.float32)
        for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            part = slice(*np.searchsorted(gram, [at, at + 4096]))
            holds = np.zeros((len(entry), 4096), np.float32)
            holds[row[part], gram[part] - at] = 1
            common += holds @ holds.T
        common = common.astype(np.float64)
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
        linked &= _comparable(table)
        a, b = np.nonzero(linked)
        links = linked @ copies + copies @ linked
        return pa.table({"entry": entry, "root": _joined(entry, a, b), "links": links.astype(np.int64)})
    return run


def _signed_texts(texts: DataFrame, n: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all texts; entries, one for each set of n-grams, with their copies; and the
    signature of each entry."""
    signed = texts.mapInArrow(_signed(n), "doc_id long, same string, signature binary, "
                                          "bands array<long>").checkpoint()
    copies = (signed.where("same IS NOT NULL").groupBy("same")
              .agg(F.min("doc_id").alias("entry"), F.count("*").alias("copies")).checkpoint())
    entries = signed.join(copies, (signed["doc_id"] == copies["entry"]) & (signed["same"] == copies["same"]),
                          "left_semi").dropDuplicates(["doc_id", "same"])
    return signed, copies, entries


def _band_members(entries: DataFrame) -> DataFrame:
    """Buckets of entries that agree on a band: ``band``, ``entry`` and the bucket's size ``_n``.
    Of buckets with the same members, one is enough."""
    keys = entries.select(F.col("doc_id").alias("entry"), F.explode("bands").alias("band"))
    buckets = (keys.groupBy("band").agg(F.count("*").alias("_n"), F.min("entry").alias("_least"),
                                        F.expr("bit_xor(xxhash64(entry))").alias("_members"))
               .where("_n > 1").groupBy("_n", "_least", "_members").agg(F.min("band").alias("band")))
    return keys.join(buckets.select("band", "_n"), "band")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """Group documents whose sets of word ``n``-grams have a Jaccard similarity of
    ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``class_id`` (the smallest id that it is linked to, directly or
    through others; its own if there are no links) and ``n_links``, the number of other
    documents that reach the threshold with it, copies included.  A text without words (NULL,
    empty) is similar to none.

    Ids should be unique.  A repeated row is one more copy; different texts under one id are
    linked with each other.  A row without an id is only linked to rows with the same n-grams."""
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed, copies, entries = _signed_texts(texts, n)
    members = _band_members(entries).withColumn("_parts", F.ceil(F.col("_n") / BLOCK_ENTRIES))
    members = members.join(entries.select(F.col("doc_id").alias("entry"), "signature"), "entry")
    compared = _blocks(members, "band", "_parts").select("band", "_i", "_j", "_part", "entry", "signature")
    candidates = _by_block(compared, "band").applyInArrow(_candidates(threshold), "entry long, root long")
    classes = connected_components(stored(candidates, "candidates"), "entry", "root")

    sets = (texts.withColumnRenamed("doc_id", "entry").join(classes, "entry")
            .join(copies.select("entry", "copies"), "entry")
            .mapInArrow(_sets(n), "entry long, component long, copies long, size long, grams binary")
            .checkpoint())
    parts = sets.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ENTRIES),
        F.ceil(F.sum("size") / BLOCK_NGRAMS)).alias("_parts"))
    blocks = _blocks(sets.join(parts, "component"), "component", "_parts").drop("_other", "_parts")
    checked = (_by_block(blocks, "component")
               .applyInArrow(_verified(threshold), "entry long, root long, links long").checkpoint())
    linked = connected_components(checked, "entry", "root").join(
        checked.groupBy("entry").agg(F.sum("links").alias("links")), "entry")

    found = copies.join(linked, "entry", "left").select(
        "same", F.coalesce("component", "entry").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "same").join(found, "same").select(
        "doc_id", "class_id", F.col("n_links").cast("long").alias("n_links"))
    return found.union(signed.where("same IS NULL").select("doc_id", "doc_id", F.lit(0).cast("long")))


def _near(threshold: float):
    """Keep pairs of signatures that may reach the threshold."""
    needed = _needed(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                          .reshape(batch.num_rows, VALUES) for c in ("signature", "_signature"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for end, least in needed:
                step = slice(end - STEP, end)
                matches[alive] += (one[alive, step] == other[alive, step]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["entry", "root"]).take(pa.array(alive))
    return run


def _similar(threshold: float):
    """Keep pairs of n-gram sets that reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("grams"), batch.column("_grams")):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(common >= threshold * (len(one) + len(other) - common) - 1e-9)
            yield batch.select(["entry", "root"]).filter(pa.array(linked, pa.bool_()))
    return run


def _open_blocks(rows: DataFrame, group: str, share: Column) -> DataFrame:
    """Blocks of each group for the pairs that ``joined`` doesn't link yet.  ``share`` is how much of a
    block a row fills.  In a large group, the rows of its largest joined part meet only the others, never
    each other; a group that is joined as a whole has no blocks."""
    parts = (rows.groupBy(group, "joined").agg(F.sum(share).alias("_share"))
             .groupBy(group).agg(F.sum("_share").alias("_all"), F.max("_share").alias("_most"), F.count("*").alias("_n"),
                                 F.max(F.struct("_share", "joined"))["joined"].alias("_main"))
             .where("_n > 1").withColumns({
                 "_rest": F.when(F.col("_all") <= 1, 1).otherwise(F.ceil(F.col("_all") - F.col("_most") + 1e-6)),
                 "_mains": F.when(F.col("_all") <= 1, 0).otherwise(F.ceil("_most"))}))
    main = (F.col("joined") == F.col("_main")) & (F.col("_mains") > 0)
    spread = F.xxhash64("entry", group)
    return (rows.join(parts.select(group, "_main", "_rest", "_mains"), group)
            .withColumn("_part", F.when(main, F.col("_rest") + F.pmod(spread, F.greatest("_mains", F.lit(1))))
                        .otherwise(F.pmod(spread, F.col("_rest"))))
            .withColumn("_other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.when(main, F.col("_rest")).otherwise(F.col("_rest") + F.col("_mains")) - 1)))
            .withColumn("_i", F.least("_part", "_other")).withColumn("_j", F.greatest("_part", "_other"))
            .drop("_other", "_main", "_rest", "_mains"))


def similar_classes(docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """``doc_id`` and ``class_id`` as :func:`similar_documents` returns them, without counting links.

    1. In each bucket of candidates, the entry that shares most buckets with others represents
       the rest.  Each entry is compared with its representatives, and links join entries.
    2. Pairs of candidates that aren't joined by then are compared in blocks.

    A group whose members resemble its representatives thus takes work in proportion to its size."""
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed, copies, entries = _signed_texts(texts, n)
    signatures_of = entries.select(F.col("doc_id").alias("entry"), "signature")
    members = stored(_band_members(entries), "members")

    central = members.groupBy("entry").agg(F.sum("_n").alias("_near"))
    heads = (members.join(central, "entry").groupBy("band")
             .agg(F.max(F.struct("_near", "entry"))["entry"].alias("root")))
    pairs = members.join(heads, "band").where("entry <> root").select("entry", "root").distinct()
    near = stored(pairs.join(signatures_of, "entry")
                  .join(signatures_of.toDF("root", "_signature"), "root")
                  .mapInArrow(_near(threshold), "entry long, root long"), "near")
    grams = _grams_of(texts, near.select("entry").union(near.select("root")), n)
    stars = (near.join(grams.select("entry", "grams"), "entry")
             .join(grams.select(F.col("entry").alias("root"), F.col("grams").alias("_grams")), "root")
             .mapInArrow(_similar(threshold), "entry long, root long"))
    stars = stored(stars.distinct(), "stars")
    stars = stars.union(stars.select("root", "root").distinct())
    joined = connected_components(stars, "entry", "root").withColumnRenamed("component", "joined")

    def with_joined(rows: DataFrame) -> DataFrame:
        return rows.join(joined, "entry", "left").withColumn("joined", F.coalesce("joined", "entry"))

    unsettled = _open_blocks(with_joined(members.select("band", "entry")), "band", F.lit(1 / BLOCK_ENTRIES))
    candidates = (_by_block(unsettled.join(signatures_of, "entry"), "band")
                  .applyInArrow(_candidates(threshold), "entry long, root long"))
    classes = connected_components(stored(candidates, "candidates"), "entry", "root")
    sets = with_joined(_grams_of(texts, classes.select("entry"), n).join(classes, "entry"))
    blocks = _open_blocks(sets, "component", F.greatest(F.lit(1 / BLOCK_ENTRIES), F.col("size") / BLOCK_NGRAMS))
    others = (_by_block(blocks.withColumn("copies", F.lit(1).cast("long")), "component")
              .applyInArrow(_verified(threshold), "entry long, root long, links long"))
    links = stored(stars.union(others.where("links > 0").select("entry", "root")), "links")
    found = copies.join(connected_components(links, "entry", "root"), "entry", "left").select(
        "same", F.coalesce("component", "entry").alias("class_id"))
    return (signed.select("doc_id", "same").join(found, "same").select("doc_id", "class_id")
            .union(signed.where("same IS NULL").select("doc_id", "doc_id")))


def _grams_of(texts: DataFrame, entries: DataFrame, n: int) -> DataFrame:
    """``entry``, ``size`` and ``grams``, the n-gram set, of the given entries."""
    wanted = texts.withColumnRenamed("doc_id", "entry").join(entries.distinct(), "entry", "left_semi")
    return stored(wanted.withColumns({"component": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")})
                  .mapInArrow(_sets(n), "entry long, component long, copies long, size long, grams binary")
                  .select("entry", "size", "grams").where("size > 0").dropDuplicates(["entry", "grams"]), "grams")


def one_per_class(docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """``docs`` with the first document, by id, of each group of similar ones.  Rows that share
    an id stay or go together; those without an id stay."""
    others = similar_documents(docs, threshold, n).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def similar_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents, and the links of each document."""
    return similar_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")))
