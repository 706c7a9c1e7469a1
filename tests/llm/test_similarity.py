import random
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from mercato.llm import similarity
from mercato.llm.similarity import one_per_class, similar_classes, similar_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts, n=5, threshold=0.8):
    """Compare all pairs; classes by following links."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    links = {a: [b for b in sets if a != b and sets[a] and
                 len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])] for a in sets}
    out = {}
    for key in sorted(sets):
        if key not in out:
            todo = [key]
            while todo:
                at = todo.pop()
                if at not in out:
                    out[at] = (key, len(links[at]))
                    todo += links[at]
    return out


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = similar_documents(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == brute(texts)
    assert len(rows) == len(texts)
    assert sorted(similar_classes(docs).collect()) == sorted((r["doc_id"], r["class_id"]) for r in rows)


def copies(seed, groups, size, words, edits):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(words)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randint(0, edits)):
                text[rng.randrange(words)] = word()
            texts.append(" ".join(text))
    return texts


def test_matches_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ENTRIES", 20)
    texts = copies(1, 1, 90, 120, 6) + copies(2, 15, 4, 60, 3) + copies(3, 40, 1, 30, 0) * 2
    check(spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert similar_documents(no_docs).count() == 0


def test_keeps_one_of_each_class(odd_docs):
    kept = one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 1


def test_loose_ids(loose_docs):
    found = sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in similar_documents(loose_docs).collect())
    # The text that stands under id 1 twice also has a copy without an id.
    assert found == [(0, 0, 0), (0, 0, 0), (0, 1, 2), (1, 1, 2), (1, 1, 2), (2, 2, 0), (2, 2, 0), (3, 3, 0)]
    assert one_per_class(loose_docs).count() == loose_docs.count()


def test_joined_rows_meet_only_the_others(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ENTRIES", 10)
    rows = spark.range(1000).selectExpr("id AS entry", "1L AS band", "IF(id < 985, 0L, id) AS joined")
    blocks = similarity._open_blocks(rows, "band", F.lit(1 / 10)).collect()
    # 985 rows go to the two parts that the other 15 fill, not to each other's 99.
    assert len(blocks) < 985 * 2 + 15 * 102
    met = {}
    for r in blocks:
        met.setdefault((r["_i"], r["_j"]), set()).add(r["entry"])
    for other in range(985, 1000):
        assert set().union(*(m for m in met.values() if other in m)) == set(range(1000))
    assert similarity._open_blocks(rows.where("joined = 0"), "band", F.lit(1 / 10)).isEmpty()


def test_blocks_of_one_group_spread_over_tasks(spark):
    rows = spark.range(200).select(F.col("id").alias("entry"), F.lit(1).alias("component"),
                                   F.lit(6).alias("count"))

    def task(_: pa.Table) -> pa.Table:
        return pa.table({"task": [TaskContext.get().partitionId()]})

    together = rows.repartition(8, "component")
    blocks = similarity._by_block(similarity._blocks(together, "component", "count"), "component")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = [r["task"] for r in blocks.applyInArrow(task, "task long").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) == 21 and len(set(tasks)) > 3
