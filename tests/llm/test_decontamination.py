import random
import re

from mercato.llm import decontamination
from mercato.llm.decontamination import decontaminated, find_overlaps

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(text, items, window):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        parts = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in parts:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def check(docs, benchmark, window):
    items = [(r["item_id"], r["text"]) for r in benchmark.collect() if r["item_id"] is not None]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = find_overlaps(docs, benchmark, window).collect()
    assert len(rows) == len(texts)
    for r in rows:
        o = r["overlap"]
        assert (o["n_words"], o["n_hit"], o["items"]) == brute(texts[r["doc_id"]], items, window)
        assert sum(s["end"] - s["start"] for s in o["spans"]) == o["n_hit"]
        if o["n_hit"]:
            assert len(split(o["clean_text"])) == o["n_words"] - o["n_hit"]


def random_tables(spark, words, shortest):
    rng = random.Random(words)
    text = lambda n: " ".join(rng.choice("abcdefgh"[:words]) for _ in range(n))
    items = [(i, text(rng.randint(shortest, 14))) for i in range(12)] + [(3, "a b"), (None, "a"), (90, None)]
    docs = [(i, text(rng.randint(0, 60)) + rng.choice(items[:12])[1]) for i in range(150)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_matches_window_by_window_search(spark):
    check(*random_tables(spark, 2, 1), 5)
    check(*random_tables(spark, 3, 4), 6)


def test_parts_of_a_large_benchmark_add_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_WORDS", 40)
    check(*random_tables(spark, 3, 3), 6)


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame(
        [(1, "Quick brown fox jumps over the lazy dog the quick brown"), (1, "one"), (2, "")],
        "item_id long, text string")
    check(odd_docs, items, 10)
    assert find_overlaps(no_docs, items).count() == 0
    assert find_overlaps(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_removes_passages_and_keeps_clean_documents(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    rest = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, f"{rest} {passage.upper()}, end", "x"), (2, passage, "x"), (3, rest, None), (4, None, None)],
        "doc_id long, text string, overlap string")
    kept = {r["doc_id"]: r for r in decontaminated(
        docs, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()}
    assert {k: r["text"] for k, r in kept.items()} == {1: f"{rest} , end", 3: rest, 4: None}
    assert kept[1]["overlap"] == "x"
