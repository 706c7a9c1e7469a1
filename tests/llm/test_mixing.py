import re

import pytest

from mercato.llm.mixing import fair_schedule, first_beyond, mixed_documents, source_targets


def shared_out(sizes, weights, share, repeats):
    """Plain resharing: cap, then split the excess by weight until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = repeats * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, "d": 3, None: 700}, {"a": 5}, {"a": 0, "b": 9, "c": 0},
    {f"s{i:02}": (i * 37) % 101 for i in range(30)}])
def test_targets_match_plain_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert found == pytest.approx(shared_out(sizes, (5, 2, 1), 1.5, 2))


def test_every_source_comes_near_its_target(spark):
    rows = [(i, "w " * (1 + i * i % 13), "big" if i % 3 else f"s{i % 4}") for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedule = fair_schedule(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target = {}, {}
    for r in schedule:
        name = source[r["doc_id"]]
        taken[name] = taken.get(name, 0) + r["size"] * len(r["finish"])
        target[name] = r["target"]
        assert len(r["finish"]) <= 2
    assert len(schedule) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 7 for s in taken)
    assert sorted(schedule) == sorted(fair_schedule(docs.repartition(5)).collect())


@pytest.mark.parametrize("budget", [0, 3, 250, 1000, 49_994, 10**9])
def test_cut_matches_counting_one_by_one(spark, budget):
    sizes = [(i * 31) % 11 for i in range(10_000)]
    copies = spark.range(10_000, numPartitions=9).selectExpr("id AS place", "(id * 31) % 11 AS size")
    total, end = 0, None
    for place, size in enumerate(sizes):
        if total + size / 2 > budget:
            end = place
            break
        total += size
    assert first_beyond(copies, spark.createDataFrame([(float(budget),)], "_budget double")).first()[0] == end


def test_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in fair_schedule(odd_docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert {k: r["size"] for k, r in found.items()} == {
        k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in texts.items()}
    assert fair_schedule(no_docs).count() == 0


def test_mix_keeps_columns_and_repeats(odd_docs):
    schedule = fair_schedule(odd_docs)
    mix = mixed_documents(odd_docs, schedule)
    assert mix.columns == odd_docs.columns
    assert mix.count() == sum(len(r["finish"]) for r in schedule.collect())
