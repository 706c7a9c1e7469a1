from pyspark.sql import functions as F

from mercato.llm import fingerprints
from mercato.llm.fingerprints import changed_paragraphs, fingerprint, likeness, with_next


def test_equal_roots_mean_equal_texts(odd_docs):
    rows = odd_docs.select(F.coalesce("text", F.lit("")).alias("t"),
                           fingerprint(F.col("text")).alias("p")).collect()
    texts, roots = {r["t"] for r in rows}, {r["p"].split(":")[0] for r in rows}
    assert len(roots) == len(texts) == len({(r["t"], r["p"]) for r in rows})


def test_branches_locate_an_edit(spark):
    lines = [f"paragraph {i} has some words of its own, number {i * i}" for i in range(40)]
    changed = lines[:17] + ["something else"] + lines[18:]
    a, b = (fingerprint(F.lit("\n".join(x))) for x in (lines, changed))
    row = spark.range(1).select(changed_paragraphs(a, b).alias("at"), likeness(a, b).alias("near"),
                                likeness(a, a).alias("same"),
                                likeness(a, fingerprint(F.lit("no such words"))).alias("far")).first()
    assert row["at"] == [17] and 0.9 < row["near"] < 1 and (row["same"], row["far"]) == (1, 0)


def test_next_row_wraps_around(spark):
    for keys in ([5], [3, 1, 2], [i * i * 1000 for i in range(9000)], [-2**62, 0, 2**62]):
        rows = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
        found = {r["k"]: r["next_v"] for r in with_next(rows, "k", ["v"], "v").collect()}
        keys = sorted(keys)
        assert found == {k: str(n) for k, n in zip(keys, keys[1:] + keys[:1])}
    assert with_next(rows.limit(0), "k", ["v"], "v").count() == 0


def test_one_huge_id_leaves_the_others_spread(spark):
    ids = spark.range(100_000).select(F.when(F.col("id") == 0, 10 ** 18).otherwise(F.col("id")).alias("id"))
    sizes = [r["count"] for r in fingerprints.even_ranges(ids, "id").groupBy("_range").count().collect()]
    assert len(sizes) > 40 and max(sizes) < 2 * fingerprints.RANGE_ROWS
