import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm.spelling import follow_forms, spelling_variants, word_runs


def edits(word, letters):
    """All words one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def grouped(words, least_length=5, least_count=3, lead=2):
    """The same grouping, by trying every edit of every word."""
    n = {w: c for w, c in Counter(w for w in words if w is not None).items()
         if len(w) >= least_length and c >= least_count}
    near = {w: edits(w, set("".join(n))) & n.keys() for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= lead * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_groups_match_trying_every_edit(spark, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(6000)]
    words += [None, "", "x" * 3000, "x" * 3001] * 4 + ["aaaaa"] * 50
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(5)
    found = spelling_variants(rows).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == grouped(words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_lead_must_rule_out_circles(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), lead=1)


def test_long_chains_are_followed_to_their_end(spark):
    chain = spark.range(300).select(F.col("id").cast("string").alias("word"),
                                    (F.col("id") + 1).cast("string").alias("form"))
    assert {r.root for r in follow_forms(chain).collect()} == {"300"}


def test_words_of_odd_texts(spark, odd_docs, loose_docs):
    texts = spark.createDataFrame([(1, "Ünïcode ÄB-c, naïve2you ÿ×x Ωmega STRASSE"), (2, None), (3, "")],
                                  "doc_id long, text string")
    assert [r.word for r in word_runs(texts).collect()] == [
        "Ünïcode", "Äb", "c", "naïve", "you", "ÿ×x", "mega", "strasse"]
    for docs in (odd_docs, loose_docs):
        assert spelling_variants(word_runs(docs)).count() > 0
