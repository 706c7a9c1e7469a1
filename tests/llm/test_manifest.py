from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm import manifest
from mercato.llm.manifest import folded_root, merkle_manifest, record_digest


def hashed(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, fan=16):
    """Top of a tree and each leaf's siblings, level by level, one node at a time."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // fan * fan:][:fan]
            proofs[leaf].append(("".join(run[:place % fan]), "".join(run[place % fan + 1:])))
        nodes = [hashed("".join(nodes[i:i + fan])) for i in range(0, len(nodes), fan)]
        at = [place // fan for place in at]
    return nodes[0], proofs


def plain_manifest(records):
    sources = sorted({r[0] for r in records}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in records if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
              for s in sources]
    trees = [tree([r[2] for r in g]) for g in groups]
    root, above = tree([top for top, _ in trees])
    return sorted((repr((r[1], s, r[2], top, root, proof + up)))
                  for s, g, (top, proofs), up in zip(sources, groups, trees, above)
                  for r, proof in zip(g, proofs))


@pytest.mark.parametrize("sizes", [
    {None: 1}, {"a": 5000, None: 17, "é": 1, "Z": 16, "b": 257}, {"a": 4096, "b": 4097, "c": 2},
    {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_manifest_matches_a_tree_built_node_by_node(spark, sizes):
    records = [(s, None if i == 3 else i * 5 - 9, hashed(f"{s}{i // 2}")) for s, n in sizes.items() for i in range(n)]
    rows = spark.createDataFrame(records, "source string, doc_id long, leaf string").repartition(7)
    found = merkle_manifest(rows)
    assert sorted(repr((r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]))
                  for r in found.collect()) == plain_manifest(records)
    assert found.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert found.where(folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_many_levels(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    records = [("a" if i % 3 else "b", i, hashed(str(i))) for i in range(5000)]
    rows = spark.createDataFrame(records, "source string, doc_id long, leaf string")
    found = merkle_manifest(rows)
    assert sorted(repr((r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]))
                  for r in found.collect()) == plain_manifest(records)


def test_records_of_odd_documents(spark, odd_docs, loose_docs, no_docs):
    row = spark.createDataFrame([(12, None, "é:x", "")], "doc_id long, lang string, text string, source string")
    leaf = row.select(record_digest("doc_id", "lang", "text", "source")).first()[0]
    assert leaf == hashed("2:12-4:é:x0:")
    for docs in (odd_docs, loose_docs, no_docs):
        rows = docs.withColumn("leaf", record_digest("doc_id", "source", "n_chars", "text"))
        found = merkle_manifest(rows)
        assert found.count() == docs.count()
        assert found.select("root").distinct().count() <= 1
