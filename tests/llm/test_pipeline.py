from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import quality
from tests.conftest import data_dir


def test_stages_build_on_each_other(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == docs.columns
    kept = mix.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mix.where(F.col("n_chars") != F.length("text")).count() == 0


def test_stages_take_an_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and result.count() == 0


def test_stages_take_loose_ids_and_clashing_names(spark, loose_docs):
    folder = data_dir("sf0.001")
    rows = sorted(loose_docs.collect(), key=str)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, loose_docs, folder)
        assert result.columns == loose_docs.columns
        if name in ("benchmarks", "secrets"):
            assert sorted(result.collect(), key=str) == rows
        if name == "mix":
            assert {r["row"] for r in result.collect()} <= {r["row"] for r in rows}


def test_documents_without_labels_or_ids_stay(spark, loose_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(loose_docs, labels, least=0.5).count() == loose_docs.count()
