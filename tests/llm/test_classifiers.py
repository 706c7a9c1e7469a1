import random

from pyspark.sql import functions as F

from mercato.llm import languages, quality, secrets
from mercato.llm.sampling import held_out
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = languages.document_languages_at(spark, data_dir("sf0.01"))
    right = found.where("held_out").join(docs, "doc_id").where(F.length("text") > 20).agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
    assert found.count() == docs.count()


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    # Made up: letter patterns that stand in for three languages, one without a family.
    rng = random.Random(1)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    parts = {"en": ["th", "ing", "er"], "de": ["sch", "ung", "ei"], "xx": ["ña", "quo", "zz"]}
    rows = [(i, text(parts[lang]), lang) for i in range(60) for lang in parts]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = languages.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    assert {r["lang_pred"] for r in found.collect()} == set(parts)
    odd = {r["doc_id"]: r for r in languages.predict_languages(odd_docs, model).collect()}
    assert [odd[k]["lang_pred"] for k in (0, 7, 14)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and len(odd) == odd_docs.count()
    assert languages.predict_languages(no_docs, model).count() == 0
    unlearned = languages.predict_languages(odd_docs, languages.learn_languages(no_docs))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


def test_a_hundred_languages_are_learned_together(spark):
    # Made up: each language prefers its own few syllables.
    rng = random.Random(2)
    syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(400)]
    own = {f"x{k:02}": rng.sample(syllables, 12) for k in range(100)}
    rows = [(i, " ".join("".join(rng.choices(own[lang], k=2)) for _ in range(60)), lang)
            for i, lang in enumerate(sorted(own) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 1600"))
    found = languages.predict_languages(docs.where("doc_id >= 1600"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality_at(spark, folder)
    right = (found.where(held_out(F.col("doc_id"))).join(labels, "doc_id").groupBy("quality")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect())
    assert all(share > 0.95 for _, share in right)


def test_quality_of_odd_rows(odd_docs, no_docs):
    few = odd_docs.select("doc_id", F.when(F.col("doc_id") < 21, 1).otherwise(0).alias("label"))
    for labels in (few, few.withColumn("label", F.lit(1)), few.limit(0), few.withColumn("label", F.lit(None))):
        rows = quality.scored(odd_docs, quality.learn_rules(odd_docs, labels)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.measured(no_docs).count() == 0


def test_statistics_ignore_how_texts_are_batched(odd_docs):
    alone = {r["doc_id"]: r for r in quality.measured(odd_docs.repartition(12, "doc_id")).collect()}
    assert alone == {r["doc_id"]: r for r in quality.measured(odd_docs.coalesce(1)).collect()}


def made_up_secrets(spark):
    """Made-up credentials among words; none is in use anywhere."""
    rng = random.Random(4)
    hexa = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    word = lambda: "".join(rng.choices(["the", "ation", "ing", "house", "green"], k=rng.randint(1, 6)))
    rows = []
    for i in range(300):
        words = [word() for _ in range(60)]
        secret = [f'token = "{hexa(40)}"', f"password={hexa(18)}",
                  "AKIA" + "".join(rng.choices("ABCDEFGHIJ234567", k=16)), None][i % 4]
        if secret:
            words[rng.randrange(60)] = secret
        rows.append((i, " ".join(words), "a/b.py"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_finds_and_masks_secrets(spark):
    docs = made_up_secrets(spark)
    model = secrets.learned_from(docs, "source")
    found = {r["doc_id"]: r["scan"] for r in secrets.find_secrets(docs, *model, "source").collect()}
    assert all(len(s["secrets"]) == (i % 4 != 3) for i, s in found.items())
    clean = secrets.without_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == 300
    assert clean.where(F.col("text").rlike("[0-9a-f]{18}|AKIA")).count() == 0
    assert clean.where(F.col("text").contains(secrets.MASK)).count() == 225


def test_finds_secrets_that_are_rare(spark):
    # Made up: three keys among 200,000 documents; none is in use anywhere.
    key = F.concat(F.lit("AKIA"), F.upper(F.substring(F.md5(F.col("id").cast("string")), 1, 16)))
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.lit("a/b.py").alias("source"),
        F.concat(F.lit("words such as internationalization "), F.when(F.col("id").isin(5, 70_001, 150_002), key)
                 .otherwise(F.lit("and others"))).alias("text"))
    found = secrets.find_secrets(docs, *secrets.learned_from(docs, "source"), "source")
    assert {r[0] for r in found.where(F.size("scan.secrets") == 1).select("doc_id").collect()} == {5, 70_001, 150_002}


def test_training_sample_keeps_rare_labels_whole(spark):
    docs = made_up_secrets(spark).where("doc_id < 8").unionByName(spark.range(5000).selectExpr(
        "id + 1000 as doc_id", "'internationalization' as text", "'a' as source")).withColumnRenamed("source", "path")
    words = secrets.Vocabulary.of({"the": 1})
    count = {r[0]: r[1] for r in secrets.labelled_findings(docs, words, 500).groupBy("label").count().collect()}
    assert count[1.0] == 6 and count[0.0] == 500


# Made-up credentials, each with the text around it.
WHOLE_VALUES = [
    ("password: ", "hunter2x9k", ""), ("DB_PASSWORD = ", "Tr0ub4dor3", ""), ('token = "', "q8Zr.T4v.Lm2x", '"'),
    ('"', "q8Zr.T4v.Lm2x", '"'), ('password = "', "P@ssw0rd!2024#SecureX1", '"'), ("secret='", "a1 b2 c3", "'"),
    ("http://h/?password=", "h.nter2x9", "&user=bob"), ('run: "mysql --password=', "h.nter2", ' -u x"'),
    ('{"token":"', "x.7", '","b":"c"}'), ("pwd=", "pä'ss9", " and more")]


def test_values_are_candidates_as_a_whole():
    for before, value, after in WHOLE_VALUES:
        text = (before + value + after).encode()
        assert value.encode() in [text[a:b] for a, b in secrets.candidates(text)], value
    for text in (b"=" * 100_000, b'="' * 50_000, b"a=" * 50_000, b"'a:" * 30_000, b'"' * 100_000):
        assert len(secrets.candidates(text)) <= len(text)


def test_masks_values_as_a_whole(spark):
    texts = ["some words, password: hunter2x9k and more", "here DB_PASSWORD = Tr0ub4dor3 and more",
             'so password = "P@ssw0rd!2024#SecureX1" and more', "as follows: the house is green, she said: yes"]
    docs = made_up_secrets(spark).unionByName(spark.createDataFrame(
        [(1000 + i, t, "a/b.py") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    clean = {r["doc_id"]: r["text"] for r in secrets.without_secrets(docs).where("doc_id >= 1000").collect()}
    assert [clean[1000 + i] for i in range(4)] == [
        "some words, password: <secret> and more", "here DB_PASSWORD = <secret> and more",
        'so password = "<secret>" and more', texts[3]]


def test_secrets_of_odd_rows(odd_docs, no_docs):
    found = secrets.find_secrets(odd_docs, *secrets.learned_from(odd_docs, "source"), "source")
    assert found.count() == odd_docs.count()
    assert secrets.without_secrets(no_docs).count() == 0
