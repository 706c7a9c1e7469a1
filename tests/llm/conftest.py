import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Made up for the tests: NULLs, blanks, ties, repeated texts, odd characters and a long text.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Ünïcode ñandú İstanbul K", "a b c d e f g h i j k",
    "a b c d e f g h i j k", "line one\n\nline two\n\nline two\n", "x" * 300_000,
    "Released under the MIT License. Released under the MIT\nLICENSE!",
    "the quick brown fox jumps over the lazy dog " * 4000, "\x00control\x7fcharacters\x01",
]


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Rows with NULLs in every column but the id, and columns that operators might use
    themselves."""
    rows = [(i * 7, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}",
             None if t is None else len(t), "extra", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              "size string, label int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def loose_docs(spark) -> DataFrame:
    """Made up: rows without an id, repeated rows, one id for two texts, and columns with names
    that operators use for themselves."""
    long = "the quick brown fox jumps over the lazy dog and runs far away from here "
    rows = [(None, long * 3, "a"), (None, None, None), (None, "another text that has no id at all", "b"),
            (1, long * 3, "a"), (1, long * 3, "a"), (2, "first text under this id, which is short", "b"),
            (2, "second text under the same id; they differ in most of their words", "a"), (3, "", None)]
    return spark.createDataFrame(
        [(*r, f"x{i}", i, i, i, i, i, i, i) for i, r in enumerate(rows)],
        "doc_id long, text string, source string, row string, overlap int, scan int, path int, "
        "finish int, taken_id int, entry int, words int").withColumn("n_chars", F.length("text").cast("long"))
