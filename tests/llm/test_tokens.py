import os

from mercato.llm.tokens import VOCABULARY, context_limits, encoding, token_count, token_lengths

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


def test_limits_match_counting_by_hand(spark):
    lengths = [0, 3, 3, 5, 9, 9, 9, 40]
    rows = context_limits(spark.createDataFrame([(n,) for n in [*lengths, None]], "tokens long")).collect()
    assert [r["limit"] for r in sorted(rows)] == sorted(set(lengths))
    for r in rows:
        fit = sum(n <= r["limit"] for n in lengths)
        assert (r["n_docs"], r["n_longer"], r["kept_tokens"], r["all_tokens"], r["quantile"]) == (
            lengths.count(r["limit"]), len(lengths) - fit, sum(min(n, r["limit"]) for n in lengths),
            sum(lengths), fit / len(lengths))


def test_long_white_space_counts_as_the_tokenizer_would():
    encoder = encoding(RANKS)
    for space in (" " * 2500, "\n" * 2600, " \n" * 1500):
        for text in (f"a{space}b c", f"{space}b", f"a{space}", f"a.{space}\n{space}12"):
            assert token_count(encoder, text) == len(encoder.encode_ordinary(text))
    assert token_count(encoder, "a" + " " * 3_000_000 + "b") > 0


def test_odd_rows(odd_docs, no_docs):
    counts = {r["doc_id"]: r["tokens"] for r in token_lengths(odd_docs, RANKS).collect()}
    encoder = encoding(RANKS)
    assert counts == {r["doc_id"]: len(encoder.encode_ordinary(r["text"] or "")) for r in odd_docs.collect()}
    assert context_limits(token_lengths(no_docs, RANKS)).count() == 0
