"""Word counts, text output round trip, search and summaries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators import custom, text
from tessera.sinks.text import pair_lines, read_lines_back, write_lines


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_example(spark):
    got = {r.word: r["count"] for r in text.word_counts(lines(spark, ["a b a", "a c"])).collect()}
    assert got == {"a": 3, "b": 1, "c": 1}


def test_word_count_keeps_case_and_unicode_forms(spark):
    composed, decomposed = "café", "café"
    got = {r.word: r["count"] for r in text.word_counts(lines(spark, [f"Word word {composed} {decomposed}", "", "   "])).collect()}
    assert got == {"Word": 1, "word": 1, composed: 1, decomposed: 1, "": 1}


def test_pair_lines_round_trip_keeps_carriage_returns(spark, scratch_dir):
    counts = text.word_counts(lines(spark, ["ka ka x\r", "", "x\r"]))
    out = os.path.join(scratch_dir, "pairs")
    write_lines(pair_lines(counts), out)
    got = sorted(r.value for r in read_lines_back(spark, out).collect())
    assert got == sorted(["(ka,2)", "(x\r,2)", "(,1)"])


def test_search_and_user_predicate_agree(spark):
    df = lines(spark, ["hadoop", "spark", "hive", "Hive", ""])
    assert sorted(r.value for r in text.containing(df, "h").collect()) == ["hadoop", "hive"]
    assert sorted(r.value for r in custom.filter_with(df, custom.Contains("h")).collect()) == ["hadoop", "hive"]
    assert text.containing(df, "").count() == 5
    plain = custom.filter_with(df, lambda v: v is not None and v.startswith("h"))
    assert sorted(r.value for r in plain.collect()) == ["hadoop", "hive"]


def test_split_join_and_chars(spark):
    df = lines(spark, ["a_b", "c_d", "e_f", "ab_c", "__", ""])
    assert [r.value for r in text.split_and_join(df).collect()] == ["a,b", "c,d", "e,f", "ab,c", "", ""]
    assert [r.token for r in text.tokens(df.limit(3), "_").collect()] == ["a", "b", "c", "d", "e", "f"]
    assert [r.value for r in text.piece_chars(df.where(F.col("value") == "ab_c")).collect()] == ["a,b", "c"]


def test_generator_matches_builtin_positions(spark):
    df = lines(spark, ["a  b", "", "   ", " x y ", None])
    user = sorted(tuple(r) for r in custom.generate_with(df, custom.single_space_tokens, "pos int, token string").collect())
    builtin = sorted(tuple(r) for r in text.positioned_tokens(df).collect())
    batched = custom.generate_batches_with(df, custom.arrow_single_space_tokens, "pos int, token string")
    assert sorted(tuple(r) for r in batched.collect()) == builtin
    assert user == builtin == sorted([(0, "a"), (1, ""), (2, "b"), (0, ""), (0, ""), (1, "x"), (2, "y")])


def test_top_words_and_stats(spark):
    df = lines(spark, ["b a a", "c  ", "", "h h"])
    top = [(r.rnk, r.word, r["count"]) for r in text.top_words(text.word_counts(df), 2).collect()]
    assert top == [(1, "a", 2), (2, "h", 2)]
    stats = text.corpus_stats(df).first()
    assert (stats.lines, stats.tokens, stats.distinct_tokens, stats.matching_lines) == (4, 7, 5, 1)
    empty = text.corpus_stats(lines(spark, [])).first()
    assert (empty.lines, empty.tokens, empty.distinct_tokens, empty.matching_lines) == (0, 0, 0, 0)
