"""Word operators on small hand-made corpora: tokenizing, counting, ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexlog.operators import words as W
from lexlog.operators.ranking import top_k
from lexlog.plans import jobs
from lexlog.sources.counts import summary_line


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_path string, line string")


T1 = ["the quick brown fox", "the  lazy\tdog", "", "The fox, the dog.", "été año né"]


def test_top_words_case_punctuation_and_ties(spark):
    rows = [tuple(r) for r in jobs.top_words(lines_df(spark, T1)).collect()]
    assert rows == [
        ("the", 3), ("The", 1), ("año", 1), ("brown", 1), ("dog", 1), ("dog.", 1), ("fox", 1),
        ("fox,", 1), ("lazy", 1), ("né", 1), ("quick", 1), ("été", 1),
    ]


def test_words_of_length_counts_distinct_bytes(spark):
    result = jobs.words_of_length(lines_df(spark, T1))
    assert result.collect()[0]["n_words"] == 8
    line = summary_line(result, jobs.LENGTH_SUMMARY_LABEL, "n_words").collect()[0][0]
    assert line == "number of words of length 3 and 5 :\t8"


def test_separators_are_exactly_five(spark):
    words = W.tokenize(lines_df(spark, ["a\x0bb c\xa0d e\x0cf", None, "  ", "\r\nx\ty\r"]))
    assert sorted(r.word for r in words.collect()) == sorted(["a\x0bb", "c\xa0d", "e", "f", "x", "y"])


def test_empty_input(spark):
    empty = lines_df(spark, [])
    assert jobs.top_words(empty).count() == 0
    assert [tuple(r) for r in jobs.words_of_length(empty).collect()] == [(0,)]


def test_ties_break_in_utf16_order(spark):
    rows = [r.word for r in jobs.top_words(lines_df(spark, ["～ \U0001f600 z"])).collect()]
    assert rows == ["z", "\U0001f600", "～"]


def test_cut_off_is_not_extended(spark):
    text = " ".join(f"w{i:03d}" for i in range(102)) + " w101"
    rows = [tuple(r) for r in jobs.top_words(lines_df(spark, [text])).collect()]
    assert len(rows) == 100
    assert rows[0] == ("w101", 2)
    assert [w for w, _ in rows[1:]] == [f"w{i:03d}" for i in range(99)]


def test_top_k_is_prefix_of_larger_top_k(spark):
    counts = W.word_counts(W.tokenize(lines_df(spark, T1 * 3 + ["a b c a b a"])))
    five = [tuple(r) for r in top_k(counts, "word", 5).collect()]
    six = [tuple(r) for r in top_k(counts, "word", 6).collect()]
    assert six[:5] == five


def test_counts_sum_to_tokens_and_partitioning_does_not_matter(spark):
    df = lines_df(spark, T1 * 7)
    counts = W.word_counts(W.tokenize(df))
    assert counts.agg(F.sum("n")).first()[0] == W.tokenize(df).count()
    again = W.word_counts(W.tokenize(df.repartition(5)))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, again.collect()))


def test_positions_are_one_based_per_line(spark):
    df = spark.createDataFrame([(1, "  a  b "), (2, None), (3, "c")], "line_id long, line string")
    rows = sorted(tuple(r) for r in W.tokenize_with_position(df, keep=["line_id"]).collect())
    assert rows == [(1, 1, "a"), (1, 2, "b"), (3, 1, "c")]


def test_bigrams_stay_within_lines(spark):
    pairs = W.bigram_counts(lines_df(spark, ["a b a b", "b c", "z", None, ""]))
    assert sorted(map(tuple, pairs.collect())) == [("a", "b", 2), ("b", "a", 1), ("b", "c", 1)]


def test_document_stats_and_repeated_lines(spark):
    df = docs_df(
        spark,
        [("d1", "hello world"), ("d1", None), ("d1", "hello"), ("d2", "hello world"), ("d2", "  "), ("d3", None)],
    )
    stats = {r.doc_path: tuple(r)[1:] for r in W.document_stats(df).collect()}
    assert stats == {"d1": (3, 1, 3, 2, 16), "d2": (2, 0, 2, 2, 13), "d3": (1, 1, 0, 0, 0)}
    repeated = [tuple(r) for r in W.repeated_lines(df).collect()]
    assert repeated == [("hello world", 2, 2)]


def test_word_document_frequency(spark):
    df = docs_df(spark, [("d1", "x x y"), ("d2", "x")])
    rows = sorted(map(tuple, W.word_document_frequency(df).collect()))
    assert rows == [("x", 2, 3), ("y", 1, 1)]


@pytest.mark.parametrize("word,length", [("été", 5), ("né", 3), ("año", 4), ("字", 3), ("\U0001f600", 4)])
def test_byte_length(spark, word, length):
    df = spark.createDataFrame([(word,)], "word string")
    assert W.filter_by_length(df, [length]).count() == 1
