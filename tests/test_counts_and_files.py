"""Count-table files, saved-count lines and reading folders of text files."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexlog.operators import saved_counts as S
from lexlog.sources.counts import read_counts, reload_count_lines, write_counts, write_summary
from lexlog.sources.text_files import read_lines


def saved_df(spark, rows):
    return spark.createDataFrame(
        [(i, kind, path, line) for i, (kind, path, line) in enumerate(rows)],
        "line_id long, kind string, file_path string, line string",
    )


C1 = ["a\t3", '"q"\t1', "b 2 x", "c", "", "\t7"]


def test_reload_defaults_per_kind(spark):
    rows = [("words", "counts/words/r/o", x) for x in C1] + [("hosts", "counts/hosts/r/o", x) for x in C1]
    got = [(r.kind, r.key, r.n) for r in reload_count_lines(saved_df(spark, rows)).orderBy("line_id").collect()]
    words = [("a", 3), ('"q"', 1), ("b", 2), ("c", 999), ("empty", 999), ("7", 999)]
    hosts = [("a", 3), ('"q"', 1), ("b", 2), ("c", 0), ("null", 0), ("7", 0)]
    assert got == [("words", k, n) for k, n in words] + [("hosts", k, n) for k, n in hosts]


def test_reload_fails_on_a_count_that_is_not_an_integer(spark):
    df = saved_df(spark, [("words", "p", "d\tx")])
    with pytest.raises(PySparkException):
        reload_count_lines(df).collect()


def test_clean_lines_rejects_and_merge(spark):
    rows = [
        ("words", "counts/words/run-1/out-0.tsv", "a\t3"),
        ("words", "counts/words/run-1/out-0.tsv", "a\t3"),  # the same file stored twice
        ("words", "counts/words/run-2/out-0.tsv", "a\t5"),
        ("words", "counts/words/run-2/out-0.tsv", "b 2 x"),
        ("words", "counts/words/run-2/out-0.tsv", "c"),
        ("words", "counts/words/run-2/out-0.tsv", "\t7"),
        ("words", "counts/words/run-2/out-0.tsv", "d\t2147483648"),
        ("hosts", "counts/hosts/run-1/out-0.tsv", "a\t1"),
    ]
    df = saved_df(spark, rows)
    rejected = sorted(r.line for r in S.rejected_lines(df).collect())
    assert rejected == sorted(["b 2 x", "c", "\t7", "d\t2147483648"])
    merged = sorted(map(tuple, S.merge_saved_counts(df).collect()))
    assert merged == [("hosts", "a", 1, 1), ("words", "a", 8, 2)]
    conflicts = sorted(map(tuple, S.saved_count_conflicts(df.where(F.col("line") != "d\t2147483648")).collect()))
    assert conflicts == [("words", "a", 2, 3, 5)]


def test_rank_keeps_separate_counts_of_a_key(spark):
    rows = [("words", "p1", "a\t3"), ("words", "p2", "a\t5"), ("words", "p2", "a\t5"), ("words", "p3", "b\t5")]
    ranked = [tuple(r) for r in S.rank_saved_counts(saved_df(spark, rows), "words", 5).collect()]
    assert ranked == [("a", 5), ("b", 5), ("a", 3)]


def test_count_table_round_trip_keeps_odd_keys(spark, tmp_path):
    # Made-up keys with the characters a saved table may hold.
    keys = ['"quoted"', "nb\xa0sp", "v\x0btab", "é", "\U0001f600", "x,y"]
    counts = spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys)], "word string, n long")
    path = str(tmp_path / "counts")
    write_counts(counts, "word", path)
    back = sorted(map(tuple, read_counts(spark, path, "words").collect()))
    assert back == sorted((k, i + 1) for i, k in enumerate(keys))
    with pytest.raises(Exception):
        write_counts(counts, "word", path)


def test_summary_file_is_one_labelled_line(spark, tmp_path):
    path = str(tmp_path / "summary")
    write_summary(spark.createDataFrame([(8,)], "n_words long"), "number of words of length 3 and 5 :", "n_words", path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in parts)
    assert text == "number of words of length 3 and 5 :\t8\n"


def test_read_lines_rules(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"\xef\xbb\xbfabc\r\n\xe9\rxy\nlast")
    with gzip.open(folder / "b.gz", "wb") as handle:
        handle.write(b"zip\n")
    (folder / "_x").write_bytes(b"hidden\n")
    (folder / ".y").write_bytes(b"hidden\n")
    lines = sorted(r.line for r in read_lines(spark, str(folder)).collect())
    assert lines == sorted(["abc", "�", "xy", "last", "zip"])


def test_keys_that_start_with_a_byte_order_mark_survive(spark, tmp_path):
    keys = ["\ufeffabc", "\ufeff\ufeff", "\ufeff", "plain"]
    for parts in (1, 4):
        counts = spark.createDataFrame([(k, 3_000_000_000 + i) for i, k in enumerate(keys)], "word string, n bigint").repartition(parts)
        path = str(tmp_path / f"marks-{parts}")
        write_counts(counts, "word", path)
        back = read_counts(spark, path, count_type="bigint")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
