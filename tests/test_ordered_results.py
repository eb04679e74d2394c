"""Numbering, running sums, the search index and look-alike names against plain Python."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexlog.operators.lookalikes import one_edit_pairs
from lexlog.operators.running import numbered, running_sums
from lexlog.operators import search_index
from lexlog.operators.search_index import look_up, read_index, word_postings, write_index
from lexlog.operators.sessions import peak_sessions
from lexlog.plans import jobs
from lexlog.plans.counts import save_ordered_counts


def saved_lines(folder) -> list[str]:
    """Lines of a saved table in the order of its files' names."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for f in parts for line in open(os.path.join(folder, f), encoding="utf-8").read().split("\n")[:-1]]


# In UTF-16 order the emoji (a surrogate pair) comes before the last two, in UTF-8 order after them.
KEYS = ["Z", "Zz", "a", "a.b", "é", "퟿", "\U0001f600", "\U0001f601", "", "～"]


def test_saved_count_tables_are_in_key_order_within_and_across_files(spark, tmp_path):
    words = [w for i, w in enumerate(random.Random(1).sample(KEYS, len(KEYS))) for _ in range(i + 1)]
    (tmp_path / "corpus.txt").write_text("\n".join(words), encoding="utf-8")
    jobs.run_top_words(spark, str(tmp_path / "corpus.txt"), str(tmp_path / "words"), str(tmp_path / "top"))
    assert [line.split("\t")[0] for line in saved_lines(tmp_path / "words")] == KEYS
    (tmp_path / "log.txt").write_text("\n".join(f"{w} - -" for w in words), encoding="utf-8")
    jobs.run_top_domains(spark, str(tmp_path / "log.txt"), str(tmp_path / "hosts"), str(tmp_path / "top-hosts"))
    assert [line.split("\t")[0] for line in saved_lines(tmp_path / "hosts")] == KEYS


def test_ordered_counts_are_numbered_without_gaps_and_saved_once(spark, tmp_path):
    counts = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "word string, n long").repartition(4)
    path = str(tmp_path / "counts")
    rows = save_ordered_counts(counts, "word", path).collect()
    assert sorted((r.position, r.key) for r in rows) == list(enumerate(KEYS, 1))
    assert saved_lines(path) == [f"{k}\t{i}" for i, k in enumerate(KEYS)]
    with pytest.raises(PySparkException):
        save_ordered_counts(counts, "word", path)


def test_numbers_and_running_sums_equal_a_loop(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", None, "b"]), rng.randrange(50), i, rng.randrange(-3, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "site string, size int, id int, n long")
    expected, sums = {}, {}
    for site, _, i, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        expected[i] = sums[site] = sums.get(site, 0) + n
    found = running_sums(df, ["site"], [F.col("size"), F.col("id")], {"total": "n"})
    assert found.columns == ["site", "size", "id", "n", "total"]
    assert {r.id: r.total for r in found.collect()} == expected
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    places = numbered(df, [F.desc("size"), F.col("id")]).collect()
    assert {r.id: r.position for r in places} == {r[2]: i for i, r in enumerate(order, 1)}
    assert numbered(df.where("false"), [F.col("id")]).collect() == []


def test_looking_up_a_word_reads_one_folder_of_the_index(spark, tmp_path):
    rows = [("d1", 1, "the cat the end"), ("d1", 3, "the"), ("d1", 1, "the"), ("d2", 2, "The cat"), ("d2", 3, None)]
    path = str(tmp_path / "index")
    write_index(word_postings(spark.createDataFrame(rows, "doc_path string, line_no int, line string")), path, folders=8)
    assert [tuple(r) for r in look_up(spark, path, "the", folders=8).collect()] == [("the", "d1", 4, [1, 3])]
    assert look_up(spark, path, "dog", folders=8).collect() == []
    assert read_index(spark, path).count() == 5
    plan = look_up(spark, path, "cat", folders=8)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,cat)" in plan
    with pytest.raises(PySparkException):
        write_index(read_index(spark, path), path)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_look_alike_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("ab.\U0001f600", k=rng.randrange(1, 6))) for _ in range(150)} | {"A", "a", "～"}
    counts = {name: rng.randrange(1, 4) for name in names}
    order = lambda name: (-counts[name], name.encode("utf-16-be"))
    expected = {(a, b, counts[a], counts[b]) for a in names for b in names if order(a) < order(b) and one_edit(a, b)}
    found = one_edit_pairs(spark.createDataFrame(list(counts.items()), "host string, n long"), "host").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_sessions_that_touch_or_run_past_midnight_count_as_open(spark):
    rows = [("s", "2026-10-05 10:00:00", "2026-10-05 11:00:00"), ("s", "2026-10-05 11:00:00", "2026-10-05 11:00:00"),
            ("s", "2026-10-05 23:50:00", "2026-10-07 00:00:00"), ("s", "2026-10-06 05:00:00", "2026-10-06 06:00:00"),
            ("t", "2026-10-06 05:00:00", "2026-10-06 05:00:00")]
    df = spark.createDataFrame(rows, "site string, s string, e string").select("site", F.to_timestamp("s").alias("session_start"), F.to_timestamp("e").alias("session_end"))
    found = sorted((r.site, str(r.day), r.sessions, r.peak_sessions, str(r.peak_at)) for r in peak_sessions(df, "site").collect())
    assert found == [
        ("s", "2026-10-05", 3, 2, "2026-10-05 11:00:00"),
        ("s", "2026-10-06", 2, 2, "2026-10-06 05:00:00"),
        ("s", "2026-10-07", 1, 1, "2026-10-07 00:00:00"),
        ("t", "2026-10-06", 1, 1, "2026-10-06 05:00:00"),
    ]


def test_large_texts_are_counted_by_many_tasks(spark, monkeypatch):
    rows = [("d1", i, "the cat the dog") for i in range(50)] + [("d2", 1, None)]
    lines = spark.createDataFrame(rows, "doc_path string, line_no int, line string").coalesce(1)
    monkeypatch.setattr(search_index, "BYTES_PER_TASK", 25)
    found = word_postings(lines)
    assert "hashpartitioning(doc_path" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 31), REPARTITION_BY_NUM" in plan
    assert {(r.word, r.n, len(r.lines)) for r in found.collect()} == {("the", 100, 50), ("cat", 50, 50), ("dog", 50, 50)}


def test_words_are_shuffled_once_on_their_way_into_the_index(spark, tmp_path, monkeypatch):
    rows = [("d1", 2, "a b a"), ("d1", 2, "a"), ("d1", None, "a"), (None, 1, "b b"), ("d2", 1, ""), ("d2", 3, None), ("d2", 10, "c"), ("d2", 9, "c")]
    rows += [(f"many{i}", 1, "a") for i in range(200)]
    monkeypatch.setattr(search_index, "BYTES_PER_TASK", 50)
    postings = word_postings(spark.createDataFrame(rows, "doc_path string, line_no int, line string"))
    plan = postings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "rangepartitioning(folder" in plan
    held = [len(task) for task in postings.where("word = 'a'").rdd.glom().collect()]
    assert sum(held) == 201 and max(held) < 100  # a word that most documents hold is not left to one task
    write_index(postings, path := str(tmp_path / "index"))
    found = {(r.word, r.doc_path): (r.n, r.lines) for r in read_index(spark, path).where("doc_path is null or doc_path not like 'many%'").collect()}
    assert found == {("a", "d1"): (4, [2]), ("b", "d1"): (1, [2]), ("b", None): (2, [1]), ("c", "d2"): (2, [9, 10])}
    assert word_postings(spark.createDataFrame([], "doc_path string, line_no int, line string")).collect() == []
