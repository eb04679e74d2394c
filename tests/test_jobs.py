"""The four programs end to end on small text and log files: outputs and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from lexlog.plans import jobs


def text_of(folder) -> list[str]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for f in parts for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()]


@pytest.fixture()
def inputs(tmp_path):
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    (corpus / "a.txt").write_text("the quick brown fox\nthe  lazy\tdog\n\nThe fox, the dog.\n", encoding="utf-8")
    (corpus / "b.txt").write_text("été año né\n", encoding="utf-8")
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "x.log").write_text(
        'a.example.com - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.0" 200 1073741824\n'
        'a.example.com - - [01/Jan/2024:00:00:00 +0000] "GET /b HTTP/1.0" 404 10\n'
        '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.0" 200 1024\n'
        "junk\n",
        encoding="utf-8",
    )
    return tmp_path


def test_top_words_program(spark, inputs):
    counts, result = inputs / "counts", inputs / "top"
    rows = [tuple(r) for r in jobs.run_top_words(spark, str(inputs / "corpus"), str(counts), str(result)).collect()]
    assert rows[0] == ("the", 3)
    assert text_of(result)[0] == "the\t3" and len(text_of(result)) == 12
    assert sorted(text_of(counts)) == sorted(f"{w}\t{n}" for w, n in rows)
    with pytest.raises(PySparkException):
        jobs.run_top_words(spark, str(inputs / "corpus"), str(inputs / "counts2"), str(result))


def test_words_of_length_program(spark, inputs):
    result = inputs / "len"
    assert jobs.run_words_of_length(spark, str(inputs / "corpus"), str(result)).first()[0] == 8
    assert text_of(result) == ["number of words of length 3 and 5 :\t8"]
    with pytest.raises(PySparkException):
        jobs.run_words_of_length(spark, str(inputs / "corpus"), str(result))


def test_billing_program_writes_lines_in_host_order(spark, inputs):
    result = inputs / "bill"
    bill = {r.host: r for r in jobs.run_cdn_billing(spark, str(inputs / "logs"), str(result)).collect()}
    assert bill["a.example.com"].served_requests == 1 and bill["a.example.com"].cost == 0.081
    lines = text_of(result)
    assert [line.split("\t")[0] for line in lines] == ["10.0.0.1", "a.example.com", "junk"]
    assert lines[1] == (
        "a.example.com\t    total number of requests : 1    total volume of transferred data : 1.0 GB"
        "    CDN costs : 0.081"
    )


def test_top_domains_program(spark, inputs):
    counts, result = inputs / "dc", inputs / "td"
    rows = [tuple(r) for r in jobs.run_top_domains(spark, str(inputs / "logs"), str(counts), str(result)).collect()]
    assert rows == [("a.example.com", 2), ("junk", 1)]
    assert text_of(result) == ["a.example.com\t2", "junk\t1"]
    assert sorted(text_of(counts)) == ["a.example.com\t2", "junk\t1"]


def test_programs_read_parquet_tables(spark, tmp_path):
    table = str(tmp_path / "lines.parquet")
    spark.createDataFrame([("a b a",), (None,), ("b a",)], "line string").write.parquet(table)
    assert [tuple(r) for r in jobs.top_words(jobs.read_input_lines(spark, table)).collect()] == [("a", 3), ("b", 2)]
