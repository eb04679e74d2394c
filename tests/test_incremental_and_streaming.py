"""Batch merges and streaming jobs: results survive stops, restarts and repeats."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from lexlog.operators.access import parse_access_log
from lexlog.operators.billing import cdn_bill
from lexlog.operators.words import tokenize, word_document_frequency
from lexlog.plans.incremental import bill_upsert, word_counts_upsert
from lexlog.sources.tables import ACCESS_LINES_SCHEMA, TEXT_LINES_SCHEMA
from lexlog.streaming import jobs as S


def log_rows(days=3, per_day=40):
    rows = []
    n = 0
    for d in range(days):
        for i in range(per_day):
            host = ["a.example", "b.example", "10.0.0.1", "A.example"][i % 4]
            status = [200, 200, 404, 304, 200][i % 5]
            line = f'{host} - - [0{d + 1}/Oct/2026:10:00:{i % 60:02d} +0000] "GET /p{i % 7} HTTP/1.1" {status} {i * 10}'
            if i % 13 == 0:
                line = None
            ingested = dt.datetime(2026, 10, d + 1, 11, 0, i % 60)
            rows.append((n, f"edge-x-01/2026-10-0{d + 1}/access-000.log.gz", i + 1, ingested, line))
            n += 1
    # a repeated delivery, a day later, of an earlier line
    rows.append((n, rows[1][1], rows[1][2], dt.datetime(2026, 10, 3, 23, 0, 0), rows[1][4]))
    return rows


def test_bill_upsert_resumes_and_skips_applied_batches(spark, tmp_path):
    lines = spark.createDataFrame(log_rows(), ACCESS_LINES_SCHEMA)
    expected = sorted(tuple(r) for r in cdn_bill(parse_access_log(lines, keep=())).collect())
    state = str(tmp_path / "bill")
    first = bill_upsert(spark, lines, state, max_commits=1)
    assert first.agg(F.max("last_batch")).first()[0] == dt.date(2026, 10, 1)
    full = bill_upsert(spark, lines, state)
    got = sorted(tuple(r)[:5] for r in full.collect())
    assert got == expected
    again = sorted(tuple(r) for r in bill_upsert(spark, lines, state).collect())
    assert again == sorted(tuple(r) for r in full.collect())
    assert {r.last_batch for r in full.collect()} <= {dt.date(2026, 10, d) for d in (1, 2, 3)}


def test_word_upsert_is_exact_after_any_stop(spark, tmp_path):
    rows = [(i, f"corpus/c/{i % 5}.txt", i, f"w{i % 3} w{i % 4} shared") for i in range(30)]
    lines = spark.createDataFrame(rows, TEXT_LINES_SCHEMA).repartition(4)
    expected = sorted((w, n, d) for w, d, n in map(tuple, word_document_frequency(lines).collect()))
    state = tmp_path / "words"
    word_counts_upsert(spark, lines.where("doc_path < 'corpus/c/2'"), str(state))
    for _ in range(2):
        assert sorted(map(tuple, word_counts_upsert(spark, lines, str(state)).collect())) == expected
    # A state without one of its ledger files, or without a commit row, is brought up to date again.
    for kind in ("ledger", "commits"):
        for number, lost in enumerate(sorted((state / kind).rglob("part-*.parquet"))):
            copy = tmp_path / f"{kind}-{number}"
            shutil.copytree(state, copy, ignore=lambda folder, names, lost=lost: [n for n in names if lost.name in n])
            assert sorted(map(tuple, word_counts_upsert(spark, lines, str(copy)).collect())) == expected


def test_an_unreadable_ledger_is_not_an_empty_one(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a.txt", 1, "x y")], TEXT_LINES_SCHEMA)
    folder = tmp_path / "words" / "ledger" / "commit=broken"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        word_counts_upsert(spark, lines, str(tmp_path / "words")).collect()


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_usage_and_dedup_across_a_restart(spark, tmp_path):
    rows = log_rows()
    arrivals = str(tmp_path / "arrivals")
    out_usage, ck_usage = str(tmp_path / "usage"), str(tmp_path / "usage-ck")
    out_dedup, ck_dedup = str(tmp_path / "dedup"), str(tmp_path / "dedup-ck")
    for part in (rows[:50], rows[50:]):
        _arrive(spark, part, ACCESS_LINES_SCHEMA, arrivals)
        S.run_available(S.start_served_usage(S.read_arrivals(spark, arrivals, "access_lines", 1), out_usage, ck_usage))
        S.run_available(S.start_dedup(S.read_arrivals(spark, arrivals, "access_lines", 1), out_dedup, ck_dedup))
    lines = spark.createDataFrame(rows, ACCESS_LINES_SCHEMA)
    expected = sorted(tuple(r) for r in cdn_bill(parse_access_log(lines, keep=())).collect())
    assert sorted(tuple(r) for r in S.served_usage_table(spark, out_usage).collect()) == expected
    passed = S.passed_deliveries(spark, out_dedup).collect()
    positions = {(r[1], r[2]) for r in rows if r[4] is not None}
    assert sorted((r.source_file, r.line_no) for r in passed) == sorted(positions)
    assert max(r.log_id for r in passed) < len(rows) - 1  # the late repeat did not pass


def test_streaming_word_counts_equal_batch(spark, tmp_path):
    rows = [(i, "corpus/c/a.txt", i, f"x{i % 4} y z{i % 2}") for i in range(40)] + [(40, "corpus/c/a.txt", 40, None)]
    arrivals, out, ck = (str(tmp_path / x) for x in ("arrivals", "out", "ck"))
    for part in (rows[:15], rows[15:]):
        _arrive(spark, part, TEXT_LINES_SCHEMA, arrivals)
        S.run_available(S.start_word_counts(S.read_arrivals(spark, arrivals, "text_lines", 1), out, ck))
    lines = spark.createDataFrame(rows, TEXT_LINES_SCHEMA)
    expected = sorted(map(tuple, tokenize(lines).groupBy("word").count().collect()))
    assert sorted(map(tuple, S.word_counts_table(spark, out).collect())) == expected


def test_keyed_upsert_replays_and_compacts(spark, tmp_path):
    from lexlog.streaming.sinks import KeyedUpsert

    sink = KeyedUpsert(spark, str(tmp_path / "table"), "key string, n bigint", ["key"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("c", 6)], [("a", 3)]]
    for batch_id, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "key string, n bigint"), batch_id)
        if batch_id == 2:  # a replayed micro-batch is harmless
            sink(spark.createDataFrame(rows, "key string, n bigint"), batch_id)
    assert sorted(map(tuple, sink.read().collect())) == [("a", 3), ("b", 7), ("c", 6)]
    assert sorted(map(tuple, sink.latest(upto=2).collect())) == [("a", 2), ("b", 1), ("c", 5)]


def test_error_recovery_is_the_same_in_any_batches_and_after_a_restart(spark, tmp_path):
    start = dt.datetime(2026, 10, 5, 10)
    rows = []

    def add(host, path, minutes, status, arrives):
        at = (start + dt.timedelta(minutes=minutes)).strftime("%d/%b/%Y:%H:%M:%S +0000")
        rows.append((len(rows), "edge-a/x", len(rows), start + dt.timedelta(minutes=arrives), f'{host} - - [{at}] "GET {path} HTTP/1.1" {status} 5'))

    add("a", "/x", 0, 503, 1)  # recovers after 20 minutes; that success arrives last
    add("a", "/x", 59, 200, 60)
    add("a", "/y", 0, 500, 1)  # exactly one hour later still counts
    add("a", "/y", 60, 200, 61)
    add("a", "/z", 0, 500, 1)  # a second too late, another client, another path
    add("a", "/z", 60.02, 200, 61)
    add("b", "/z", 5, 200, 61)
    add("c", "/x", 10, 200, 62)  # the success arrives a day before the failure
    add("c", "/x", 5, 599, 62 + 1440)
    add("d", "/x", 0, 500, 5000)  # arrived too long after the request to take part
    add("d", "/x", 1, 200, 5000)
    add("a", "/x", 20, 200, 3000)
    rows.sort(key=lambda r: r[3])
    expected = [(0, 20), (2, 60), (8, 10)]
    for files_per_batch in (1, 3):
        arrivals, out, ck = (str(tmp_path / f"{x}{files_per_batch}") for x in ("arrivals", "out", "ck"))
        for first in range(0, len(rows), 4):
            for row in rows[first : first + 4]:
                _arrive(spark, [row], ACCESS_LINES_SCHEMA, arrivals)
            S.run_available(S.start_error_recovery(S.read_arrivals(spark, arrivals, "access_lines", files_per_batch), out, ck))
        found = S.error_recovery_table(spark, out).collect()
        assert sorted((r.log_id, (r.recovered_at.replace(tzinfo=None) - start).total_seconds() / 60) for r in found) == expected


def test_event_times_are_read_only_for_requests_with_the_status_asked_for(spark):
    good = 'a - - [05/Oct/2026:10:00:00 +0000] "GET /x HTTP/1.1" 503 5'
    near, far = dt.datetime(2026, 10, 8, 10), dt.datetime(2026, 10, 8, 10, 0, 1)
    lines = [
        (near, good), (near, good), (far, good), (None, good), (near, None), (near, ""), (near, good.replace(" 503", " 200")),
        (near, good.replace('"GET', "GET")), (near, good.replace("Oct", "Okt")), (near, good.replace("503", "-")),
    ]  # all made up for the test, some of them damaged
    rows = spark.createDataFrame([(i, "edge-a/x", i, *line) for i, line in enumerate(lines)], ACCESS_LINES_SCHEMA)
    failures = S._timed_requests(rows, "status between 500 and 599")
    assert sorted((r.log_id, r.host, r.path) for r in failures.collect()) == [(0, "a", "/x"), (1, "a", "/x")]
    assert [r.log_id for r in S._timed_requests(rows, "status = 200").collect()] == [6]
    plan = failures._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line and "make_timestamp" in line)
    assert condition.index(">= 500") < condition.index("make_timestamp")
