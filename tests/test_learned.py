"""Crawlers and languages on reviewed clients and documents that were held out from learning, and clients' traffic clusters."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexlog.operators import crawlers, profiles
from lexlog.plans import behaviour
from lexlog.sources.tables import read_table
from support import tables_dir


def halves(table, key):
    """Splits rows in two by a hash of their client or document."""
    side = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(2))
    return table.where(side == 0), table.where(side == 1)


def test_daily_crawler_share_of_unseen_clients_is_close_to_the_truth(spark, tmp_path):
    known, unseen = halves(read_table(spark, tables_dir("sf0.1"), "labelled_requests"), F.substring_index("line", " ", 1))
    known.write.parquet(str(tmp_path / "labelled_requests.parquet"))
    as_log = unseen.select(
        F.col("request_id").alias("log_id"), F.lit("edge-a-01/x.log").alias("source_file"), F.col("request_id").alias("line_no"),
        F.lit("2026-10-13").cast("timestamp_ntz").alias("ingested_at"), "line",
    )
    as_log.write.parquet(str(tmp_path / "access_lines.parquet"))
    found = {r.day: r for r in behaviour.crawler_share_by_day(spark, str(tmp_path)).collect()}
    day = F.to_date(F.regexp_extract("line", r"\[([^ ]+)", 1), "dd/MMM/yyyy:HH:mm:ss")
    truth = unseen.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == "crawler").cast("double")).alias("share")).collect()
    assert len(truth) == len(found) > 0
    for row in truth:
        assert found[row.day].requests == row.n
        assert abs(found[row.day].request_share - row.share) <= 0.05


def test_learning_from_one_kind_of_client_is_an_error(spark):
    schema = "host string, event_us long, method string, path string, status int, referer string, user_agent string"
    clients = crawlers.client_behaviour(spark.createDataFrame([("a", 1, "GET", "/", 200, None, None)], schema))
    with pytest.raises(ValueError, match="reviewed"):
        crawlers.learn_crawlers(clients, F.lit(True))


def test_top_words_of_each_language_on_unseen_documents(spark, tmp_path):
    known, unseen = halves(read_table(spark, tables_dir("sf0.1"), "labelled_texts"), "doc_path")
    known.write.parquet(str(tmp_path / "labelled_texts.parquet"))
    unseen.drop("language").write.parquet(str(tmp_path / "text_lines.parquet"))
    truth = {r.doc_path: r.language for r in unseen.select("doc_path", "language").distinct().collect()}
    named = behaviour.language_identification(spark, str(tmp_path)).where("words > 0").collect()
    assert sum(r.language == truth[r.doc_path] for r in named) >= 0.97 * len(named)

    counts = Counter()
    for row in unseen.where("line is not null").collect():
        counts.update((row.language, word) for word in row.line.replace("\t", " ").replace("\f", " ").replace("\r", " ").split(" ") if word)
    expected = {}
    for language in set(truth.values()):
        words = [(w, n) for (of, w), n in counts.items() if of == language]
        expected |= {(language, w): n for w, n in sorted(words, key=lambda x: (-x[1], x[0].encode("utf-16-be")))[:100]}
    found = {(r.language, r.word): r.n for r in behaviour.top_words_by_language(spark, str(tmp_path)).collect()}
    off = sum(abs(found.get(key, 0) - expected.get(key, 0)) for key in found.keys() | expected.keys())
    assert off <= 0.05 * sum(expected.values())


def test_clients_with_the_same_hours_share_a_cluster(spark):
    hour = 3_600_000_000
    kinds = {"early": 2, "noon": 11, "late": 20}
    hours = [(kind, i, 24 * day + start + h) for kind, start in kinds.items() for i in range(8) for day in range(5) for h in range(3) for _ in range(1 + (i + h) % 2)]
    rows = [(f"{kind}{i}", at * hour) for kind, i, at in hours]
    requests = spark.createDataFrame([*rows, ("untimed", None)], "host string, event_us long")
    found = profiles.traffic_clusters(profiles.hourly_profiles(requests), k=3)
    groups = {}
    for row in found.where("distance < 2").collect():
        groups.setdefault(row.host.rstrip("0123456789"), set()).add(row.cluster)
        assert row.requests in (20, 25)
    assert sorted(map(len, groups.values())) == [1, 1, 1] and len(set.union(*groups.values())) == 3
    assert profiles.traffic_clusters(profiles.hourly_profiles(requests.where("event_us is null"))).collect() == []
