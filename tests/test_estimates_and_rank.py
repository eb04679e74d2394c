"""One-pass estimates, Java-style number printing and the stationary word rank."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexlog.functions.numbers import java_double_string
from lexlog.operators import sketches as K
from lexlog.operators.graph import stationary_rank
from lexlog.operators.profiles import next_day_forecast


@pytest.mark.parametrize(
    "value,text",
    [(0.0, "0.0"), (1.5, "1.5"), (100.0, "100.0"), (0.001, "0.001"), (9.5367431640625e-07, "9.5367431640625E-7"),
     (12345678.0, "1.2345678E7"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.0005, "5.0E-4"),
     (2.82879384806159e17, "2.82879384806159E17"), (1e23, "1.0E23"), (-3.25, "-3.25"), (0.1 + 0.2, "0.30000000000000004")],
)
def test_java_double_string(value, text):
    assert java_double_string(value) == text


def test_heavy_hitters_guarantee_on_skewed_words(spark):
    rng = random.Random(5)
    words = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    summary = {r.word: r.n_est for r in K.heavy_hitter_summary(df, capacity=200).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    n = len(words)
    for w, est in summary.items():
        assert exact[w] - n / 201 <= est <= exact[w]
    for w, c in exact.items():
        if c > n / 201:
            assert w in summary


def test_distinct_estimate_is_close(spark):
    df = spark.range(0, 50_000).selectExpr("cast(id % 20000 as string) as word")
    est = K.approx_distinct(df, "word", "n").first()[0]
    assert abs(est - 20_000) <= 0.05 * 20_000
    small = spark.createDataFrame([("a",), ("b",), ("a",)], "word string")
    assert K.approx_distinct(small, "word", "n").first()[0] == 2


def test_percentiles_hit_allowed_ranks(spark):
    rng = random.Random(2)
    sizes = [rng.randrange(0, 10_000) for _ in range(5_000)]
    df = spark.createDataFrame([("h", s) for s in sizes], "host string, bytes long")
    row = K.approx_percentiles(df, "host", "bytes", {"p50": 0.5, "p99": 0.99}).first()
    ordered = sorted(sizes)
    for q, v in ((0.5, row.p50), (0.99, row.p99)):
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(abs(r - q * len(sizes)) <= 0.01 * len(sizes) + 1 for r in ranks)


def test_stationary_rank_matches_dense_solution(spark):
    edges = [("a", "b", 2), ("b", "a", 1), ("b", "c", 3), ("c", "c", 1), ("a", "d", 1), ("e", "a", 4)]
    nodes = ["a", "b", "c", "d", "e", "f"]  # d and f are dangling, f is isolated
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, where=out > 0, out=np.zeros_like(m))
    google = 0.85 * (p + np.outer(np.ones(n), dangling) / n) + 0.15 / n
    vals, vecs = np.linalg.eig(google)
    exact = np.real(vecs[:, np.argmax(np.real(vals))])
    exact = exact / exact.sum()
    node_df = spark.createDataFrame([(v,) for v in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.node: r.score for r in stationary_rank(node_df, edge_df, tolerance=1e-12).collect()}
    for v in nodes:
        assert got[v] == pytest.approx(exact[idx[v]], rel=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_rank_settles_soon_in_parts_that_hardly_link(spark):
    ring = lambda part: [(f"{part}{i}", f"{part}{(i * k + 1) % 20}", 1000) for i in range(20) for k in (1, 3, 7)]
    edges = spark.createDataFrame(ring("a") + ring("b") + [("a0", "b0", 1)], "src string, dst string, w long")
    nodes = edges.select(F.col("src").alias("node")).distinct()
    scores = {r.node: r.score for r in stationary_rank(nodes, edges, max_rounds=40).collect()}
    assert len(scores) == 40 and sum(scores.values()) == pytest.approx(1.0, abs=1e-9)


def _days_of_requests(host, per_day, hour=10):
    """Made-up requests: ``per_day[i]`` of 100 bytes each on day i, all in one hour of the day."""
    return [(host, (day * 24 + hour) * 3_600_000_000 + i, 200, 100) for day, n in enumerate(per_day) for i in range(n)]


def test_forecast_follows_the_trend_and_ignores_future_dates(spark):
    schema = "host string, event_us bigint, status int, bytes bigint"
    rows = _days_of_requests("growing", [10, 12, 14, 16, 3]) + _days_of_requests("steady", [20, 20, 20, 20, 1], hour=23)
    rows += _days_of_requests("fading", [60, 30, 0, 0]) + _days_of_requests("rare", [1, 0, 1, 0]) + _days_of_requests("new", [0, 0, 0, 15])

    def forecast(rows):
        found = next_day_forecast(spark.createDataFrame(rows, schema), last_day=4, busy_rate=5).collect()
        return {r.host: (r.history_days, round(r.requests_forecast, 6), round(r.served_bytes_forecast, 4)) for r in found}

    usual = forecast(rows)
    assert usual == {"growing": (4, 20, 2000), "steady": (4, 20, 2000), "fading": (4, 0, 0), "new": (1, 15, 1500)}
    assert forecast(rows + [("steady", 10**16, 200, 5), ("stray", 10**16, 200, 5), ("untimed", None, 200, 5)]) == usual
