"""Sessions and traffic spikes against brute-force versions on generated events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lexlog.operators.sessions import host_sessions, traffic_spikes
from lexlog.plans import logs

MINUTE = 60_000_000


def micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of a naive UTC datetime."""
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def events(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    for h in range(12):
        t = rng.randrange(0, 10_000) * MINUTE
        for _ in range(rng.randrange(1, 60)):
            t += rng.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]) * MINUTE + rng.choice([0, 1_000_000])
            rows.append((f"h{h}", t))
    rows.append(("hot", 0))
    rows += [("hot", 3 * 60 * MINUTE)] * 50  # one very busy hour
    rows.append(("hot", 30 * 60 * MINUTE))
    return spark.createDataFrame(rows, "host string, event_us long"), rows


def brute_sessions(rows):
    by_host = defaultdict(list)
    for h, t in rows:
        by_host[h].append(t)
    out = []
    for h, ts in by_host.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > 30 * MINUTE:
                out.append((h, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((h, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    df, rows = events(spark)
    got = sorted(
        (r.host, micros(r.session_start), micros(r.session_end), r.requests)
        for r in host_sessions(df).collect()
    )
    assert got == brute_sessions(rows)


def test_spikes_match_brute_force(spark):
    df, rows = events(spark)
    hourly = defaultdict(lambda: defaultdict(int))
    for h, t in rows:
        hourly[h][t // (60 * MINUTE)] += 1
    expected = set()
    for h, counts in hourly.items():
        span = np.array([counts.get(x, 0) for x in range(min(counts), max(counts) + 1)], dtype=float)
        mean, std = span.mean(), span.std()
        for hour, c in counts.items():
            if std > 0 and c > mean + 3 * std:
                expected.add((h, hour))
    got = {(r.host, micros(r.hour) // (60 * MINUTE)) for r in traffic_spikes(df).collect()}
    assert got == expected
    assert ("hot", 3) in got


def test_bandwidth_counts_empty_slots_as_zero(spark, tmp_path):
    line = 'a.example - - [01/Feb/2026:{}:00 +0000] "GET / HTTP/1.1" 200 {}'
    rows = [(1, "s1/x", 1, line.format("00:00", -100)), (2, "s2/x", 1, line.format("00:00", 50))]
    rows += [(i, "s3/x", i, line.format(f"{i // 12 % 24:02d}:{i % 12 * 5:02d}", 1000 + i).replace("01/", f"{1 + i // 288:02d}/")) for i in range(600)]
    schema = "log_id long, source_file string, line_no long, line string"
    df = spark.createDataFrame(rows, schema).withColumn("ingested_at", F.lit("2026-02-02").cast("timestamp_ntz"))
    df.write.parquet(str(tmp_path / "access_lines.parquet"))
    found = {r.site: (r.served_bytes, r.peak_bytes, r.p95_bytes) for r in logs.edge_bandwidth_p95(spark, str(tmp_path)).collect()}
    # February 2026 has 8,064 slots, of which the busiest 403 are set aside.
    assert found == {"s1": (-100, 0, 0), "s2": (50, 50, 0), "s3": (sum(range(1000, 1600)), 1599, 1599 - 403)}
