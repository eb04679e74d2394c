"""Access-log parsing, billing and the domain test on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest

from lexlog.functions.access_log import is_domain
from lexlog.operators.access import CATEGORIES, classify_lines, parse_access_log, parse_request_fields, typed_requests
from lexlog.operators.billing import bill_report_line, cdn_bill
from lexlog.operators.ranking import top_k
from lexlog.plans import jobs

HEAD = "- - [01/Jan/2024:00:00:00 +0000]"
L1 = [
    f'a.example.com {HEAD} "GET /a HTTP/1.0" 200 1073741824',
    f'a.example.com {HEAD} "GET /b HTTP/1.0" 200 536870912',
    f'a.example.com {HEAD} "GET /c HTTP/1.0" 404 999',
    f'b.example.com {HEAD} "GET /a HTTP/1.0" 200 -',
    f'b.example.com {HEAD} "GET /a HTTP/1.0" 206 4096',
    f'10.0.0.1 {HEAD} "GET /a HTTP/1.0" 200 1024',
    f'c.example.com {HEAD} "GET /a HTTP/1.0" 304 0',
    f'd.example.com {HEAD} "GET /a" 404 200',
    f'e.example.com {HEAD} "GET /a b HTTP/1.0" 200 77',
    "junk",
]


def log_df(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "log_id long, line string")


def test_bill_of_fixture_lines(spark):
    bill = cdn_bill(parse_access_log(log_df(spark, L1)))
    rows = [tuple(r) for r in bill.orderBy("host").collect()]
    assert rows == [
        ("10.0.0.1", 1, 1024, 9.5367431640625e-07, 0.0010000762939453125),
        ("a.example.com", 2, 1610612736, 1.5, 0.122),
        ("b.example.com", 1, 0, 0.0, 0.001),
        ("c.example.com", 0, 0, 0.0, 0.0),
        ("d.example.com", 1, 0, 0.0, 0.001),
        ("e.example.com", 0, 0, 0.0, 0.0),
        ("junk", 0, 0, 0.0, 0.0),
    ]


def test_report_line_prints_doubles_as_java(spark):
    bill = cdn_bill(parse_access_log(log_df(spark, L1)))
    lines = dict(map(tuple, bill_report_line(bill).collect()))
    assert lines["10.0.0.1"] == (
        "10.0.0.1\t    total number of requests : 1    total volume of transferred data : "
        "9.5367431640625E-7 GB    CDN costs : 0.0010000762939453125"
    )
    assert lines["c.example.com"].endswith("data : 0.0 GB    CDN costs : 0.0")


def test_top_domains_of_fixture_lines(spark):
    rows = [tuple(r) for r in top_k(jobs.domain_counts(log_df(spark, L1)), "host", 5).collect()]
    assert rows == [("a.example.com", 3), ("b.example.com", 2), ("c.example.com", 1), ("d.example.com", 1), ("e.example.com", 1)]


@pytest.mark.parametrize(
    "field,status",
    [("200", 200), ("+200", 200), ("0200", 200), ("-5", -5), ("-", 0), ("", 0), ("200.0", 0), ("200\t", 0),
     ("2147483648", 0), ("٢٠٠", 0)],
)
def test_status_field(spark, field, status):
    line = f'h {HEAD} "GET /a HTTP/1.0" {field} 10'
    row = parse_access_log(log_df(spark, [line])).collect()[0]
    assert (row.status, row.bytes) == (status, 10)


def test_missing_fields_and_blank_lines(spark):
    rows = [tuple(r)[1:] for r in parse_access_log(log_df(spark, ["", " x", "   ", None, "h a b"])).collect()]
    assert rows == [("", 0, 0), ("", 0, 0), ("", 0, 0), ("h", 0, 0)]


@pytest.mark.parametrize(
    "host,domain",
    [("a.example.com", True), ("localhost", True), ("1..2", True), (".1", True), ("2147483648", True),
     ("::1", True), ("1.2.3.4:80", True), ("-", True), ("10.0.0.1", False), ("999.999.999.999", False),
     ("12345", False), ("-1.+2", False), ("1.2.3.4.", False), ("...", False), ("2147483647", False), ("", False)],
)
def test_domain_test(spark, host, domain):
    df = spark.createDataFrame([(host,)], "host string")
    assert df.select(is_domain("host")).first()[0] is domain


def test_request_fields_event_time_is_utc(spark):
    lines = [
        'h - - [05/Oct/2026:05:53:18 -0500] "GET /x?q=1 HTTP/1.1" 200 5',
        'h - - [05/Oct/2026:17:47:00 +0200] "PUT /y HTTP/2.0" 404 -',
        'h - - [05/oct/2026:05:53:18 +0000] "GET /z HTTP/1.1" 200 5',
        'h - - [31/Feb/2026:05:53:18 +0000] "GET /z HTTP/1.1" 200 5',
        'h - - [05/Oct/2026:05:53:18 +0000] "get /z HTTP/1.1" 200 5',
        'h - - [05/Oct/2026:05:53:18 +0000] "GET /z" 200 5',
    ]
    rows = parse_request_fields(log_df(spark, lines)).orderBy("log_id").collect()
    assert rows[0].event_time == dt.datetime(2026, 10, 5, 10, 53, 18)
    assert (rows[0].method, rows[0].path, rows[0].protocol) == ("GET", "/x?q=1", "HTTP/1.1")
    assert rows[1].event_time == dt.datetime(2026, 10, 5, 15, 47, 0)
    assert rows[2].event_time is None and rows[3].event_time is None
    assert rows[4].method is None and rows[4].path is None
    assert rows[5].protocol is None and rows[5].status == 5


def test_event_time_ignores_session_time_zone(spark):
    line = 'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/1.1" 200 5'
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        micros = parse_request_fields(log_df(spark, [line]), with_micros=True).first().event_us
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2026, 10, 5, 10, 53, 18, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_categories_and_typed_rows(spark):
    ok = 'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/1.1" 200 -'
    lines = {
        None: "null",
        " \t ": "blank",
        "a b c": "short",
        'h - - [05/Oct/2026:05:53:18 -05] "GET /x HTTP/1.1" 200 5': "bad_time",
        'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/x" 200 5': "bad_request",
        'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/1.1" 099 5': "bad_status",
        'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/1.1" 200 12k': "bad_size",
        ok: "ok",
        'h - - [05/Oct/2026:05:53:18 -0500] "GET /x HTTP/1.1" 200 7 "https://r.example/" "Agent/1.0 (x)"': "ok",
    }
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "log_id long, line string")
    got = {r.line: r.category for r in classify_lines(df).collect()}
    assert got == lines
    assert set(got.values()) == set(CATEGORIES)
    typed = typed_requests(classify_lines(df).where("category = 'ok'"), keep=["log_id"]).orderBy("log_id").collect()
    assert typed[0].bytes is None and typed[0].user_agent is None
    assert (typed[1].bytes, typed[1].referer, typed[1].user_agent) == (7, "https://r.example/", "Agent/1.0 (x)")
