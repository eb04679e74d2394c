"""Property tests: Spark expressions against plain-Python statements of the rules.

Inputs are random strings drawn from an alphabet rich in the characters the
rules care about: the five separators, vertical tab, no-break space, signs,
digits, dots, quotes, non-ASCII digits and letters, and characters outside
the Basic Multilingual Plane.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexlog.functions.access_log import is_domain
from lexlog.functions.numbers import java_double_string
from lexlog.operators.access import parse_access_log, parse_request_fields
from lexlog.operators.words import tokenize_with_position

ALPHABET = list(" \t\n\r\f\x0b\xa0+-.0123456789aZ\"'[]/:é字٢😀～") + ["200", "2147483648", "-1", "10.0.0.1"]
texts = st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def words(line: str) -> list[str]:
    return [w for w in re.split(r"[ \t\n\r\f]+", line) if w]


def strict_int(text: str | None, bits: int) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse(line: str) -> tuple[str, int, int]:
    fields = line.split(" ") if line else []

    def field(i):
        return fields[i] if i < len(fields) else None

    host = field(0) if field(0) is not None else ""
    return host, strict_int(field(8), 32) or 0, strict_int(field(9), 64) or 0


def domain(host: str) -> bool:
    bare = host.rstrip(".")
    return bare != "" and any(strict_int(part, 32) is None for part in bare.split("."))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=8))
def test_tokenizer_matches_python(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted(map(tuple, tokenize_with_position(df, keep=["line_id"]).collect()))
    expected = sorted((i, p + 1, w) for i, line in enumerate(lines) for p, w in enumerate(words(line)))
    assert got == expected


@SETTINGS
@given(st.lists(st.lists(texts, min_size=1, max_size=12).map(" ".join), min_size=1, max_size=8))
def test_positional_parse_matches_python(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "log_id long, line string")
    got = sorted(map(tuple, parse_access_log(df).collect()))
    assert got == sorted((i, *parse(line)) for i, line in enumerate(lines))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=10))
def test_domain_test_matches_python(spark, hosts):
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = [r[0] for r in df.select(is_domain("host")).collect()]
    assert got == [domain(h) for h in hosts]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
stamp_parts = st.tuples(
    st.integers(0, 32), st.sampled_from(MONTHS + ["oct", "Foo"]), st.integers(1995, 2040),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from(["+", "-"]), st.integers(0, 14), st.sampled_from([0, 30, 45]),
)


def utc_micros(day, mon, year, hh, mm, ss, sign, oh, om):
    if mon not in MONTHS:
        return None
    try:
        local = dt.datetime.strptime(f"{day:02d}/{mon}/{year}:{hh:02d}:{mm:02d}:{ss:02d}", "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    offset = (1 if sign == "+" else -1) * (oh * 3600 + om * 60)
    return (local - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) - offset * 1_000_000


@SETTINGS
@given(st.lists(stamp_parts, min_size=1, max_size=10))
def test_event_time_matches_strict_calendar(spark, stamps):
    lines = [
        f'h - - [{d:02d}/{m}/{y}:{hh:02d}:{mm:02d}:{ss:02d} {sg}{oh:02d}{om:02d}] "GET /x HTTP/1.1" 200 5'
        for d, m, y, hh, mm, ss, sg, oh, om in stamps
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "log_id long, line string")
    got = [r.event_us for r in parse_request_fields(df, with_micros=True).orderBy("log_id").collect()]
    assert got == [utc_micros(*s) for s in stamps]


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_string_reads_back(value):
    text = java_double_string(value)
    assert float(text) == value
    mantissa = text.split("E")[0].lstrip("-")
    assert "." in mantissa and mantissa.split(".")[1] != ""
    plain = value == 0 or 1e-3 <= abs(value) < 1e7
    assert ("E" not in text) == plain
