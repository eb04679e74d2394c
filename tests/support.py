"""Test helpers: a local Spark session, the input tables in DuckDB, row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

TABLES = ("access_lines", "text_lines", "saved_counts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def make_session(checkpoint_dir: str) -> SparkSession:
    """A local session for tests; checkpoints go to ``checkpoint_dir``."""
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lexlog-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint_dir)
    return session


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Asserts equal multisets of rows, doubles compared with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual, expected = ([tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows] for rows in (actual, expected))

    def key(row):
        return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, float) is False else (2, "") for v in row)

    def sort_key(row):
        return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)

    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    exact_a = Counter(tuple(v for v in r if not isinstance(v, float)) for r in a)
    exact_e = Counter(tuple(v for v in r if not isinstance(v, float)) for r in e)
    assert exact_a == exact_e, f"differ: {list((exact_a - exact_e).items())[:5]} vs {list((exact_e - exact_a).items())[:5]}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None and math.isclose(va, ve, rel_tol=rel, abs_tol=1e-12), (ra, re_)
