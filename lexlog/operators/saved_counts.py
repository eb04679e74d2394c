"""Operators over lines of saved count tables.

A saved line is normally ``key<TAB>count``. Reloading is forgiving about
layout (tokens at runs of the five separators, defaults for missing fields)
but strict about the count itself. The clean test is strict about layout too,
so lines that a reload would quietly reinterpret can be reviewed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlog.functions.numbers import is_strict_int
from lexlog.operators.ranking import top_k
from lexlog.sources.counts import reload_count_lines

_CLEAN_LINE = r"\A([^ \t\r\n\f]+)\t([0-9]+)\z"


def is_clean_line(line_col: str = "line"):
    """A non-empty key without separators, one tab and an unsigned 32-bit count."""
    line = F.col(line_col)
    count_text = F.regexp_extract(line, _CLEAN_LINE, 2)
    return F.coalesce(line.rlike(_CLEAN_LINE) & is_strict_int(count_text, "int", signed=False), F.lit(False))


def rejected_lines(saved: DataFrame) -> DataFrame:
    """Rows whose line is not a clean ``key<TAB>count`` pair, unchanged."""
    return saved.where(~is_clean_line("line")).select("line_id", "kind", "file_path", "line")


def clean_counts(saved: DataFrame) -> DataFrame:
    """``(kind, file_path, key, n)`` of the clean lines."""
    clean = saved.where(is_clean_line("line"))
    return clean.select(
        "kind",
        "file_path",
        "line",
        F.regexp_extract("line", _CLEAN_LINE, 1).alias("key"),
        F.regexp_extract("line", _CLEAN_LINE, 2).cast("bigint").alias("n"),
    )


def run_folder(file_path_col: str = "file_path"):
    """The folder of a saved file: its path without the last '/' part."""
    path = F.col(file_path_col)
    return F.regexp_replace(path, r"/[^/]*\z", "")


def merge_saved_counts(saved: DataFrame) -> DataFrame:
    """``(kind, key, n, runs)``: clean counts summed per key over stored runs.

    A file stored twice repeats the same (kind, file_path, line) rows; those
    count once.
    """
    distinct_lines = saved.select("kind", "file_path", "line").distinct()
    per_run = clean_counts(distinct_lines).groupBy("kind", "key", run_folder().alias("run")).agg(F.sum("n").alias("n"))
    return per_run.groupBy("kind", "key").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("runs")
    )


def saved_count_conflicts(saved: DataFrame) -> DataFrame:
    """``(kind, key, values, min_n, max_n)`` for keys reloaded with differing counts."""
    reloaded = reload_count_lines(saved)
    distinct_values = reloaded.groupBy("kind", "key", "n").agg(F.count(F.lit(1)).alias("c"))
    return (
        distinct_values.groupBy("kind", "key")
        .agg(F.count(F.lit(1)).alias("values"), F.min("n").alias("min_n"), F.max("n").alias("max_n"))
        .where(F.col("values") >= 2)
    )


def rank_saved_counts(saved: DataFrame, kind: str, k: int) -> DataFrame:
    """The first k distinct (key, n) rows of one kind, by n descending then key.

    Counts are not added up: the same key with different counts gives
    separate rows, as the ranking stage of the counting programs reads them.
    """
    reloaded = reload_count_lines(saved.where(F.col("kind") == kind)).select("key", "n").distinct()
    return top_k(reloaded, "key", k)
