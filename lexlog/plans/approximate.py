"""Approximate answers from one-pass summaries, for inputs too large to count exactly.

Each query states its error bound; the exact query it approximates sits in
``lexlog.plans.text`` or ``lexlog.plans.logs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions import access_log as A
from lexlog.operators import access as P
from lexlog.operators import sketches as K
from lexlog.operators.words import filter_by_length, tokenize
from lexlog.plans import jobs
from lexlog.sources.tables import access_lines, text_lines

TOP_HEAVY_WORDS = 100


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_words_est)``: distinct words, within about 1% (relative standard deviation)."""
    return K.approx_distinct(tokenize(text_lines(spark, tables_dir)), "word", "n_words_est")


def approx_words_of_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_words_est)``: distinct words of 3 or 5 UTF-8 bytes, estimated."""
    words = filter_by_length(tokenize(text_lines(spark, tables_dir)), jobs.WORD_LENGTHS)
    return K.approx_distinct(words, "word", "n_words_est")


def approx_hourly_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour, requests, clients_est)`` per UTC hour of the request."""
    timed = P.parse_request_fields(access_lines(spark, tables_dir), keep=(), with_micros=True)
    return P.timed_groups(
        timed,
        [A.utc_hour("event_us").alias("hour")],
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("host", K.DISTINCT_RSD).cast("bigint").alias("clients_est"),
    )


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_est)``: the heaviest words with counts within N / 10,001 of the truth.

    Every word above N / 100 occurrences is among the 100 rows returned.
    """
    summary = K.heavy_hitter_summary(tokenize(text_lines(spark, tables_dir)))
    return summary.orderBy(F.col("n_est").desc(), F.col("word")).limit(TOP_HEAVY_WORDS)


SIZE_QUANTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def response_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, served_requests, p50, p95, p99)`` of served (status 200) sizes."""
    served = P.parse_access_log(access_lines(spark, tables_dir), keep=()).where(F.col("status") == 200)
    summary = K.approx_percentiles(served, "host", "bytes", SIZE_QUANTILES)
    return summary.withColumnRenamed("n", "served_requests")
