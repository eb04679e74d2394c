"""Queries that model behaviour rather than restate counts.

* ``language_identification``: the language of every corpus document;
* ``top_words_by_language``: the most frequent words of each language;
* ``crawler_detection``: how likely each client is an automated crawler;
* ``crawler_share_by_day``: how much of each day's traffic crawlers cause;
* ``host_traffic_clusters``: clients grouped by their hour-of-day profile;
* ``request_volume_forecast``: next-day requests and bytes of busy clients.

Their answers are estimates, so they have no reference SQL; tests check them
against properties that must hold and against small hand-made inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.operators import crawlers as C
from lexlog.operators import languages as L
from lexlog.operators import profiles as R
from lexlog.operators.access import parse_access_log, parse_request_fields
from lexlog.operators.ranking import count_order, ranked_top_k_per_group
from lexlog.operators.words import tokenize
from lexlog.session import checkpoint_root
from lexlog.sources.tables import access_lines, read_table, text_lines

BUSY_REQUESTS_PER_DAY = 10.0


def _requests_with_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_request_fields(access_lines(spark, tables_dir), keep=(), with_micros=True, with_agent=True)


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_path, language, words, score)`` for every document of the corpus, learned from ``labelled_texts``."""
    return L.identify_languages(text_lines(spark, tables_dir), *L.learn_languages(read_table(spark, tables_dir, "labelled_texts")))


WORDS_PER_LANGUAGE = 100


def top_words_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(language, rank, word, n)``: the 100 most frequent words in the documents of each language."""
    lines = text_lines(spark, tables_dir)
    languages = language_identification(spark, tables_dir).select("doc_path", "language")
    # Words are added up per document before the language joins them.
    words = tokenize(lines, keep=["doc_path"]).groupBy("doc_path", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = words.join(languages, "doc_path").groupBy("language", "word").agg(F.sum("n").alias("n"))
    best = ranked_top_k_per_group(counts, "language", count_order(["word"]), WORDS_PER_LANGUAGE)
    return best.select("language", "rank", "word", "n")


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client host: how its requests behave, the probability that it is a crawler, and a verdict.

    The model is learned from the reviewed clients of ``labelled_requests``.
    """
    reviewed = read_table(spark, tables_dir, "labelled_requests")
    clients = C.client_behaviour(parse_request_fields(reviewed, keep=(), with_micros=True, with_agent=True))
    labels = parse_access_log(reviewed, keep=("label",)).groupBy("host").agg(F.max(F.col("label") == "crawler").alias("crawler"))
    checkpoint_root(spark)
    model = C.learn_crawlers(clients.join(labels, "host").checkpoint(), F.col("crawler"))
    return C.score_crawlers(C.client_behaviour(_requests_with_agents(spark, tables_dir)), model)


def crawler_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and served bytes per UTC day, and the share of them that came from hosts that ``crawler_detection`` marks."""
    crawlers = crawler_detection(spark, tables_dir).where("is_crawler").select("host")
    requests = parse_request_fields(access_lines(spark, tables_dir), keep=(), with_micros=True)
    return C.crawler_share(requests, crawlers)


def host_traffic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, cluster, requests, peak_hour, distance)`` for every host with a timed request."""
    # Untimed rows have no hour of day and count in no profile column.
    return R.traffic_clusters(R.hourly_profiles(_requests_with_agents(spark, tables_dir)))


def request_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast for every host with at least ``BUSY_REQUESTS_PER_DAY`` requests a day.

    The log ends on the day its last line arrived, whatever dates the lines carry.
    """
    last_day = access_lines(spark, tables_dir).agg(F.unix_date(F.to_date(F.max("ingested_at")))).first()[0]
    return R.next_day_forecast(_requests_with_agents(spark, tables_dir), last_day or 0, BUSY_REQUESTS_PER_DAY)
