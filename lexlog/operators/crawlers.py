"""Tells automated crawlers from people by how their requests behave, learned from reviewed clients.

A client is described by a dozen shares and counts of its requests. Each is one partial aggregate, so a
client that sends a third of all lines is combined inside every task. A logistic regression, fitted by
Spark on the reviewed clients, turns them into the probability that the client is a crawler.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.functions.access_log import MICROS_PER_HOUR

NAMED_CRAWLER = r"(?i)bot|crawl|spider|slurp|fetch|scan|python-requests|curl|wget"
PAGE_PART = r"(?i)\.(css|js|png|jpe?g|gif|svg|ico|woff2?)(\?|\z)"
FEATURES = (
    "log_requests",
    "named_crawler",
    "with_referer",
    "page_parts",
    "active_hours",
    "night_share",
    "path_variety",
    "error_share",
    "head_share",
    "robots_share",
)


def client_behaviour(requests: DataFrame) -> DataFrame:
    """Per host: ``requests`` and ``FEATURES``.

    ``requests`` needs host, event_us, method, path, status, referer and user_agent. Shares of referers and of agents that name a
    crawler count only lines that carry these fields, and are null for a host without any.
    """
    share = lambda condition: F.avg(condition.cast("double"))
    hour = F.pmod(F.floor(F.col("event_us") / MICROS_PER_HOUR), F.lit(24)).cast("int")
    grouped = requests.withColumn("hour", hour).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        share(F.col("user_agent").rlike(NAMED_CRAWLER)).alias("named_crawler"),
        share(~F.col("referer").isin("", "-")).alias("with_referer"),
        share(F.coalesce(F.col("path").rlike(PAGE_PART), F.lit(False))).alias("page_parts"),
        F.coalesce(F.expr("bit_count(bit_or(shiftleft(1, hour)))"), F.lit(0)).alias("hours"),  # a bit for each hour of the day
        F.coalesce(share(F.col("hour") < 6), F.lit(0.0)).alias("night_share"),
        F.approx_count_distinct("path", 0.05).alias("paths"),
        share(F.col("status").between(400, 599)).alias("error_share"),
        share(F.coalesce(F.col("method") == "HEAD", F.lit(False))).alias("head_share"),
        share(F.coalesce(F.col("path").startswith("/robots.txt"), F.lit(False))).alias("robots_share"),
    )
    return grouped.select(
        "host",
        "requests",
        *[
            {
                "log_requests": F.log("requests"),
                "active_hours": F.col("hours") / F.least(F.col("requests"), F.lit(24)),
                "path_variety": F.least(F.col("paths") / F.col("requests"), F.lit(1.0)),
            }.get(name, F.col(name)).alias(name)
            for name in FEATURES
        ],
    )


def learn_crawlers(clients: DataFrame, is_crawler: Column) -> PipelineModel:
    """Fits the model on rows of ``client_behaviour`` of reviewed clients.

    A share that a client doesn't have is taken to be the average one. Both kinds of clients must occur.
    """
    labelled = clients.withColumn("label", is_crawler.cast("double"))
    kinds = labelled.agg(F.count_distinct("label")).first()[0]
    if kinds < 2:
        raise ValueError("learning needs reviewed crawlers and reviewed people")
    filled = [f"{name}_filled" for name in FEATURES]
    steps = [
        Imputer(inputCols=list(FEATURES), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=steps).fit(labelled)


def score_crawlers(clients: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``score``, the probability that the client is a crawler, and ``is_crawler``, whether it is at least one half."""
    scored = model.transform(clients).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*clients.columns, "score", (F.col("score") >= 0.5).alias("is_crawler"))


def crawler_share(requests: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Requests and served bytes per UTC day, and how much of them came from the hosts in ``crawlers``.

    ``requests`` needs host, event_us, status and bytes, ``crawlers`` one row per host. Requests are added up per day and host before the join.
    """
    day = F.date_from_unix_date(F.floor(F.col("event_us") / (24 * MICROS_PER_HOUR)).cast("int"))
    served = F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("bytes"))), F.lit(0))
    by_host = requests.groupBy(day.alias("day"), "host").agg(F.count(F.lit(1)).alias("requests"), served.alias("served_bytes")).where("day is not null")
    marked = by_host.join(crawlers.select("host", F.lit(True).alias("marked")), "host", "left")
    of_crawlers = lambda column: F.coalesce(F.sum(F.when(F.col("marked"), F.col(column))), F.lit(0)).cast("bigint")
    totals = marked.groupBy("day").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("served_bytes").cast("bigint").alias("served_bytes"),
        of_crawlers("requests").alias("crawler_requests"),
        of_crawlers("served_bytes").alias("crawler_bytes"),
    )
    return totals.withColumns(
        {
            "request_share": F.col("crawler_requests") / F.col("requests"),
            "byte_share": F.col("crawler_bytes") / F.nullif("served_bytes", F.lit(0)),
        }
    )
