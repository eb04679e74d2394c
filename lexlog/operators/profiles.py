"""Behavioural profiles of clients: traffic clusters and forecasts.

All features are grouped aggregates with partial aggregation, so a client
sending a third of all lines is combined map-side; the per-client
tables that come out are small and evenly keyed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.functions.access_log import MICROS_PER_HOUR
from lexlog.operators.access import timed_groups
from lexlog.session import checkpoint_root

def hourly_profiles(requests: DataFrame) -> DataFrame:
    """``(host, requests, shares)`` per host with a timed request: its share of requests in each of the 24 UTC hours of the day."""
    hour_of_day = F.pmod(F.floor(F.col("event_us") / MICROS_PER_HOUR), F.lit(24)).cast("int")
    hours = timed_groups(requests, ["host", hour_of_day.alias("hour")], F.count(F.lit(1)).alias("n"))
    # At most 24 entries a host. One array column keeps later filters cheap to plan.
    hosts = hours.groupBy("host").agg(F.sum("n").alias("requests"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0)) / F.col("requests"))
    return hosts.select("host", "requests", shares.alias("shares"))


def traffic_clusters(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """``(host, cluster, requests, peak_hour, distance)`` from k-means over hourly profiles.

    Centres are refined until they settle; running out of rounds is an error. The profiles are checkpointed, since every
    round reads them.
    """
    checkpoint_root(profiles.sparkSession)
    vectors = profiles.withColumn("features", array_to_vector("shares")).checkpoint()
    if vectors.isEmpty():
        return vectors.select("host", F.lit(0).alias("cluster"), "requests", F.lit(0).alias("peak_hour"), F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError("the cluster centres have not settled")
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in centre]) for centre in model.clusterCenters()])
    squares = F.zip_with("shares", F.element_at(centres, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b))
    peak = F.array_position("shares", F.array_max("shares")) - 1
    return model.transform(vectors).select(
        "host",
        F.col("cluster").cast("int").alias("cluster"),
        "requests",
        peak.cast("int").alias("peak_hour"),
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"),
    )


def next_day_forecast(requests: DataFrame, last_day: int, busy_rate: float) -> DataFrame:
    """Next-day requests and served bytes of busy hosts, from the trend of every hour of the day.

    ``last_day`` (days since the epoch, UTC) is the day on which the log ends. It is
    unfinished, so it and anything dated after it stay out of the history, which runs from a
    host's first day to the day before. For each of the 24 hours of the day a
    least-squares line over the days, hours without requests counting as 0, is read off at ``last_day + 1``, never
    below 0; the forecast is the sum of the 24. A host with one day of history gets that day's
    totals. Busy hosts average at least ``busy_rate`` requests a day over their history.
    """
    hour = F.floor(F.col("event_us") / MICROS_PER_HOUR)
    # Days count back from the end of the log: the last full day is -1, the forecast day 1.
    day = (F.floor(hour / 24) - last_day).cast("double").alias("day")
    hourly = timed_groups(
        requests,
        ["host", day, F.pmod(hour, F.lit(24)).alias("hour")],
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("bytes"))), F.lit(0)).alias("served_bytes"),
    ).where("day < 0")
    measures = ("requests", "served_bytes")
    sums = [F.sum(m).cast("double").alias(m) for m in measures] + [F.sum(F.col(m) * F.col("day")).alias(f"{m}_by_day") for m in measures]
    hours = hourly.groupBy("host", "hour").agg(F.min("day").alias("first"), *sums)
    # At most 24 entries a host.
    hosts = hours.groupBy("host").agg(
        (-F.min("first")).alias("days"), F.sum("requests").alias("total"), F.collect_list(F.struct(*measures, *[f"{m}_by_day" for m in measures])).alias("hours")
    )
    days = F.col("days")
    middle = -(days + 1) / 2
    spread = days * (days * days - 1) / 12

    def forecast(measure: str) -> Column:
        def at_next_day(of: Column) -> Column:
            slope = F.when(days > 1, (of[f"{measure}_by_day"] - middle * of[measure]) / spread).otherwise(F.lit(0.0))
            return F.greatest(of[measure] / days + slope * (1 - middle), F.lit(0.0))

        return F.aggregate("hours", F.lit(0.0), lambda total, of: total + at_next_day(of)).alias(f"{measure}_forecast")

    return hosts.where(F.col("total") >= days * busy_rate).select(
        "host",
        F.date_from_unix_date(F.lit(last_day + 1)).alias("forecast_day"),
        days.cast("bigint").alias("history_days"),
        *[forecast(m) for m in measures],
    )
