"""Per-client time series: sessions and unusual hours.

Both operators first reduce each client's requests to fixed time buckets with
a partial aggregation, and only then order the buckets of one client. The
number of buckets of a client is bounded by the time span of the log, not by
its request count, so a crawler sending a third of all lines never puts its
raw rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexlog.functions.access_log import MICROS_PER_DAY, MICROS_PER_HOUR
from lexlog.operators.access import timed_groups

SESSION_GAP_MINUTES = 30


def host_sessions(
    requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, keys: Sequence[str] = ("host",)
) -> DataFrame:
    """``(host, session_start, session_end, requests)``, one row per session.

    ``requests`` needs ``event_us`` (UTC microseconds) and the columns whose values make a client, by
    default its ``host``. A session ends when the client's next request comes more than ``gap_minutes``
    after the previous one; exactly the gap stays in the session.

    Time is cut into buckets as wide as the gap. Two requests in one bucket
    are less than the gap apart, so a session boundary can only fall between
    two consecutive non-empty buckets of a host: where the first request of
    the later bucket comes more than the gap after the last request of the
    earlier one. Sessions are therefore runs of whole buckets.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    buckets = timed_groups(
        requests,
        [*keys, F.floor(F.col("event_us") / gap_us).alias("bucket")],
        F.min("event_us").alias("first_us"),
        F.max("event_us").alias("last_us"),
        F.count(F.lit(1)).alias("n"),
    )
    by_time = Window.partitionBy(*keys).orderBy("bucket")
    previous_last = F.lag("last_us").over(by_time)
    starts = buckets.withColumn(
        "new_session", F.when(previous_last.isNull() | (F.col("first_us") - previous_last > gap_us), 1).otherwise(0)
    ).withColumn("session", F.sum("new_session").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy(*keys, "session")
        .agg(F.min("first_us").alias("s"), F.max("last_us").alias("e"), F.sum("n").alias("requests"))
        .select(
            *keys,
            F.timestamp_micros("s").alias("session_start"),
            F.timestamp_micros("e").alias("session_end"),
            F.col("requests").cast("bigint").alias("requests"),
        )
    )


def peak_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """``(key, day, sessions, peak_sessions, peak_at)``: how many sessions of each key were open at once on each UTC day.

    ``sessions`` needs the key, session_start and session_end; a session is open from its first to its last moment, both
    included. One that runs past midnight counts on every day it touches. Log times are whole
    seconds, so after adding up what starts and ends in each, a day of one key has at most 86,400 rows to order,
    however many sessions there are.
    """
    first, last = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = F.explode(F.sequence(F.floor(first / MICROS_PER_DAY), F.floor(last / MICROS_PER_DAY)))
    open_on = sessions.select(key, first.alias("first"), last.alias("last"), days.alias("day"))
    start = F.greatest("first", F.col("day") * MICROS_PER_DAY)
    change = lambda at, starts, ends: F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    changes = F.inline(F.array(change(start, 1, 0), change(F.col("last"), 0, 1)))
    # A session that goes on after midnight has its end on a later day and closes nothing on this one.
    today = open_on.select(key, "day", changes).where(F.floor(F.col("at") / MICROS_PER_DAY) == F.col("day"))
    moments = today.groupBy(key, "day", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy(key, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    is_open = F.sum(F.col("starts") - F.col("ends")).over(so_far) + F.col("ends")
    days_of = moments.withColumn("open", is_open).groupBy(key, "day").agg(
        F.sum("starts").cast("bigint").alias("sessions"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    )
    return days_of.select(
        key,
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "sessions",
        F.col("peak.open").cast("bigint").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


SPIKE_SIGMAS = 3.0


def traffic_spikes(requests: DataFrame, sigmas: float = SPIKE_SIGMAS) -> DataFrame:
    """``(host, hour, requests, mean, stddev)`` for hours far above the host's usual rate.

    Every UTC hour from a host's first to its last timed hour counts, empty
    hours as 0. ``mean`` and ``stddev`` (population) come from the non-empty
    hours' sums and the number of hours in the span, so empty hours are never
    materialised. ``sigmas`` squared must be exact in six decimals.
    """
    hourly = timed_groups(
        requests, ["host", F.floor(F.col("event_us") / MICROS_PER_HOUR).alias("h")], F.count(F.lit(1)).alias("requests")
    )
    # Integer sums keep the threshold test exact: with S hours in the span,
    # T requests and Q the sum of squared hourly counts, an hour with x
    # requests is a spike when x*S - T > 0 and (x*S - T)^2 > k^2 (Q*S - T^2).
    stats = hourly.groupBy("host").agg(
        ((F.max("h") - F.min("h")) + 1).cast("decimal(38,0)").alias("S"),
        F.sum("requests").cast("decimal(38,0)").alias("T"),
        F.sum(F.col("requests").cast("decimal(38,0)") * F.col("requests")).alias("Q"),
    ).withColumn("spread", F.col("Q") * F.col("S") - F.col("T") * F.col("T"))
    excess = F.col("requests").cast("decimal(38,0)") * F.col("S") - F.col("T")
    sigmas_sq = F.lit(sigmas * sigmas).cast("decimal(38,6)")
    spike = (F.col("spread") > 0) & (excess > 0) & (excess * excess > sigmas_sq * F.col("spread"))
    return (
        hourly.join(stats, "host")
        .where(spike)
        .select(
            "host",
            F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour"),
            "requests",
            (F.col("T").cast("double") / F.col("S").cast("double")).alias("mean"),
            (F.sqrt(F.col("spread").cast("double")) / F.col("S").cast("double")).alias("stddev"),
        )
    )
