"""Reports for running a content network: caches, connections, traffic by site, and look-alike clients.

All read ``access_lines``; repeated deliveries count, and a logging site is the part of ``source_file`` before the
first '/'. The reference SQL beside each query states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions import access_log as A
from lexlog.operators.access import parse_request_fields, timed_groups
from lexlog.operators.lookalikes import one_edit_pairs
from lexlog.operators.running import running_sums
from lexlog.operators.sessions import host_sessions
from lexlog.operators.sessions import peak_sessions as peaks_of
from lexlog.plans.jobs import domain_counts
from lexlog.plans.logs import DOMAIN_REQUEST_COUNTS_SQL
from lexlog.plans.reference_sql import REQUEST_FIELDS
from lexlog.plans.reference_sql import utf16_key as sql_utf16
from lexlog.sources.tables import access_lines

SITE = "split_part(source_file, '/', 1)"


def _site_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = access_lines(spark, tables_dir).withColumn("site", F.substring_index("source_file", "/", 1))
    return parse_request_fields(lines, keep=("site",), with_micros=True)


CACHED_PERCENT = 90


def cache_working_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, requests, objects, total_bytes, hot_objects, hot_bytes)``: what a cache needs to answer 90% of a site's served requests.

    Objects (paths, sized by their largest response) are ranked by requests, then smaller ones first. The ranking is
    cut into ranges with carried sums, so a site with billions of paths isn't the work of one task.
    """
    served = _site_requests(spark, tables_dir).where((F.col("status") == 200) & F.col("path").isNotNull())
    objects = served.groupBy("site", "path").agg(F.count(F.lit(1)).alias("requests"), F.max("bytes").alias("size"))
    order = [F.desc("requests"), F.col("size"), F.xxhash64("path")]  # the hash spreads the many paths asked for once
    ranked = running_sums(objects, ["site"], order, {"so_far": "requests"})
    totals = objects.groupBy("site").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_bytes")
    )
    # An object is needed as long as those before it don't reach the share.
    needed = (F.col("so_far") - F.col("requests")) * 100 < F.col("all_requests") * CACHED_PERCENT
    hot = (
        ranked.join(totals.select("site", F.col("requests").alias("all_requests")), "site")
        .where(needed)
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("hot_objects"), F.sum("size").alias("hot_bytes"))
    )
    return totals.join(hot, "site").select("site", "requests", "objects", "total_bytes", "hot_objects", "hot_bytes")


CACHE_WORKING_SET_SQL = f"""
WITH objects AS (
  SELECT {SITE} AS site, path, count(*) AS requests, max(bytes) AS size
  FROM ({REQUEST_FIELDS}) WHERE status = 200 AND path IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, sum(requests) OVER (PARTITION BY site ORDER BY requests DESC, size, path) - requests AS before,
         sum(requests) OVER (PARTITION BY site) AS total FROM objects)
SELECT site, CAST(sum(requests) AS BIGINT) AS requests, count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE before * 100 < total * 90) AS hot_objects,
       CAST(sum(size) FILTER (WHERE before * 100 < total * 90) AS BIGINT) AS hot_bytes
FROM ranked GROUP BY site
"""


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, day, sessions, peak_sessions, peak_at)``: the most client sessions open at once at each site and UTC day."""
    sessions = host_sessions(_site_requests(spark, tables_dir), keys=("site", "host"))
    return peaks_of(sessions, "site")


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH requests AS (SELECT {SITE} AS site, host, event_time FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL),
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY site, host ORDER BY event_time) > INTERVAL 30 MINUTE AS later FROM requests),
numbered AS (SELECT *, count(*) FILTER (WHERE later) OVER (PARTITION BY site, host ORDER BY event_time) AS session FROM gaps),
sessions AS (SELECT site, host, min(event_time) AS s, max(event_time) AS e FROM numbered GROUP BY site, host, session),
days AS (
  SELECT site, CAST(d AS DATE) AS day, greatest(s, d) AS s, e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS d FROM sessions)),
starts AS (SELECT DISTINCT site, day, s AS at FROM days),
open AS (SELECT t.site, t.day, t.at, count(*) AS n FROM starts t JOIN days d ON t.site = d.site AND t.day = d.day AND d.s <= t.at AND d.e >= t.at GROUP BY ALL)
SELECT o.site, o.day, any_value(c.n) AS sessions, max(o.n) AS peak_sessions, arg_max(o.at, (o.n, -epoch_us(o.at))) AS peak_at
FROM open o JOIN (SELECT site, day, count(*) AS n FROM days GROUP BY ALL) c ON o.site = c.site AND o.day = c.day
GROUP BY o.site, o.day
"""


def traffic_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, day, status, requests, bytes, clients)`` for every combination, every subtotal (null: all) and the grand total.

    Requests are first added up per client, so the eight groupings read one row for each client, day, site and status.
    """
    timed = _site_requests(spark, tables_dir)
    by_client = timed_groups(
        timed, ["site", A.utc_day("event_us").alias("day"), "status", "host"], F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size")
    )
    return by_client.cube("site", "day", "status").agg(
        F.sum("n").cast("bigint").alias("requests"), F.sum("size").cast("bigint").alias("bytes"), F.count_distinct("host").alias("clients")
    )


TRAFFIC_SUBTOTALS_SQL = f"""
SELECT site, day, status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT host) AS clients
FROM (SELECT {SITE} AS site, CAST(event_time AS DATE) AS day, status, bytes, host FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL)
GROUP BY CUBE (site, day, status) HAVING count(*) > 0
"""


def lookalike_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, other_host, n, other_n)``: client domain names one character apart, the one with more requests first."""
    return one_edit_pairs(domain_counts(access_lines(spark, tables_dir)), "host")


LOOKALIKE_HOSTS_SQL = f"""
WITH hosts AS (SELECT host, n, {sql_utf16('host')} AS key, length(host) AS size FROM ({DOMAIN_REQUEST_COUNTS_SQL}))
SELECT a.host, b.host AS other_host, a.n, b.n AS other_n
FROM hosts a JOIN hosts b ON abs(a.size - b.size) <= 1 AND (a.n > b.n OR (a.n = b.n AND a.key < b.key))
WHERE len(list_filter(range(1, greatest(a.size, b.size) + 1), lambda i:
        CASE WHEN a.size = b.size THEN left(a.host, i - 1) = left(b.host, i - 1) AND substr(a.host, i + 1) = substr(b.host, i + 1)
             WHEN a.size > b.size THEN left(a.host, i - 1) || substr(a.host, i + 1) = b.host
             ELSE left(b.host, i - 1) || substr(b.host, i + 1) = a.host END)) > 0
"""
