"""Access-log queries over ``access_lines`` (log_id, source_file, line_no, ingested_at, line).

Each query takes the session and the folder holding the input tables and
returns a DataFrame. Unless a query says otherwise, every delivered row
counts, repeated deliveries included, and NULL lines are skipped. Where the
answer can be stated in plain SQL, the statement sits beside the query as
``<NAME>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlog.functions import access_log as A
from lexlog.functions.text import ascii_lower, utf16_key
from lexlog.operators import access as P
from lexlog.operators import billing as B
from lexlog.operators.deliveries import dedup_deliveries as dedup_rows
from lexlog.operators.deliveries import delivery_gaps as gaps
from lexlog.operators.ranking import ranked, sort_by_key
from lexlog.operators.sessions import host_sessions as sessions_of
from lexlog.operators.sessions import traffic_spikes as spikes_of
from lexlog.plans import jobs
from lexlog.plans.reference_sql import PARSED_ACCESS_LOG, REQUEST_FIELDS, is_address, is_domain
from lexlog.plans.reference_sql import utf16_key as sql_utf16
from lexlog.session import checkpoint_root, scratch_path
from lexlog.sources.tables import access_lines, table_path


def _requests(spark: SparkSession, tables_dir: str, keep=("log_id",)) -> DataFrame:
    return P.parse_access_log(access_lines(spark, tables_dir), keep=keep)


def _timed(spark: SparkSession, tables_dir: str, keep=("log_id",)) -> DataFrame:
    return P.parse_request_fields(access_lines(spark, tables_dir), keep=keep, with_micros=True)


_BILL_OF = """
SELECT {keys}, count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS DOUBLE) / 1073741824.0 AS volume_gb,
       CAST(count(*) FILTER (WHERE status = 200) AS DOUBLE) * 0.001::DOUBLE
         + CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS DOUBLE) / 1073741824.0 * 0.08::DOUBLE AS cost
FROM ({source}) GROUP BY ALL
"""


# Parsing ---------------------------------------------------------------------


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(log_id, host, status, bytes)`` by the forgiving positional parse."""
    return _requests(spark, tables_dir)


PARSE_ACCESS_LOG_SQL = PARSED_ACCESS_LOG


def parse_request_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(log_id, host, event_time, method, path, protocol, status, bytes)``."""
    return P.parse_request_fields(access_lines(spark, tables_dir))


PARSE_REQUEST_FIELDS_SQL = f"""
SELECT log_id, host, event_time, method, path, protocol, status, bytes FROM ({REQUEST_FIELDS})
"""


# Billing ---------------------------------------------------------------------


def cdn_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing program over the log table; the report goes to a scratch folder."""
    return jobs.run_cdn_billing(spark, table_path(tables_dir, "access_lines"), scratch_path(spark, "cdn-bill"))


CDN_BILLING_JOB_SQL = _BILL_OF.format(keys="host", source=PARSED_ACCESS_LOG)


def partial_content_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill of partial responses (status 206), such as video segments, for every client host."""
    return B.cdn_bill(_requests(spark, tables_dir), billed_status=206)


PARTIAL_CONTENT_BILL_SQL = CDN_BILLING_JOB_SQL.replace("status = 200", "status = 206")


def bill_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, line)``: the labelled report line per host, in host order, also written as a report.

    The bill (one row per host) is checkpointed, so the written report and
    the returned lines come from one parse of the log.
    """
    checkpoint_root(spark)
    bill = B.cdn_bill(_requests(spark, tables_dir)).checkpoint()
    jobs.write_bill_report(bill, scratch_path(spark, "bill-report"))
    return B.bill_report_line(sort_by_key(bill, "host"))


def cdn_bill_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill after removing repeated deliveries of the same file position."""
    kept = dedup_rows(access_lines(spark, tables_dir))
    return B.cdn_bill(P.parse_access_log(kept, keep=()))


_DEDUP = """
SELECT source_file, line_no,
       arg_min(log_id, (line IS NULL, ingested_at, log_id)) AS log_id,
       arg_min(ingested_at, (line IS NULL, ingested_at, log_id)) AS ingested_at,
       arg_min(line, (line IS NULL, ingested_at, log_id)) AS line,
       count(*) AS copies
FROM access_lines GROUP BY source_file, line_no
"""
DEDUP_DELIVERIES_SQL = _DEDUP

CDN_BILL_DEDUPLICATED_SQL = _BILL_OF.format(
    keys="host", source=PARSED_ACCESS_LOG.replace("FROM access_lines", f"FROM ({_DEDUP})")
)


def hourly_served_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, hour, requests, served_requests, served_bytes)`` per UTC hour of the request."""
    return P.timed_groups(
        _timed(spark, tables_dir),
        ["host", A.utc_hour("event_us").alias("hour")],
        F.count(F.lit(1)).alias("requests"),
        *B.served_aggregates(),
    )


HOURLY_SERVED_USAGE_SQL = f"""
SELECT host, date_trunc('hour', event_time) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes
FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def daily_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill per host and UTC day of the request."""
    usage = P.timed_groups(_timed(spark, tables_dir), ["host", A.utc_day("event_us").alias("day")], *B.served_aggregates())
    return B.price_usage(usage).select("host", "day", "served_requests", "served_bytes", "volume_gb", "cost")


DAILY_BILL_SQL = _BILL_OF.format(
    keys="host, CAST(event_time AS DATE) AS day",
    source=f"SELECT * FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL",
)


def bill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: hosts, billed hosts and the bill of all hosts together."""
    return B.bill_totals(B.cdn_bill(_requests(spark, tables_dir)))


BILL_TOTALS_SQL = f"""
SELECT count(*) AS hosts, count(*) FILTER (WHERE served_requests > 0) AS billed_hosts,
       CAST(coalesce(sum(served_requests), 0) AS BIGINT) AS served_requests,
       CAST(coalesce(sum(served_bytes), 0) AS BIGINT) AS served_bytes,
       CAST(coalesce(sum(served_bytes), 0) AS DOUBLE) / 1073741824.0 AS volume_gb,
       CAST(coalesce(sum(served_requests), 0) AS DOUBLE) * 0.001::DOUBLE
         + CAST(coalesce(sum(served_bytes), 0) AS DOUBLE) / 1073741824.0 * 0.08::DOUBLE AS cost
FROM ({CDN_BILLING_JOB_SQL})
"""

TOP_COST_HOSTS = 10


def top_hosts_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, host, served_requests, served_bytes, cost)``: the 10 costliest hosts."""
    bill = B.cdn_bill(_requests(spark, tables_dir)).select("host", "served_requests", "served_bytes", "cost")
    return ranked(bill, [F.col("cost").desc(), utf16_key("host")], TOP_COST_HOSTS)


TOP_HOSTS_BY_COST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cost DESC, {sql_utf16('host')}) AS INTEGER) AS rank,
       host, served_requests, served_bytes, cost
FROM ({CDN_BILLING_JOB_SQL}) ORDER BY rank LIMIT {TOP_COST_HOSTS}
"""


# Domains and addresses -----------------------------------------------------------


def top_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-domains program over the log table, with outputs in scratch folders."""
    return jobs.run_top_domains(
        spark,
        table_path(tables_dir, "access_lines"),
        scratch_path(spark, "domain-counts"),
        scratch_path(spark, "top-domains"),
    )


DOMAIN_REQUEST_COUNTS_SQL = f"""
SELECT host, count(*) AS n FROM ({PARSED_ACCESS_LOG}) WHERE {is_domain('host')} GROUP BY host
"""

TOP_DOMAINS_JOB_SQL = f"""
SELECT host, n FROM ({DOMAIN_REQUEST_COUNTS_SQL}) ORDER BY n DESC, {sql_utf16('host')} LIMIT {jobs.TOP_DOMAINS}
"""


def domain_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, n)``: requests per client domain name, any status."""
    return jobs.domain_counts(access_lines(spark, tables_dir))


def address_client_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, n, served_requests, served_bytes)`` for bare numeric-address clients."""
    requests = P.address_requests(_requests(spark, tables_dir))
    return requests.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *B.served_aggregates())


ADDRESS_CLIENT_REQUESTS_SQL = f"""
SELECT host, count(*) AS n, count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes
FROM ({PARSED_ACCESS_LOG}) WHERE {is_address('host')} GROUP BY host
"""


def ipv4_prefix_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(prefix, clients, requests, served_requests, served_bytes)`` per IPv4 /24."""
    octet = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    ipv4 = rf"\A({octet}\.{octet}\.{octet})\.{octet}\z"
    requests = _requests(spark, tables_dir).where(F.col("host").rlike(ipv4))
    per_host = requests.groupBy(F.regexp_extract("host", ipv4, 1).alias("prefix"), "host").agg(
        F.count(F.lit(1)).alias("requests"), *B.served_aggregates()
    )
    return per_host.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("requests").alias("requests"),
        F.sum("served_requests").alias("served_requests"),
        F.sum("served_bytes").cast("bigint").alias("served_bytes"),
    )


IPV4_PREFIX_USAGE_SQL = f"""
SELECT regexp_extract(host, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) AS prefix, count(DISTINCT host) AS clients,
       count(*) AS requests, count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes
FROM ({PARSED_ACCESS_LOG})
WHERE regexp_full_match(host, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND list_bool_and(list_transform(string_split(host, '.'), lambda x: CAST(x AS INTEGER) <= 255))
GROUP BY 1
"""


def domain_suffix_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(suffix, hosts, n)``: requests by the last two labels of domain names."""
    domains = P.domain_requests(_requests(spark, tables_dir).select("host"))
    suffix = F.substring_index(A.strip_trailing_dots("host"), ".", -2)
    per_host = domains.groupBy(suffix.alias("suffix"), "host").agg(F.count(F.lit(1)).alias("c"))
    return per_host.groupBy("suffix").agg(F.count(F.lit(1)).alias("hosts"), F.sum("c").alias("n"))


DOMAIN_SUFFIX_REQUESTS_SQL = f"""
SELECT array_to_string(list_slice(p, greatest(len(p) - 1, 1), len(p)), '.') AS suffix,
       count(DISTINCT host) AS hosts, count(*) AS n
FROM (SELECT host, string_split(regexp_replace(host, '\\.+$', ''), '.') AS p
      FROM ({PARSED_ACCESS_LOG}) WHERE {is_domain('host')})
GROUP BY 1
"""


def client_host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct hosts, domain-name hosts and numeric-address hosts."""
    hosts = _requests(spark, tables_dir).select("host").distinct()
    return hosts.agg(
        F.count(F.lit(1)).alias("n_hosts"),
        F.count_if(A.is_domain("host")).alias("n_domain_hosts"),
        F.count_if(A.is_address("host")).alias("n_address_hosts"),
    )


CLIENT_HOST_SUMMARY_SQL = f"""
SELECT count(*) AS n_hosts, count(*) FILTER (WHERE {is_domain('host')}) AS n_domain_hosts,
       count(*) FILTER (WHERE {is_address('host')}) AS n_address_hosts
FROM (SELECT DISTINCT host FROM ({PARSED_ACCESS_LOG}))
"""


def host_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(folded, variants, rows)``: host names that differ only in ASCII case."""
    per_host = _requests(spark, tables_dir).groupBy("host").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_host.groupBy(ascii_lower("host").alias("folded"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("c").alias("rows"))
        .where(F.col("variants") >= 2)
    )


HOST_CASE_VARIANTS_SQL = f"""
SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
       count(DISTINCT host) AS variants, count(*) AS rows
FROM ({PARSED_ACCESS_LOG}) GROUP BY 1 HAVING count(DISTINCT host) >= 2
"""


# Status and traffic mix ------------------------------------------------------------


def status_counts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, status, n)`` with status as parsed, 0 when unreadable."""
    return _requests(spark, tables_dir).groupBy("host", "status").agg(F.count(F.lit(1)).alias("n"))


STATUS_COUNTS_BY_HOST_SQL = f"SELECT host, status, count(*) AS n FROM ({PARSED_ACCESS_LOG}) GROUP BY ALL"


def bytes_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(status, requests, bytes)`` over the whole log."""
    return (
        _requests(spark, tables_dir)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


BYTES_BY_STATUS_SQL = f"""
SELECT status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM ({PARSED_ACCESS_LOG}) GROUP BY ALL
"""


def error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, requests, errors, error_share)``: share of 4xx and 5xx responses."""
    per_host = (
        _requests(spark, tables_dir)
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"))
    )
    return per_host.withColumn("error_share", F.col("errors").cast("double") / F.col("requests"))


ERROR_RATE_BY_HOST_SQL = f"""
SELECT host, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS DOUBLE) / count(*) AS error_share
FROM ({PARSED_ACCESS_LOG}) GROUP BY host
"""

TOP_PATHS = 20


def top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, path, n)``: the 20 most requested paths, query string included."""
    fields = P.parse_request_fields(access_lines(spark, tables_dir), keep=())
    counts = fields.where(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.col("n").desc(), utf16_key("path")], TOP_PATHS)


TOP_PATHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {sql_utf16('path')}) AS INTEGER) AS rank, path, n
FROM (SELECT path, count(*) AS n FROM ({REQUEST_FIELDS}) WHERE path IS NOT NULL GROUP BY path)
ORDER BY rank LIMIT {TOP_PATHS}
"""


def request_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(method, protocol, requests, served_requests, served_bytes)``."""
    fields = P.parse_request_fields(access_lines(spark, tables_dir), keep=())
    return fields.groupBy("method", "protocol").agg(F.count(F.lit(1)).alias("requests"), *B.served_aggregates())


REQUEST_MIX_SQL = f"""
SELECT method, protocol, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes
FROM ({REQUEST_FIELDS}) GROUP BY ALL
"""


# Time ----------------------------------------------------------------------------


def first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, requests, timed, first_seen, last_seen)`` by event time."""
    fields = P.parse_request_fields(access_lines(spark, tables_dir), keep=())
    return fields.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("event_time").alias("timed"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


FIRST_LAST_SEEN_SQL = f"""
SELECT host, count(*) AS requests, count(event_time) AS timed, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM ({REQUEST_FIELDS}) GROUP BY host
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, rows, late_rows, max_lag_seconds)`` per UTC day of the request."""
    timed = _timed(spark, tables_dir, keep=("ingested_at",))
    lag = A.ntz_micros("ingested_at") - F.col("event_us")
    return P.timed_groups(
        timed,
        [A.utc_day("event_us").alias("day")],
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > A.MICROS_PER_HOUR).alias("late_rows"),
        F.floor(F.max(lag) / 1_000_000).cast("bigint").alias("max_lag_seconds"),
    )


LATE_ARRIVALS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL GROUP BY 1
"""


def edge_site_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, day, requests, served_requests, served_bytes, clients)`` per logging site."""
    timed = _timed(spark, tables_dir, keep=("source_file",))
    per_host = P.timed_groups(
        timed,
        [F.substring_index("source_file", "/", 1).alias("site"), A.utc_day("event_us").alias("day"), "host"],
        F.count(F.lit(1)).alias("requests"),
        *B.served_aggregates(),
    )
    return per_host.groupBy("site", "day").agg(
        F.sum("requests").alias("requests"),
        F.sum("served_requests").alias("served_requests"),
        F.sum("served_bytes").cast("bigint").alias("served_bytes"),
        F.count(F.lit(1)).alias("clients"),
    )


EDGE_SITE_USAGE_SQL = f"""
SELECT split_part(source_file, '/', 1) AS site, CAST(event_time AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS served_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes,
       count(DISTINCT host) AS clients
FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, session_start, session_end, requests)``: sessions split by 30 idle minutes."""
    return sessions_of(_timed(spark, tables_dir, keep=()))


HOST_SESSIONS_SQL = f"""
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests
FROM (SELECT host, event_time,
             sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT host, event_time, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS prev
            FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL))
GROUP BY host, session
"""


def traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, hour, requests, mean, stddev)``: hours above mean + 3 standard deviations."""
    return spikes_of(_timed(spark, tables_dir, keep=()))


TRAFFIC_SPIKES_SQL = f"""
WITH hourly AS (
  SELECT host, date_trunc('hour', event_time) AS hour, count(*) AS requests
  FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL GROUP BY ALL),
stats AS (
  SELECT host, CAST(epoch(max(hour)) - epoch(min(hour)) AS HUGEINT) // 3600 + 1 AS S,
         CAST(sum(requests) AS HUGEINT) AS T, CAST(sum(requests * requests) AS HUGEINT) AS Q
  FROM hourly GROUP BY host)
SELECT h.host, h.hour, h.requests, CAST(T AS DOUBLE) / CAST(S AS DOUBLE) AS mean,
       sqrt(CAST(Q * S - T * T AS DOUBLE)) / CAST(S AS DOUBLE) AS stddev
FROM hourly h JOIN stats s USING (host)
WHERE Q * S - T * T > 0 AND h.requests * S - T > 0
  AND (h.requests * S - T) * (h.requests * S - T) > 9 * (Q * S - T * T)
"""


# Deliveries ------------------------------------------------------------------------


def dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file position, preferring a non-NULL line, then the earliest copy."""
    return dedup_rows(access_lines(spark, tables_dir))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source_file, rows, distinct_lines, max_line_no, missing, repeats)`` per log file."""
    return gaps(access_lines(spark, tables_dir))


DELIVERY_GAPS_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line_no,
       CAST(greatest(max(line_no) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1), 0) AS BIGINT) AS missing,
       count(*) - count(DISTINCT line_no) AS repeats
FROM access_lines GROUP BY source_file
"""


def edge_site_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, day, served_requests, served_bytes, volume_gb, cost)``: the bill of each logging site and UTC day.

    Allocates delivery cost to the sites that served it: the site is the part
    of ``source_file`` before the first '/', the day is the UTC date of the
    request, and rows without event time are left out.
    """
    timed = _timed(spark, tables_dir, keep=("source_file",))
    usage = P.timed_groups(
        timed,
        [F.substring_index("source_file", "/", 1).alias("site"), A.utc_day("event_us").alias("day")],
        *B.served_aggregates(),
    )
    return B.price_usage(usage).select("site", "day", "served_requests", "served_bytes", "volume_gb", "cost")


EDGE_SITE_BILL_SQL = _BILL_OF.format(
    keys="split_part(source_file, '/', 1) AS site, CAST(event_time AS DATE) AS day",
    source=f"SELECT * FROM ({REQUEST_FIELDS}) WHERE event_time IS NOT NULL",
)


def repeat_delivery_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, credit_requests, credit_bytes, credit)``: what repeated deliveries added to each client's bill.

    The bill over every delivered line minus the bill over one line per file position, for clients whose
    billed requests differ.
    """
    lines = access_lines(spark, tables_dir)
    billed = B.served_usage(P.parse_access_log(lines, keep=()))
    owed = B.served_usage(P.parse_access_log(dedup_rows(lines), keep=()))
    usage = ["served_requests", "served_bytes"]
    both = billed.select("host", *usage).unionByName(owed.select("host", *[(-F.col(c)).alias(c) for c in usage]))
    credits = both.groupBy("host").agg(*[F.sum(c).cast("bigint").alias(c) for c in usage]).where("served_requests <> 0")
    return B.price_usage(credits).select(
        "host",
        F.col("served_requests").alias("credit_requests"),
        F.col("served_bytes").alias("credit_bytes"),
        F.col("cost").alias("credit"),
    )


REPEAT_DELIVERY_CREDITS_SQL = f"""
SELECT host, credit_requests, credit_bytes,
       credit_requests * 0.001::DOUBLE + credit_bytes / 1073741824.0::DOUBLE * 0.08::DOUBLE AS credit
FROM (SELECT b.host, b.served_requests - coalesce(o.served_requests, 0) AS credit_requests,
             b.served_bytes - coalesce(o.served_bytes, 0) AS credit_bytes
      FROM ({CDN_BILLING_JOB_SQL}) b LEFT JOIN ({CDN_BILL_DEDUPLICATED_SQL}) o ON b.host = o.host)
WHERE credit_requests <> 0
"""

SLOT_SECONDS = 300
SLOTS_PER_DAY = 86400 // SLOT_SECONDS


def edge_bandwidth_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, month, served_bytes, peak_bytes, p95_bytes, p95_mbps)``: the bandwidth that capacity is charged by.

    A UTC month is cut into five-minute slots. The busiest twentieth of all its slots is set aside, and the largest
    slot left is the 95th percentile; slots without requests hold 0 bytes.
    """
    timed = _timed(spark, tables_dir, keep=("source_file",))
    slot = F.floor(F.col("event_us") / (SLOT_SECONDS * 1_000_000))
    slots = P.timed_groups(
        timed, [F.substring_index("source_file", "/", 1).alias("site"), slot.alias("slot")], *B.served_aggregates()
    ).where("served_requests > 0")
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("slot") / SLOTS_PER_DAY).cast("int")), "month")
    # A site has at most 8,928 slots a month, however many requests. Empty ones hold 0, which is more than a negative size.
    by_month = slots.withColumn("month", month).groupBy("site", "month").agg(
        F.sum("served_bytes").cast("bigint").alias("served_bytes"), F.collect_list(F.col("served_bytes").cast("bigint")).alias("busy")
    )
    n_slots = (F.dayofmonth(F.last_day("month")) * SLOTS_PER_DAY).cast("int")
    every = F.sort_array(F.concat("busy", F.array_repeat(F.lit(0).cast("bigint"), n_slots - F.size("busy"))), asc=False)
    return by_month.select("site", "month", "served_bytes", every.alias("every"), n_slots.alias("n_slots")).select(
        "site",
        "month",
        "served_bytes",
        F.get("every", F.lit(0)).alias("peak_bytes"),
        F.get("every", F.floor(F.col("n_slots") / 20).cast("int")).alias("p95_bytes"),
    ).withColumn("p95_mbps", F.col("p95_bytes") * 8 / SLOT_SECONDS / 1_000_000)


EDGE_BANDWIDTH_P95_SQL = f"""
SELECT *, p95_bytes * 8 / 300::DOUBLE / 1000000::DOUBLE AS p95_mbps FROM (
  SELECT site, month, CAST(sum(b) AS BIGINT) AS served_bytes,
         CAST(CASE WHEN count(*) < slots THEN greatest(max(b), 0) ELSE max(b) END AS BIGINT) AS peak_bytes,
         CAST(list_reverse_sort(list(b) || list_transform(range(slots - count(*)), lambda i: 0))[slots // 20 + 1] AS BIGINT) AS p95_bytes
  FROM (SELECT split_part(source_file, '/', 1) AS site, CAST(date_trunc('month', event_time) AS DATE) AS month,
               day(last_day(event_time)) * 288 AS slots, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, coalesce(sum(bytes), 0) AS b
        FROM ({REQUEST_FIELDS}) WHERE status = 200 AND event_time IS NOT NULL GROUP BY ALL)
  GROUP BY site, month, slots)
"""
