"""Validating ingest of raw access-log lines into a typed request table.

Well-formed lines become typed rows in a table partitioned by the UTC date of
the request; every other row goes, unchanged, to a quarantine table. Each row
gets exactly one category, so typed plus quarantined rows are the input rows.
Both tables are overwritten as a whole, so a rerun on the same input leaves
them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions.text import utf16_key
from lexlog.operators.access import classify_lines, typed_requests
from lexlog.operators.ranking import ranked
from lexlog.plans.reference_sql import REQUEST_FIELDS, field, strict_int
from lexlog.plans.reference_sql import utf16_key as sql_utf16
from lexlog.session import scratch_path
from lexlog.sources.tables import ACCESS_LINES_SCHEMA, access_lines, table_path

TYPED_COLUMNS = (
    "log_id", "source_file", "line_no", "ingested_at", "host", "event_time", "method", "path",
    "protocol", "status", "bytes", "referer", "user_agent",
)
RAW_COLUMNS = ("log_id", "source_file", "line_no", "ingested_at", "line")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with ``event_date``, quarantined raw rows with ``category``)."""
    classified = classify_lines(lines, keep_fields=True)
    typed = typed_requests(classified.where(F.col("category") == "ok"), keep=RAW_COLUMNS[:4])
    quarantine = classified.where(F.col("category") != "ok").select(*RAW_COLUMNS, "category")
    return typed, quarantine


def ingest(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Writes the typed table (partitioned by ``event_date``) and the quarantine."""
    typed, quarantine = split_lines(lines)
    typed.write.mode("overwrite").partitionBy("event_date").parquet(typed_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def read_typed(spark: SparkSession, typed_path: str) -> DataFrame:
    return spark.read.parquet(typed_path).select(*TYPED_COLUMNS)


def ingest_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests the log table into scratch folders and returns the typed rows."""
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(table_path(tables_dir, "access_lines"))
    typed_path = scratch_path(spark, "requests")
    ingest(lines, typed_path, scratch_path(spark, "quarantine"))
    return read_typed(spark, typed_path)


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, n)``: rows by the first problem that keeps them out of the typed table."""
    return classify_lines(access_lines(spark, tables_dir)).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


TOP_AGENTS = 10


def top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, user_agent, n, clients)``: the 10 most common agents of well-formed requests."""
    typed, _ = split_lines(access_lines(spark, tables_dir))
    per_host = (
        typed.where(F.col("user_agent").isNotNull())
        .groupBy("user_agent", "host")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    counts = per_host.groupBy("user_agent").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("clients"))
    return ranked(counts, [F.col("n").desc(), utf16_key("user_agent")], TOP_AGENTS)


_P = "(CASE WHEN line = '' THEN []::VARCHAR[] ELSE string_split(line, ' ') END)"
_CATEGORIZED = f"""
SELECT a.*, r.event_time, r.method, r.path, r.protocol,
  CASE WHEN a.line IS NULL THEN 'null'
       WHEN NOT regexp_matches(a.line, '[^ \\t]') THEN 'blank'
       WHEN len(string_split(a.line, ' ')) < 10 THEN 'short'
       WHEN r.event_time IS NULL THEN 'bad_time'
       WHEN r.method IS NULL OR r.protocol IS NULL THEN 'bad_request'
       WHEN NOT regexp_full_match({field(_P, 8)}, '[1-5][0-9][0-9]') THEN 'bad_status'
       WHEN NOT ({field(_P, 9)} = '-' OR {strict_int(field(_P, 9), 'BIGINT', signed=False)} IS NOT NULL) THEN 'bad_size'
       ELSE 'ok' END AS category
FROM access_lines a LEFT JOIN ({REQUEST_FIELDS}) r USING (log_id)
"""

MALFORMED_LINE_REPORT_SQL = f"SELECT category, count(*) AS n FROM ({_CATEGORIZED}) GROUP BY category"

_TAIL = "regexp_extract(line, '(?s)^(?:[^ ]* ){10}(.*)$', 1)"
_AGENTS = '^"([^"]*)" "([^"]*)"$'
INGEST_ACCESS_LOGS_SQL = f"""
SELECT log_id, source_file, line_no, ingested_at, {field(_P, 0)} AS host, event_time, method, path, protocol,
       CAST({field(_P, 8)} AS INTEGER) AS status,
       CASE WHEN {field(_P, 9)} = '-' THEN NULL ELSE CAST({field(_P, 9)} AS BIGINT) END AS bytes,
       CASE WHEN regexp_matches(line, '^(?:[^ ]* ){{10}}') AND regexp_matches({_TAIL}, '{_AGENTS}')
            THEN regexp_extract({_TAIL}, '{_AGENTS}', 1) END AS referer,
       CASE WHEN regexp_matches(line, '^(?:[^ ]* ){{10}}') AND regexp_matches({_TAIL}, '{_AGENTS}')
            THEN regexp_extract({_TAIL}, '{_AGENTS}', 2) END AS user_agent
FROM ({_CATEGORIZED}) WHERE category = 'ok'
"""

TOP_USER_AGENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {sql_utf16('user_agent')}) AS INTEGER) AS rank, user_agent, n, clients
FROM (SELECT user_agent, count(*) AS n, count(DISTINCT host) AS clients
      FROM ({INGEST_ACCESS_LOGS_SQL}) WHERE user_agent IS NOT NULL GROUP BY user_agent)
ORDER BY rank LIMIT {TOP_AGENTS}
"""

# The site of a referring URL: what follows 'scheme://' up to '/', ':', '?' or '#'.
REFERER_SITE = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)"


def referer_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site, requests, served_bytes, clients)`` per referring site of well-formed requests.

    Only referers that are URLs with a scheme and a non-empty site count;
    '-' and other values are left out. Sites keep their case.
    """
    typed, _ = split_lines(access_lines(spark, tables_dir))
    site = F.regexp_extract("referer", REFERER_SITE, 1)
    with_site = typed.where(F.col("referer").rlike(REFERER_SITE)).select(site.alias("site"), "host", "status", "bytes")
    per_host = with_site.where(F.col("site") != "").groupBy("site", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("bytes"))), F.lit(0)).alias("served_bytes"),
    )
    return per_host.groupBy("site").agg(
        F.sum("requests").alias("requests"),
        F.sum("served_bytes").cast("bigint").alias("served_bytes"),
        F.count(F.lit(1)).alias("clients"),
    )


REFERER_SITES_SQL = f"""
SELECT site, count(*) AS requests, CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes,
       count(DISTINCT host) AS clients
FROM (SELECT regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)', 1) AS site, host, status, bytes
      FROM ({INGEST_ACCESS_LOGS_SQL}) WHERE referer IS NOT NULL)
WHERE site <> '' GROUP BY site
"""
