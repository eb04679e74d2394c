"""Result tables kept current by merging batches of newly arrived input.

* the running CDN bill per host, merged from daily batches of log lines
  (batch = UTC date of ``ingested_at``, applied in date order);
* the corpus word table with document frequencies, merged from new documents
  (batch = one ``doc_path``; all that are new go into one commit).

Both keep a ledger of applied batches next to the table, skip batches already
applied and resume after a stop from the first batch not yet applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.operators.access import parse_access_log
from lexlog.operators.billing import price_usage, served_usage
from lexlog.operators.upsert import BatchLedgerTable, merge_sums
from lexlog.operators.words import tokenize
from lexlog.plans.reference_sql import REQUEST_FIELDS, words_of
from lexlog.session import scratch_path
from lexlog.sources.tables import access_lines, text_lines

BILL_STATE = "host string, served_requests bigint, served_bytes bigint, last_batch date"
WORD_STATE = "word string, n bigint, n_docs bigint"


def bill_upsert(spark: SparkSession, lines: DataFrame, state_root: str, max_commits: int | None = None) -> DataFrame:
    """Merges every pending daily batch of ``lines`` into the running bill, one commit a day, in date order.

    Returns ``(host, served_requests, served_bytes, volume_gb, cost,
    last_batch)``, priced from the merged integer sums. ``max_commits`` stops early, as a stopped job would.
    """
    table = BatchLedgerTable(spark, state_root, BILL_STATE, batch_type="date")
    # The days are listed once; their number is bounded by the calendar,
    # not by the data, so each commit reads only its own day's rows.
    arrived = lines.select(F.to_date("ingested_at").alias("batch")).where("batch IS NOT NULL").distinct()
    days = [r[0] for r in arrived.join(table.applied(), "batch", "left_anti").orderBy("batch").collect()]

    def merge_day(day: dt.date, current: DataFrame) -> DataFrame:
        start = dt.datetime.combine(day, dt.time())
        # A range on the raw column lets Parquet skip row groups of other days.
        todays = lines.where(
            (F.col("ingested_at") >= F.lit(start.isoformat(" ")).cast("timestamp_ntz"))
            & (F.col("ingested_at") < F.lit((start + dt.timedelta(days=1)).isoformat(" ")).cast("timestamp_ntz"))
        )
        usage = served_usage(parse_access_log(todays, keep=())).withColumn("last_batch", F.lit(day))
        return merge_sums(current, usage, ["host"], ["served_requests", "served_bytes"], ["last_batch"])

    for day in days[:max_commits]:
        table.apply(spark.createDataFrame([(day,)], "batch date"), lambda current, _, day=day: merge_day(day, current))
    return price_usage(table.current()).select(
        "host", "served_requests", "served_bytes", "volume_gb", "cost", "last_batch"
    )


def incremental_bill_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running bill after merging every daily batch of the log table."""
    return bill_upsert(spark, access_lines(spark, tables_dir), scratch_path(spark, "bill-state"))


def word_counts_upsert(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """Merges every document of ``lines`` that is not yet applied into the word table, all in one commit.

    Returns ``(word, n, n_docs)``.
    """
    table = BatchLedgerTable(spark, state_root, WORD_STATE)

    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        arrived = lines.join(new.withColumnRenamed("batch", "doc_path"), "doc_path", "left_semi")
        per_doc = tokenize(arrived, keep=["doc_path"]).groupBy("word", "doc_path").agg(F.count(F.lit(1)).alias("c"))
        counts = per_doc.groupBy("word").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_docs"))
        return merge_sums(current, counts, ["word"], ["n", "n_docs"])

    table.apply(lines.select(F.col("doc_path").alias("batch")), merge)
    return table.current()


def incremental_word_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word table after merging every document of the corpus table."""
    return word_counts_upsert(spark, text_lines(spark, tables_dir), scratch_path(spark, "word-state"))


INCREMENTAL_BILL_UPSERT_SQL = f"""
SELECT host, served_requests, served_bytes, volume_gb, cost, last_batch FROM (
  SELECT host, count(*) FILTER (WHERE status = 200) AS served_requests,
         CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS served_bytes,
         CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS DOUBLE) / 1073741824.0 AS volume_gb,
         CAST(count(*) FILTER (WHERE status = 200) AS DOUBLE) * 0.001::DOUBLE
           + CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS DOUBLE) / 1073741824.0 * 0.08::DOUBLE AS cost,
         max(CAST(ingested_at AS DATE)) AS last_batch
  FROM ({REQUEST_FIELDS}) GROUP BY host)
"""

INCREMENTAL_WORD_COUNTS_UPSERT_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT doc_path) AS n_docs
FROM (SELECT doc_path, unnest({words_of('line')}) AS word FROM text_lines) GROUP BY word
"""
