"""Streaming jobs over arriving log and corpus lines.

Every job takes a streaming DataFrame of raw rows (``access_lines`` or
``text_lines`` columns), an output folder and a checkpoint folder. Progress
(source offsets) and aggregation state live in the checkpoint, so a job
stopped at any point resumes where it left off; the sinks are idempotent per
micro-batch, so nothing is written twice. ``run_available`` runs a job over
whatever has arrived and stops, which is how a scheduled job would use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexlog.functions.access_log import MICROS_PER_DAY, ntz_micros
from lexlog.operators.access import domain_requests, parse_access_log, parse_request_fields
from lexlog.operators.billing import price_usage, served_aggregates
from lexlog.operators.ranking import top_k
from lexlog.operators.words import tokenize
from lexlog.plans.ingest import split_lines
from lexlog.sources.tables import ACCESS_LINES_SCHEMA, TEXT_LINES_SCHEMA, read_if_present
from lexlog.streaming.sinks import BatchFolders, KeyedUpsert

USAGE_STATE = "host string, served_requests bigint, served_bytes bigint"
WORD_STATE = "word string, n bigint"
DOMAIN_STATE = "host string, n bigint"


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, with the table's declared schema."""
    schema = {"access_lines": ACCESS_LINES_SCHEMA, "text_lines": TEXT_LINES_SCHEMA}[table]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Waits for a job started with the available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Per-host bill ------------------------------------------------------------------------


def start_served_usage(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``(host, served_requests, served_bytes)`` current in a host-keyed table."""
    usage = parse_access_log(lines, keep=()).groupBy("host").agg(*served_aggregates())
    sink = KeyedUpsert(lines.sparkSession, output, USAGE_STATE, ["host"])
    writer = usage.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, available_now)


def served_usage_table(spark: SparkSession, output: str) -> DataFrame:
    """The current bill: ``(host, served_requests, served_bytes, volume_gb, cost)``."""
    table = KeyedUpsert(spark, output, USAGE_STATE, ["host"]).read()
    return price_usage(table).select("host", "served_requests", "served_bytes", "volume_gb", "cost")


# Word counts -------------------------------------------------------------------------


def start_word_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``(word, n)`` current in a word-keyed table."""
    counts = tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sink = KeyedUpsert(lines.sparkSession, output, WORD_STATE, ["word"])
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, available_now)


def word_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return KeyedUpsert(spark, output, WORD_STATE, ["word"]).read()


# Domain counts -----------------------------------------------------------------------


def start_domain_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the full ``(host, n)`` domain count table current."""
    counts = domain_requests(parse_access_log(lines, keep=()).select("host")).groupBy("host").agg(
        F.count(F.lit(1)).alias("n")
    )
    sink = KeyedUpsert(lines.sparkSession, output, DOMAIN_STATE, ["host"])
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, available_now)


def domain_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return KeyedUpsert(spark, output, DOMAIN_STATE, ["host"]).read()


def current_top_domains(spark: SparkSession, output: str, k: int = 5) -> DataFrame:
    return top_k(domain_counts_table(spark, output), "host", k)


# Validating ingest ---------------------------------------------------------------------

TYPED_STREAM = (
    "log_id bigint, host string, event_time timestamp, method string, path string, protocol string, "
    "status int, bytes bigint"
)
QUARANTINE_STREAM = "log_id bigint, source_file string, line_no bigint, ingested_at timestamp_ntz, line string, category string"


def _split_for_folders(batch: DataFrame) -> dict[str, DataFrame]:
    typed, quarantine = split_lines(batch)
    return {"typed": typed, "quarantine": quarantine}


def start_ingest(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends typed rows and quarantined rows of each micro-batch to their tables."""
    sink = BatchFolders(output, _split_for_folders)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, available_now)


def ingested_table(spark: SparkSession, output: str, name: str = "typed") -> DataFrame:
    schema = TYPED_STREAM if name == "typed" else QUARANTINE_STREAM
    return BatchFolders(output, _split_for_folders).read(spark, name, schema)


# Dropping repeated deliveries -----------------------------------------------------------

DELIVERY = "source_file string, line_no bigint, log_id bigint, ingested_at timestamp_ntz, line string"


def _new_positions(batch: DataFrame) -> dict[str, DataFrame]:
    first_time_seen = F.col("first_batch") == F.col("last_batch")
    passed = batch.where(first_time_seen).select(
        "source_file",
        "line_no",
        F.col("first").getField("log_id").alias("log_id"),
        F.col("first").getField("ingested_at").alias("ingested_at"),
        F.col("first").getField("line").alias("line"),
    )
    return {"passed": passed}


def start_dedup(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Passes each file position on once, keeping seen positions as checkpointed state.

    Rows with a NULL line are dropped. A streaming aggregation keeps, per
    position, the earliest copy by (``ingested_at``, ``log_id``) and the
    times of the first and the latest micro-batch that held the position
    (``current_timestamp`` is fixed per micro-batch). In update mode every
    position of a micro-batch is emitted; it is new exactly when its first
    and latest micro-batch are this one, and only those rows are written.
    Repeats arriving at any later time are dropped. Everything runs in the
    JVM; for very long streams, use the RocksDB state store.
    """
    positions = (
        lines.where(F.col("line").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("source_file", "line_no")
        .agg(
            F.min(F.struct("ingested_at", "log_id", "line")).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    sink = BatchFolders(output, _new_positions)
    writer = positions.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, available_now)


def passed_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """``(source_file, line_no, log_id, ingested_at, line)`` of every position passed on."""
    return BatchFolders(output, _new_positions).read(spark, "passed", DELIVERY)


def read_file_sink(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Committed rows of a file-sink output (its log excludes uncommitted files)."""
    return read_if_present(spark, output, schema)


# Hourly requests with a lateness allowance -----------------------------------------------

HOURLY = "host string, hour timestamp, requests bigint"
LATENESS = "2 hours"


def start_hourly_requests(
    lines: DataFrame, output: str, checkpoint: str, lateness: str = LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Requests per host and UTC hour of event time, emitted once the hour closes.

    An hour closes when the watermark (latest event time seen minus
    ``lateness``) passes its end; lines arriving for a closed hour are
    dropped. Closed hours are appended to a Parquet table.
    """
    timed = parse_request_fields(lines, keep=()).where(F.col("event_time").isNotNull())
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy("host", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("host", F.col("window.start").alias("hour"), "requests")
    )
    writer = (
        hourly.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _start(writer, available_now)


# Recovery from server errors ---------------------------------------------------------------

RECOVERED = "log_id bigint, host string, path string, failed_at timestamp, recovered_at timestamp"
RECOVERY_WINDOW = "1 hour"
CLOCK_DAYS = 3


def start_error_recovery(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Matches requests that failed with a server error to successes of the same client on the same path within the next hour.

    Both sides may arrive first, up to days late. Lines that arrived more than ``CLOCK_DAYS`` before or after the time that they
    carry take no part, so with lines read in the order of their arrival none comes later than twice that behind
    the newest. The watermark allows for it, and rows that nothing can match any more leave the state.
    """
    lateness = f"{2 * CLOCK_DAYS} days"
    failures = _timed_requests(lines, "status between 500 and 599").select("log_id", "host", "path", F.col("event_time").alias("failed_at"))
    successes = _timed_requests(lines, "status = 200").select(
        F.col("host").alias("again_host"), F.col("path").alias("again_path"), F.col("event_time").alias("recovered_at")
    )
    # A client's successes on a path within one second count once, so a busy pair adds at most 3,600 rows an hour.
    successes = successes.withWatermark("recovered_at", lateness).dropDuplicates(["again_host", "again_path", "recovered_at"])
    same = "host = again_host AND path = again_path"
    soon = f"recovered_at >= failed_at AND recovered_at <= failed_at + INTERVAL {RECOVERY_WINDOW}"
    matches = failures.withWatermark("failed_at", lateness).join(successes, F.expr(f"{same} AND {soon}"))
    writer = matches.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(BatchFolders(output, _first_matches))
    return _start(writer, available_now)


def _timed_requests(lines: DataFrame, status: str) -> DataFrame:
    """Requests with a path and the given status that arrived within ``CLOCK_DAYS`` of the time that they carry.

    Both sides of the match parse every line. The status is checked first, since it costs little to read and the event time
    much; so the few failures are found without the times of all other requests.
    """
    fields = parse_request_fields(lines.where("ingested_at is not null"), keep=("log_id", "ingested_at"), with_micros=True)
    off = F.abs(ntz_micros("ingested_at") - F.col("event_us"))
    return fields.where(status).where(F.col("path").isNotNull() & (off <= CLOCK_DAYS * MICROS_PER_DAY))


def _first_matches(batch: DataFrame) -> dict[str, DataFrame]:
    return {"recovered": batch.groupBy("log_id", "host", "path", "failed_at").agg(F.min("recovered_at").alias("recovered_at"))}


def error_recovery_table(spark: SparkSession, output: str) -> DataFrame:
    """``(log_id, host, path, failed_at, recovered_at)``: every failure with a match so far, and its earliest success."""
    return _first_matches(BatchFolders(output, _first_matches).read(spark, "recovered", RECOVERED))["recovered"]


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

