"""Parsing and validation of raw access-log lines.

Two parses share one field layout. The forgiving parse keeps every non-NULL
line and turns an unreadable status or size into 0, as the billing programs
read their input. The request parse adds event time, method, path and
protocol. Validation decides which lines may enter the typed request table
and names the first problem of every other line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.functions import access_log as A


def with_fields(lines: DataFrame, keep: Sequence[str], line_col: str = "line", all_rows: bool = False) -> DataFrame:
    """``keep`` columns, the line and its split fields, computed once per row."""
    if not all_rows:
        lines = lines.where(F.col(line_col).isNotNull())
    extra = [] if line_col in keep else [F.col(line_col)]
    # A one-row generator holds the split: filters on anything derived from
    # it stay above it instead of being rewritten to split the line again.
    return lines.select(*keep, *extra, F.explode(F.array(A.fields(line_col))).alias(A.FIELDS))


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("log_id",), line_col: str = "line") -> DataFrame:
    """``keep`` columns plus ``host``, ``status`` and ``bytes`` for each non-NULL line."""
    parts = F.col(A.FIELDS)
    return with_fields(lines, keep, line_col).select(
        *keep,
        A.host_of(parts).alias("host"),
        A.status_of(parts).alias("status"),
        A.size_of(parts).alias("bytes"),
    )


def parse_request_fields(
    lines: DataFrame,
    keep: Sequence[str] = ("log_id",),
    line_col: str = "line",
    with_micros: bool = False,
    with_agent: bool = False,
) -> DataFrame:
    """Adds event time (UTC), method, path and protocol to the forgiving parse.

    ``with_micros`` also keeps ``event_us``, the event time in microseconds,
    which hour and day bucketing use; ``with_agent`` adds ``referer`` and ``user_agent`` of
    the combined format (NULL when the line does not carry them).
    """
    parts = F.col(A.FIELDS)
    micros = A.event_micros(parts)
    method = A.method_of(parts)
    cols: list[Column] = [
        *[F.col(k) for k in keep],
        A.host_of(parts).alias("host"),
        A.micros_to_timestamp(micros).alias("event_time"),
        method.alias("method"),
        A.path_of(parts, method).alias("path"),
        A.protocol_of(parts).alias("protocol"),
        A.status_of(parts).alias("status"),
        A.size_of(parts).alias("bytes"),
    ]
    if with_micros:
        cols.append(micros.alias("event_us"))
    if with_agent:
        referer, agent = A.referer_and_agent(parts)
        cols += [referer.alias("referer"), agent.alias("user_agent")]
    return with_fields(lines, keep, line_col).select(*cols)


def timed_groups(requests: DataFrame, keys: Sequence[Column | str], *aggs: Column) -> DataFrame:
    """Aggregates requests that have an event time, grouped by time-derived keys.

    Rows without event time land in a group whose time keys are NULL, which
    is dropped after the aggregation by its count of timed rows. Filtering
    the raw rows instead would be pushed below the parse and evaluate the
    event-time expression twice per row.
    """
    return (
        requests.groupBy(*keys)
        .agg(*aggs, F.count("event_us").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def domain_requests(requests: DataFrame) -> DataFrame:
    """Keeps requests whose host is a domain name."""
    return requests.where(A.is_domain("host"))


def host_request_counts(requests: DataFrame) -> DataFrame:
    """``(host, n)``: requests per host, whatever their status."""
    return requests.groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def address_requests(requests: DataFrame) -> DataFrame:
    """Keeps requests whose host is a bare numeric address."""
    return requests.where(A.is_address("host"))


# Problems that keep a row out of the typed request table, in checking order.
CATEGORIES = ("null", "blank", "short", "bad_time", "bad_request", "bad_status", "bad_size", "ok")


def line_category(line_col: str = "line", parts: Column | None = None) -> Column:
    """The first problem of a raw line, or 'ok' when it is well formed.

    ``parts`` is the line's split fields when a projection already has them.
    """
    line = F.col(line_col)
    parts = A.fields(line) if parts is None else parts
    return (
        F.when(line.isNull(), "null")
        .when(~line.rlike(r"[^ \t]"), "blank")
        .when(F.size(parts) < 10, "short")
        .when(A.event_micros(parts).isNull(), "bad_time")
        .when(A.method_of(parts).isNull() | A.protocol_of(parts).isNull(), "bad_request")
        .when(~A.is_valid_status_text(parts), "bad_status")
        .when(~A.is_valid_size_text(parts), "bad_size")
        .otherwise("ok")
    )


def classify_lines(lines: DataFrame, line_col: str = "line", keep_fields: bool = False) -> DataFrame:
    """Adds ``category``: the first problem of each row, or 'ok'.

    With ``keep_fields`` the split fields stay as column ``FIELDS`` for
    ``typed_requests``, so the line is split once for both.
    """
    with_parts = with_fields(lines, lines.columns, line_col, all_rows=True)
    extra = [A.FIELDS] if keep_fields else []
    return with_parts.select(*lines.columns, *extra, line_category(line_col, F.col(A.FIELDS)).alias("category"))


def typed_requests(ok_lines: DataFrame, keep: Sequence[str], line_col: str = "line") -> DataFrame:
    """The typed request row of each well-formed line.

    ``bytes`` is NULL for a size of '-'; ``referer`` and ``user_agent`` come
    from the combined format's two quoted fields when the line has exactly
    those after the size. Uses the split fields when ``ok_lines`` has them.
    """
    if A.FIELDS not in ok_lines.columns:
        ok_lines = with_fields(ok_lines, keep, line_col)
    parts = F.col(A.FIELDS)
    # Event time and the text after the size each feed several columns.
    # Computing them in projections of their own keeps every generated
    # method small enough for the JIT compiler.
    timed = ok_lines.select(*keep, A.FIELDS, A.event_micros(parts).alias("_event_us"))
    tailed = timed.select(*keep, A.FIELDS, "_event_us", A.after_size(parts).alias("_rest"))
    micros = F.col("_event_us")
    size_text = A.field(parts, A.SIZE)
    referer, agent = A.agents_of_rest(F.col("_rest"))
    return tailed.select(
        *keep,
        A.host_of(parts).alias("host"),
        A.micros_to_timestamp(micros).alias("event_time"),
        A.method_of(parts).alias("method"),
        A.field(parts, A.PATH).alias("path"),
        A.protocol_of(parts).alias("protocol"),
        A.field(parts, A.STATUS).try_cast("int").alias("status"),
        F.when(size_text != "-", size_text.try_cast("bigint")).alias("bytes"),
        referer.alias("referer"),
        agent.alias("user_agent"),
        A.utc_day(micros).alias("event_date"),
    )
