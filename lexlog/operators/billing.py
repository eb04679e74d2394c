"""CDN billing: served usage per key and its price.

Only status 200 is billed, but every host appears, so the status test is a
conditional aggregate rather than a filter. Cost is computed once per row of
the result from the integer sums, never per request, so it does not depend on
row order. Rates are flat: no currency, tiers or rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.functions.numbers import java_double_text

BILLED_STATUS = 200
PER_REQUEST = 0.001
PER_GB = 0.08
BYTES_PER_GB = float(1 << 30)


def served_aggregates(status: str = "status", size: str = "bytes", billed_status: int = BILLED_STATUS) -> list[Column]:
    ok = F.col(status) == billed_status
    return [
        F.count_if(ok).alias("served_requests"),
        F.coalesce(F.sum(F.when(ok, F.col(size))), F.lit(0)).cast("bigint").alias("served_bytes"),
    ]


def served_usage(requests: DataFrame, keys: Sequence[str] = ("host",), billed_status: int = BILLED_STATUS) -> DataFrame:
    """Per key: count and byte sum of billed requests; keys without any get zeros."""
    return requests.groupBy(*keys).agg(*served_aggregates(billed_status=billed_status))


def volume_gb(served_bytes: Column) -> Column:
    return served_bytes.cast("double") / BYTES_PER_GB


def cost(served_requests: Column, volume: Column, per_request: float = PER_REQUEST, per_gb: float = PER_GB) -> Column:
    return served_requests.cast("double") * F.lit(per_request) + volume * F.lit(per_gb)


def price_usage(usage: DataFrame, per_request: float = PER_REQUEST, per_gb: float = PER_GB) -> DataFrame:
    """Adds ``volume_gb`` (bytes / 2^30) and ``cost`` to served usage."""
    vol = volume_gb(F.col("served_bytes"))
    return usage.withColumn("volume_gb", vol).withColumn(
        "cost", cost(F.col("served_requests"), F.col("volume_gb"), per_request, per_gb)
    )


def cdn_bill(
    requests: DataFrame, per_request: float = PER_REQUEST, per_gb: float = PER_GB, billed_status: int = BILLED_STATUS
) -> DataFrame:
    """One bill row per host: requests and bytes with the billed status, volume and cost."""
    return price_usage(served_usage(requests, billed_status=billed_status), per_request, per_gb).select(
        "host", "served_requests", "served_bytes", "volume_gb", "cost"
    )


def bill_totals(bill: DataFrame, per_request: float = PER_REQUEST, per_gb: float = PER_GB) -> DataFrame:
    """One row: hosts, billed hosts, and the bill of the summed usage."""
    totals = bill.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(F.col("served_requests") > 0).alias("billed_hosts"),
        F.coalesce(F.sum("served_requests"), F.lit(0)).cast("bigint").alias("served_requests"),
        F.coalesce(F.sum("served_bytes"), F.lit(0)).cast("bigint").alias("served_bytes"),
    )
    return price_usage(totals, per_request, per_gb)


REPORT_LABELS = (
    "    total number of requests : ",
    "    total volume of transferred data : ",
    " GB",
    "    CDN costs : ",
)


def bill_report_line(bill: DataFrame) -> DataFrame:
    """``(host, line)``: the labelled report line of each bill row.

    The line is host, TAB and the labelled figures; doubles print as Java
    does, e.g. 9.5367431640625E-7. The byte total is not printed.
    """
    requests_label, volume_label, unit, cost_label = REPORT_LABELS
    line = F.concat(
        F.col("host"),
        F.lit("\t" + requests_label),
        F.col("served_requests").cast("string"),
        F.lit(volume_label),
        java_double_text(F.col("volume_gb")),
        F.lit(unit + cost_label),
        java_double_text(F.col("cost")),
    )
    return bill.select("host", line.alias("line"))
