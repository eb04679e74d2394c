"""Repeated deliveries and delivery completeness of log files.

A delivery is identified by its file position ``(source_file, line_no)``.
Positions are almost unique, so grouping on them spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file position with ``copies``, the rows delivered for it.

    The kept row has a non-NULL line when the position has one; among those,
    the earliest ``ingested_at`` and then the smallest ``log_id`` wins.
    """
    best = F.min(
        F.struct(
            F.col("line").isNull().alias("lost"),
            F.col("ingested_at"),
            F.col("log_id"),
            F.col("line"),
        )
    )
    return (
        lines.groupBy("source_file", "line_no")
        .agg(best.alias("k"), F.count(F.lit(1)).alias("copies"))
        .select("source_file", "line_no", "k.log_id", "k.ingested_at", "k.line", "copies")
    )


def delivery_gaps(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct line numbers, the largest, missing ones, repeats."""
    per_line = lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_line.groupBy("source_file")
        .agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.max("line_no").alias("max_line_no"),
            F.count_if(F.col("line_no") >= 1).alias("numbered"),
        )
        .select(
            "source_file",
            "rows",
            "distinct_lines",
            "max_line_no",
            F.greatest(F.col("max_line_no") - F.col("numbered"), F.lit(0)).cast("bigint").alias("missing"),
            (F.col("rows") - F.col("distinct_lines")).alias("repeats"),
        )
    )
