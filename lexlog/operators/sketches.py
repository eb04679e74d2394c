"""One-pass, bounded-memory summaries: distinct counts, heavy hitters, quantiles.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna style percentile aggregate; both are mergeable partial
aggregates, so they run map-side and a hot key never reaches one task whole.

Heavy hitters use the Misra-Gries summary. Each task keeps at most
``capacity`` counters over its own stream of words; when new words do not
fit, every counter drops by the (capacity+1)-th largest count and the
counters at or below zero leave. A counter then underestimates its word by at most N_task /
(capacity + 1). Summing the task summaries per word gives a summary of the
whole input whose error is at most N / (capacity + 1), and that sum is a
small ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
HEAVY_HITTER_CAPACITY = 10_000


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row holding the estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def _misra_gries(counters: pd.Series, batch_counts: pd.Series, capacity: int) -> pd.Series:
    """Adds one batch's exact counts to a Misra-Gries summary of ``capacity`` counters."""
    merged = counters.add(batch_counts, fill_value=0)
    if len(merged) > capacity:
        # Subtracting the (capacity+1)-th largest count leaves at most
        # ``capacity`` positive counters; each subtraction removes at least
        # capacity+1 units of mass, which bounds the total error.
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged


TOKENS_PER_MERGE = 1 << 18


def heavy_hitter_summary(words: DataFrame, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``(word, n_est)``: a mergeable Misra-Gries summary of the ``word`` column.

    Every estimate is below the true count by at most N / (capacity + 1),
    and every word occurring more than N / (capacity + 1) times is present.
    Each task counts chunks of about ``TOKENS_PER_MERGE`` words with Arrow's
    ``value_counts`` and folds each chunk's distinct counts into its summary.
    """

    def fold(counters: pd.Series, chunk: list) -> pd.Series:
        counted = pc.value_counts(pa.chunked_array(chunk))
        batch_counts = pd.Series(counted.field("counts").to_numpy(), index=counted.field("values").to_pandas())
        return _misra_gries(counters, batch_counts, capacity)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="int64")
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch.column(0))
            size += batch.num_rows
            if size >= TOKENS_PER_MERGE:
                counters, chunk, size = fold(counters, chunk), [], 0
        if chunk:
            counters = fold(counters, chunk)
        if len(counters):
            yield pa.RecordBatch.from_arrays(
                [pa.array(counters.index.astype(object), pa.string()), pa.array(counters.astype("int64").to_numpy())],
                names=["word", "n_est"],
            )

    partial = words.select("word").mapInArrow(summarize, "word string, n_est long")
    return partial.groupBy("word").agg(F.sum("n_est").cast("bigint").alias("n_est"))


def approx_percentiles(
    requests: DataFrame, key: str, value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per key: exact row count and approximate quantiles of ``value``.

    With ``accuracy`` a, a reported quantile sits within n / a ranks of the
    exact one.
    """
    probes = list(quantiles.values())
    summary = requests.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probes, accuracy).alias("q")
    )
    return summary.select(
        key, "n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(quantiles)]
    )
