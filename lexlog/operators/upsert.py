"""A keyed result table kept current by merging batches, each applied once.

Spark's built-in Parquet writer has no MERGE, so every commit writes folders of its own:

    <root>/ledger/commit=<id>/      the batches that the commit applies
    <root>/snapshots/commit=<id>/   the whole table after it
    <root>/commits/                 one row, in one file, for each finished commit

The row in ``commits`` is written last. It names the commit before it and says how many batches
the ledger holds. A commit counts only if that row is there and its ledger is complete, so a run that
stops anywhere, or a lost ledger file, leads back to the last good commit, and what came after is applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.sources.tables import read_if_present

COMMITS = "commit string, previous string, batches bigint"


class BatchLedgerTable:
    """Snapshots and ledger of one keyed table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, batch_type: str = "string"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.batch_type = batch_type

    def commits(self) -> list[str]:
        """Ids of the commits that count, first to last; one for each run that found new batches."""
        ledger = read_if_present(self.spark, f"{self.root}/ledger", f"batch {self.batch_type}, commit string")
        complete = ledger.groupBy("commit").agg(F.count(F.lit(1)).alias("batches"))
        finished = read_if_present(self.spark, f"{self.root}/commits", COMMITS).join(complete, ["commit", "batches"])
        following = {row.previous: row.commit for row in finished.collect()}
        chain = [""]
        while chain[-1] in following:
            chain.append(following[chain[-1]])
        return chain[1:]

    def applied(self) -> DataFrame:
        """``(batch)`` of every batch merged so far."""
        ledger = read_if_present(self.spark, f"{self.root}/ledger", f"batch {self.batch_type}, commit string")
        return ledger.where(F.col("commit").isin(self.commits())).select("batch")

    def current(self) -> DataFrame:
        """The table as of the last commit; empty before any."""
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/commit={commits[-1]}")

    def apply(self, batches: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merges those of ``batches`` (one column, ``batch``) not yet applied, all in one commit.

        ``merge(current, new)`` returns the table after the batches in ``new``.
        Returns False when there was nothing to apply.
        """
        previous = (self.commits() or [""])[-1]
        commit = uuid.uuid4().hex
        ledger = f"{self.root}/ledger/commit={commit}"
        waiting = batches.where(F.col("batch").isNotNull()).distinct().join(self.applied(), "batch", "left_anti")
        waiting.write.parquet(ledger)
        new = self.spark.read.schema(f"batch {self.batch_type}").parquet(ledger)
        count = new.count()
        if not count:
            return False
        merge(self.current(), new).write.parquet(f"{self.root}/snapshots/commit={commit}")
        done = self.spark.createDataFrame([(commit, previous, count)], COMMITS)
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True


def merge_sums(current: DataFrame, increments: DataFrame, keys: list[str], sums: list[str], maxes: list[str] = ()) -> DataFrame:
    """Adds ``increments`` into ``current`` per key: sums of ``sums``, max of ``maxes``."""
    both = current.select(*keys, *sums, *maxes).unionByName(increments.select(*keys, *sums, *maxes))
    return both.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums], *[F.max(c).alias(c) for c in maxes]
    )
