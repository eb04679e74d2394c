"""Exactly-once targets for ``foreachBatch``.

A micro-batch can be delivered again after a failure (same id, same rows).
Both sinks here make that harmless: each writes a micro-batch into a folder
of its own id with overwrite, so a replay replaces rather than adds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.sources.tables import read_if_present


class KeyedUpsert:
    """Keeps the latest row of every key written by an update-mode aggregation.

    Update-mode micro-batches hold the new full value of every key that
    changed. Each micro-batch is stored as it is, under
    ``<root>/changes/batch=<id>``; a replayed batch overwrites its own folder.
    The current table is the latest row of each key: the last compacted
    snapshot plus every change folder after it. Every ``compact_every``
    batches the current table is written as a new snapshot, under
    ``<root>/snapshots/upto=<id>``, so a micro-batch costs a write of its own
    changed rows and reads stay bounded.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.columns = [f.strip().split(" ")[0] for f in schema.split(",")]
        self.compact_every = compact_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.select(*self.columns).write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.latest(upto=batch_id).write.mode("overwrite").parquet(f"{self.root}/snapshots/upto={batch_id}")

    def _snapshot(self, upto: int | None) -> tuple[DataFrame, int]:
        """The newest snapshot taken before batch ``upto``, with its batch id.

        A replayed batch may write its own snapshot again, so it never reads that one.
        """
        snapshots = read_if_present(self.spark, f"{self.root}/snapshots", f"{self.schema}, upto bigint")
        if upto is not None:
            snapshots = snapshots.where(F.col("upto") < upto)
        newest = snapshots.select(F.max("upto")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], self.schema), -1
        return snapshots.where(F.col("upto") == newest).select(*self.columns), newest

    def latest(self, upto: int | None = None) -> DataFrame:
        """The latest row of every key, over batches up to ``upto`` (default: all)."""
        base, since = self._snapshot(upto)
        rows = base.withColumn("_batch", F.lit(since).cast("long"))
        changes = read_if_present(self.spark, f"{self.root}/changes", f"{self.schema}, batch bigint")
        changes = changes.where(F.col("batch") > since)
        if upto is not None:
            changes = changes.where(F.col("batch") <= upto)
        rows = rows.unionByName(changes.select(*self.columns, F.col("batch").alias("_batch")))
        newest = F.max_by(F.struct(*self.columns), "_batch")
        values = [c for c in self.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(newest.alias("_row")).select(
            *self.keys, *[F.col("_row").getField(c).alias(c) for c in values]
        ).select(*self.columns)

    def read(self) -> DataFrame:
        return self.latest()


class BatchFolders:
    """Writes each micro-batch to ``<root>/batch=<id>``, replacing a replayed one.

    ``split`` turns a micro-batch into named outputs, each written under its
    own sub-folder: ``<root>/<name>/batch=<id>``.
    """

    def __init__(self, root: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
        self.root = root.rstrip("/")
        self.split = split

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        outputs = self.split(batch)
        # The batch is read once per output; keep it only when read again.
        reused = len(outputs) > 1
        if reused:
            batch.persist()
        try:
            for name, rows in outputs.items():
                rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        finally:
            if reused:
                batch.unpersist()

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All rows written under ``name``, without the batch column."""
        columns = [f.strip().split(" ")[0] for f in schema.split(",")]
        return read_if_present(spark, f"{self.root}/{name}", schema).select(*columns)
