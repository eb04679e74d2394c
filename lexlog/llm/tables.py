"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.session import checkpoint_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Texts of at most ``rows_per_label`` labelled documents of each label 0 and 1.

    Rows are chosen by a hash of the id, so every run takes the same ones. Only
    ids and labels are ranked; the chosen ids, at most twice ``rows_per_label``,
    are broadcast to the scan of the texts.
    """
    chosen = None
    for value in (0, 1):
        part = (
            labels.filter((F.col(label) == value) & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_label)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
