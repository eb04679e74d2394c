"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. Between stages the documents are written as
Parquet to the shared checkpoint folder, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm import decontaminate, line_dedup, near_copies, packing, toxicity
from lexlog.llm.shingles import SIMILARITY_PERCENT
from lexlog.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, trained on all labelled documents, rejects."""
    model = toxicity.learn_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter(~F.col("toxic")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all of them.

    A document that is made of such lines to the degree that makes near copies stays as it is, since otherwise no document would
    keep what the copies have in common. The next stage keeps one of them.
    """
    found = line_dedup.drop_shared_lines(docs, copy_percent=SIMILARITY_PERCENT)
    text = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", text.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    groups = near_copies.near_copy_groups(docs)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read(spark, tables_dir, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every piece of every document in a training sequence."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one makes."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
