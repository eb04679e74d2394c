"""Declared schemas and readers for the raw input tables.

Reading with a declared schema avoids inference and makes a drifted file fail
loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCESS_LINES_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

TEXT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("doc_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SAVED_COUNTS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("kind", StringType()),
        StructField("file_path", StringType()),
        StructField("line", StringType()),
    ]
)

LABELLED_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("line", StringType()),
        StructField("label", StringType()),
    ]
)

LABELLED_TEXTS_SCHEMA = StructType([*TEXT_LINES_SCHEMA.fields, StructField("language", StringType())])

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "saved_counts": SAVED_COUNTS_SCHEMA,
    "labelled_requests": LABELLED_REQUESTS_SCHEMA,
    "labelled_texts": LABELLED_TEXTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one of the input tables from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder that a job may not have written yet: without the folder, no rows.

    Any other failure to read it is raised, so a damaged state is never taken for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_counts")
