"""Plain-text files as a table of lines, and text reports written back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads a file or a folder of text files into one row per line: ``(line)``.

    Lines end at LF, CR or CR LF, and the final break makes no extra line. A
    leading UTF-8 byte-order mark is dropped, files whose name starts with '_'
    or '.' are skipped, compressed files (.gz, .bz2, ...) are decoded and
    bytes that are not valid UTF-8 become U+FFFD. Sub-folders are read too.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.make_valid_utf8("value").alias("line"))


def write_lines(df: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Writes one string column as UTF-8 text lines, failing if ``path`` exists.

    Rows keep the DataFrame's order: an ordered DataFrame gives part files
    whose concatenation is in order. ``single_file`` is for bounded results
    such as a top-k list or a one-line summary. Readers take one byte-order mark off the start of every
    file, so a file whose first line begins with that character gets one more.
    """
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    # The lower 33 bits number the rows of a partition, and each partition becomes one file.
    opens_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = opens_file & F.col("value").startswith(BYTE_ORDER_MARK)
    out = out.select(F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("value"))
    out.write.mode("errorifexists").text(path)
