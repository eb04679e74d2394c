"""Count tables stored as ``key<TAB>count`` text, and the labelled reports.

Saved count tables are the hand-off format between counting and ranking: one
line per key, no header, no quoting. Reloading them follows the rules of the
ranking stage that reads them: the line is cut at runs of the five word
separators, the first token is the key and the second the count; missing
fields get defaults, and a count that is not an integer fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions.numbers import strict_int
from lexlog.functions.text import word_array
from lexlog.sources.text_files import read_lines, write_lines

# Defaults for a line without key or without count, per kind of key.
WORD_DEFAULTS = ("empty", 999)
HOST_DEFAULTS = ("null", 0)
DEFAULTS = {"words": WORD_DEFAULTS, "hosts": HOST_DEFAULTS}


def parse_count_line(
    line: Column, default_key: Column, default_count: Column, count_type: str = "int"
) -> tuple[Column, Column]:
    """(key, n) of one saved line; raises for a count that is not an integer.

    ``count_type`` bounds the count: 'int' for 32-bit tables, 'bigint' for
    tables whose counts may exceed 2^31.
    """
    tokens = word_array(line)
    key_token = F.get(tokens, 0)
    count_token = F.get(tokens, 1)
    key = F.coalesce(key_token, default_key)
    parsed = strict_int(count_token, count_type)
    n = (
        F.when(count_token.isNull(), default_count.cast("bigint"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("not an integer count: "), count_token)).cast("bigint"))
        .otherwise(parsed.cast("bigint"))
    )
    return key, n


def reload_count_lines(lines: DataFrame, kind: Column | str = "kind", line_col: str = "line") -> DataFrame:
    """Adds typed ``key`` and ``n`` to rows of saved lines, per row's kind."""
    kind_col = F.col(kind) if isinstance(kind, str) else kind
    default_key = F.when(kind_col == "hosts", F.lit(HOST_DEFAULTS[0])).otherwise(F.lit(WORD_DEFAULTS[0]))
    default_n = F.when(kind_col == "hosts", F.lit(HOST_DEFAULTS[1])).otherwise(F.lit(WORD_DEFAULTS[1]))
    key, n = parse_count_line(F.col(line_col), default_key, default_n)
    return lines.withColumn("key", key).withColumn("n", n)


def read_counts(spark: SparkSession, path: str, kind: str = "words", count_type: str = "int") -> DataFrame:
    """Reads a saved count folder into ``(key, n)`` with the defaults of ``kind``."""
    default_key, default_n = DEFAULTS[kind]
    key, n = parse_count_line(F.col("line"), F.lit(default_key), F.lit(default_n), count_type)
    return read_lines(spark, path).select(key.alias("key"), n.alias("n"))


def count_lines(counts: DataFrame, key_col: str, n_col: str = "n") -> DataFrame:
    """``key<TAB>count`` text of each row, keys written exactly as they are."""
    return counts.select(F.concat_ws("\t", F.col(key_col), F.col(n_col).cast("string")).alias("value"))


def write_counts(counts: DataFrame, key_col: str, path: str, n_col: str = "n", single_file: bool = False) -> None:
    """Writes a count table as ``key<TAB>count`` lines, failing if ``path`` exists."""
    write_lines(count_lines(counts, key_col, n_col), "value", path, single_file=single_file)


def summary_line(df: DataFrame, label: str, value_col: str) -> DataFrame:
    """``label<TAB>value`` for each row of a one-row aggregate."""
    return df.select(F.concat_ws("\t", F.lit(label), F.col(value_col).cast("string")).alias("value"))


def write_summary(df: DataFrame, label: str, value_col: str, path: str) -> None:
    """Writes a one-row aggregate as the single line ``label<TAB>value``."""
    write_lines(summary_line(df, label, value_col), "value", path, single_file=True)
