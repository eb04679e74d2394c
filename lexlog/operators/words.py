"""Word operators over a table of text lines.

Words are maximal runs of characters other than space, tab, LF, CR and form
feed, kept exactly as written, so 'The', 'the' and 'the,' are three words.
Counting uses Spark's partial aggregation: every task combines its own
occurrences before the shuffle, which also absorbs very frequent words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlog.functions.text import byte_length, has_word, word_array


def tokenize(df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``.

    NULL, empty and blank lines give no rows.
    """
    return df.select(*keep, F.explode(word_array(text_col)).alias("word"))


def tokenize_with_position(df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Like ``tokenize`` with ``pos``, the 1-based position of the word in its line."""
    exploded = df.select(*keep, F.posexplode(word_array(text_col)).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each exact word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def filter_by_length(words: DataFrame, lengths: Sequence[int] = (3, 5)) -> DataFrame:
    """Keeps words whose UTF-8 encoding has one of the given byte lengths."""
    return words.where(byte_length("word").isin(list(lengths)))


def count_distinct_words(words: DataFrame) -> DataFrame:
    """One row ``(n_words)``: the exact number of distinct words; 0 for none.

    Planned as a distinct aggregation followed by a count, both parallel.
    """
    return words.select("word").distinct().agg(F.count(F.lit(1)).alias("n_words"))


def words_by_byte_length(counts: DataFrame) -> DataFrame:
    """Per UTF-8 byte length: distinct words and occurrences."""
    return (
        counts.groupBy(byte_length("word").cast("int").alias("byte_length"))
        .agg(F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens"))
    )


def word_document_frequency(lines: DataFrame, doc_col: str = "doc_path") -> DataFrame:
    """Per word: documents holding it (``n_docs``) and total occurrences (``n``)."""
    per_doc = tokenize(lines, keep=[doc_col]).groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("c").alias("n"))


def bigrams(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per pair of adjacent words within a line: ``(first, second)``."""
    words = lines.select(word_array(text_col).alias("w")).where(F.size("w") >= 2)
    pairs = F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("first"),
        F.slice("w", 2, F.size("w") - 1).alias("second"),
    )
    return words.select(F.explode(pairs).alias("p")).select("p.first", "p.second")


def bigram_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    return bigrams(lines, text_col).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def document_stats(lines: DataFrame, doc_col: str = "doc_path", text_col: str = "line") -> DataFrame:
    """Per document: lines, NULL lines, word occurrences, distinct words, bytes."""
    line_stats = lines.groupBy(doc_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(text_col).isNull()).alias("n_null"),
        F.coalesce(F.sum(byte_length(text_col)), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
    word_stats = (
        tokenize(lines, text_col, keep=[doc_col])
        .groupBy(doc_col, "word")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(doc_col)
        .agg(F.sum("c").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
    )
    return line_stats.join(word_stats, doc_col, "left").select(
        doc_col,
        "n_lines",
        "n_null",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "n_bytes",
    )


def repeated_lines(lines: DataFrame, doc_col: str = "doc_path", text_col: str = "line") -> DataFrame:
    """Lines holding a word that occur in at least two documents."""
    per_doc = (
        lines.where(has_word(text_col))
        .groupBy(text_col, doc_col)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_doc.groupBy(text_col)
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") >= 2)
        .select(F.col(text_col).alias("line"), "n_rows", "n_docs")
    )


def collection_of(doc_path_col: str = "doc_path"):
    """The part of a document path between the first and second '/'."""
    return F.substring_index(F.substring_index(F.col(doc_path_col), "/", 2), "/", -1)
