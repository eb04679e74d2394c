"""Removal of lines that many documents share, such as menus, notices and boilerplate.

Only hashes of lines travel. They are range-partitioned and sorted by document
and position, so the first occurrence of a line in each document is seen by comparing neighbours.
The answer is one compressed bitmap per document that loses a line; texts stay
where they are until it is applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlog.llm.tables import read, stored

MIN_DOCS = 10
BLANKS = " \t\n\x0b\f\r"
SALTS = 64  # parts into which the occurrences of one line are split


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at the ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of the lines that documents keep, for documents that lose some.

    A line is lost when its key has a character and occurs in at least ``min_docs``
    documents. Returns doc_id, version (hash of the text, which tells rows with the same id apart)
    and keep: 64 bits per entry, by line number divided by 64; a missing entry keeps all its lines. Repeated
    rows share a bitmap. Rows with a null id count as one document.
    """
    occurrences = stored(
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .withColumn("key", line_key(F.col("line")))
        .filter(F.col("key") != "")
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-hashes",
    )
    # A line that fills a third of the corpus is spread over SALTS neighbouring ranges.
    ranged = occurrences.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).repartitionByRange("h1", "h2", "salt")
    order = Window.partitionBy("h1", "h2", "salt").orderBy("doc_id", "pos")
    first = (F.row_number().over(order) == 1) | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(order))
    shared = (
        ranged.select("h1", "h2", first.alias("first"))
        .filter("first")
        .groupBy("h1", "h2")
        .count()
        .filter(F.col("count") >= min_docs)
        .select("h1", "h2")
    )
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        occurrences.join(shared, ["h1", "h2"])
        .groupBy("doc_id", "version", F.expr("pos div 64").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, copy_percent: int | None = None) -> DataFrame:
    """Every row with the lines that it keeps as ``text``, plus n_lines and n_dropped.

    Kept lines are joined by line feeds; a document that loses all its lines has an empty text, and so
    has one whose text is null. With ``copy_percent``, a document that would lose at least that percentage of its characters, blanks at the
    ends of lines aside, is taken for a copy of others and loses none. Columns named n_lines or n_dropped are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, min_docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "keep")
    joined = docs.drop("n_lines", "n_dropped", "keep").join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left"
    )
    lines = lines_of(F.col("text"))
    # One-row generators keep the lines and bits from being computed again for every line.
    every = F.transform(F.sequence(F.lit(0), F.expr("size(lines) div 64")), lambda i: F.coalesce(F.col("keep")[i.cast("long")], F.lit(-1)))
    with_bits = (
        joined.select("*", F.inline(F.array(F.struct(lines.alias("lines")))))
        .select("*", F.inline(F.array(F.struct(F.when(F.col("keep").isNotNull(), every).alias("bits")))))
    )
    stays = F.expr("filter(lines, (line, i) -> (shiftright(bits[i div 64], i % 64) & 1) = 1)")
    left = F.when(F.col("bits").isNull(), F.col("lines")).otherwise(stays)
    cut = with_bits.select(*kept, "lines", F.inline(F.array(F.struct(left.alias("left")))))
    if copy_percent is not None:
        written = lambda lines: F.char_length(F.array_join(F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))), ""))
        is_copy = written("left") * 100 <= written("lines") * (100 - copy_percent)
        cut = cut.select(*kept, "lines", F.inline(F.array(F.struct(F.when(is_copy, F.col("lines")).otherwise(F.col("left")).alias("left")))))
    return (
        cut.select(*kept, F.size("lines").cast("long").alias("n_lines"), "left")
        .select(*kept, "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"), F.array_join("left", "\n").alias("text"))
    )


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
