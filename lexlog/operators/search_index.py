"""An inverted index of a corpus, stored so that a word is found without reading the whole index.

Each row tells how often and on which lines a document holds a word. Rows are stored in folders by a hash of the
word and sorted by word within them. A lookup opens one folder, and there only the row groups whose
range of words holds the one asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.operators.words import tokenize

FOLDERS = 32
ORDER = ("folder", "word", "doc_path")
BYTES_PER_TASK = 4_000_000  # of text, whose lines one task splits into words


def folder_of(word: Column, folders: int) -> Column:
    return F.pmod(F.crc32(word.cast("binary")), F.lit(folders)).cast("int")


def word_postings(lines: DataFrame, folders: int = FOLDERS) -> DataFrame:
    """``(word, doc_path, n, lines)``: occurrences of each word in each document, and the numbers of the lines holding it.

    Text is stored compactly, and one file split can hold many millions of words. So lines are first dealt to as many tasks
    as their size calls for. Their words then go straight to their place in an index of ``folders`` folders and are
    counted there, so storing the postings takes no further shuffle. The ranges also split by document, so the postings of
    a word that nearly every document holds are made and written by several tasks. Postings take more memory than
    their text, hence twice as many ranges.
    """
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    tasks = size // BYTES_PER_TASK + 1
    words = tokenize(lines.repartition(tasks, "doc_path", "line_no"), keep=["doc_path", "line_no"])
    placed = words.withColumn("folder", folder_of(F.col("word"), folders)).repartitionByRange(2 * tasks, *ORDER)
    found = placed.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines"))
    return found.drop("folder")


def write_index(postings: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Stores postings for lookups by word; fails if ``path`` exists.

    Every task writes the postings that it holds, so they should come from ``word_postings`` with the same ``folders``.
    Others are stored as well, but in more and smaller files.
    """
    placed = postings.withColumn("folder", folder_of(F.col("word"), folders))
    placed.sortWithinPartitions(*ORDER).write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All postings of a stored index."""
    schema = "word string, doc_path string, n bigint, lines array<int>, folder int"
    return spark.read.schema(schema).parquet(path).drop("folder")


def look_up(spark: SparkSession, path: str, word: str, folders: int = FOLDERS) -> DataFrame:
    """The postings of one word. ``folders`` is the number that the index was written with."""
    stored = spark.read.schema("word string, doc_path string, n bigint, lines array<int>, folder int").parquet(path)
    here = spark.range(1).select(folder_of(F.lit(word), folders)).first()[0]
    return stored.where((F.col("folder") == here) & (F.col("word") == word)).drop("folder")
