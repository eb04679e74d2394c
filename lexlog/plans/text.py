"""Corpus queries over ``text_lines`` (line_id, doc_path, line_no, line).

Each query takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected. Where a query's answer can be
stated in plain SQL, the statement sits beside it as ``<NAME>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions.text import byte_length, utf16_key
from lexlog.operators import words as W
from lexlog.operators.graph import stationary_rank
from lexlog.operators.ranking import ranked, ranked_top_k_per_group
from lexlog.operators.search_index import read_index, word_postings, write_index
from lexlog.plans import jobs
from lexlog.plans.reference_sql import utf16_key as sql_utf16, words_of
from lexlog.session import checkpoint_root, scratch_path
from lexlog.sources.tables import table_path, text_lines

_WORDS = f"SELECT unnest({words_of('line')}) AS word FROM text_lines"
_COUNTS = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word"


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: every word occurrence with its position in the line."""
    return W.tokenize_with_position(text_lines(spark, tables_dir), keep=["line_id"])


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(unnest(range(1, len(w) + 1)) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, {words_of('line')} AS w FROM text_lines WHERE line IS NOT NULL)
"""


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of every exact word in the corpus."""
    return W.word_counts(W.tokenize(text_lines(spark, tables_dir)))


WORD_COUNTS_SQL = _COUNTS


def words_of_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, byte_length, n)`` for the words of 3 or 5 UTF-8 bytes."""
    counts = word_counts(spark, tables_dir)
    return W.filter_by_length(counts, jobs.WORD_LENGTHS).select(
        "word", byte_length("word").cast("int").alias("byte_length"), "n"
    )


WORDS_OF_LENGTH_SQL = f"""
SELECT word, CAST(strlen(word) AS INTEGER) AS byte_length, n FROM ({_COUNTS}) WHERE strlen(word) IN (3, 5)
"""


def words_by_byte_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(byte_length, n_words, n_tokens)`` for every UTF-8 word length."""
    return W.words_by_byte_length(word_counts(spark, tables_dir))


WORDS_BY_BYTE_LENGTH_SQL = f"""
SELECT CAST(strlen(word) AS INTEGER) AS byte_length, count(*) AS n_words, sum(n) AS n_tokens
FROM ({_COUNTS}) GROUP BY 1
"""


def vocabulary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: non-NULL lines, word occurrences, distinct words, words seen once.

    The two one-row aggregates are stacked and summed, which needs no join.
    """
    lines = text_lines(spark, tables_dir)
    line_part = lines.agg(F.count("line").alias("n_lines"))
    word_part = W.word_counts(W.tokenize(lines)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.count_if(F.col("n") == 1).alias("n_singletons"),
    )
    stacked = line_part.unionByName(word_part, allowMissingColumns=True)
    return stacked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_tokens", "n_words", "n_singletons")]
    )


VOCABULARY_SUMMARY_SQL = f"""
SELECT (SELECT count(line) FROM text_lines) AS n_lines,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens,
       count(*) AS n_words,
       count(*) FILTER (WHERE n = 1) AS n_singletons
FROM ({_COUNTS})
"""


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_docs, n)``: documents holding each word and its occurrences."""
    return W.word_document_frequency(text_lines(spark, tables_dir))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_path) AS n_docs, count(*) AS n
FROM (SELECT doc_path, unnest({words_of('line')}) AS word FROM text_lines) GROUP BY word
"""

TOP_PER_COLLECTION = 10


def top_words_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(collection, rank, word, n)``: the 10 most frequent words of each collection."""
    lines = text_lines(spark, tables_dir).select(W.collection_of("doc_path").alias("collection"), "line")
    counts = W.tokenize(lines, keep=["collection"]).groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n"))
    best = ranked_top_k_per_group(counts, "collection", [F.col("n").desc(), utf16_key("word")], TOP_PER_COLLECTION)
    return best.select("collection", "rank", "word", "n")


TOP_WORDS_PER_COLLECTION_SQL = f"""
SELECT collection, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT collection, word, n, row_number() OVER (PARTITION BY collection ORDER BY n DESC, {sql_utf16('word')}) AS rank
  FROM (SELECT collection, word, count(*) AS n FROM (
          SELECT split_part(doc_path, '/', 2) AS collection, unnest({words_of('line')}) AS word FROM text_lines)
        GROUP BY ALL))
WHERE rank <= {TOP_PER_COLLECTION}
"""


def word_length_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(collection, byte_length, n_words, n_tokens)``: distinct words and occurrences per UTF-8 length."""
    lines = text_lines(spark, tables_dir).select(W.collection_of("doc_path").alias("collection"), "line")
    counts = W.tokenize(lines, keep=["collection"]).groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("collection", F.octet_length("word").alias("byte_length")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens")
    )


WORD_LENGTH_BY_COLLECTION_SQL = f"""
SELECT collection, CAST(strlen(word) AS INTEGER) AS byte_length, count(*) AS n_words, sum(n) AS n_tokens
FROM (SELECT collection, word, count(*) AS n FROM (
        SELECT split_part(doc_path, '/', 2) AS collection, unnest({words_of('line')}) AS word FROM text_lines)
      GROUP BY ALL)
GROUP BY ALL
"""


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_path, n_lines, n_null, n_tokens, n_words, n_bytes)`` per document."""
    return W.document_stats(text_lines(spark, tables_dir))


DOCUMENT_STATS_SQL = f"""
SELECT l.doc_path, l.n_lines, l.n_null, coalesce(w.n_tokens, 0) AS n_tokens, coalesce(w.n_words, 0) AS n_words, l.n_bytes
FROM (SELECT doc_path, count(*) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS n_null,
             CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS n_bytes
      FROM text_lines GROUP BY doc_path) l
LEFT JOIN (SELECT doc_path, count(*) AS n_tokens, count(DISTINCT word) AS n_words
           FROM (SELECT doc_path, unnest({words_of('line')}) AS word FROM text_lines) GROUP BY doc_path) w
USING (doc_path)
"""


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, n)``: every pair of adjacent words within a line."""
    return W.bigram_counts(text_lines(spark, tables_dir))


_BIGRAMS = f"""
SELECT w[i] AS first, w[i + 1] AS second
FROM (SELECT w, unnest(range(1, len(w))) AS i
      FROM (SELECT {words_of('line')} AS w FROM text_lines WHERE line IS NOT NULL) WHERE len(w) >= 2)
"""
BIGRAM_COUNTS_SQL = f"SELECT first, second, count(*) AS n FROM ({_BIGRAMS}) GROUP BY ALL"

TOP_BIGRAMS = 100


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, first, second, n)``: the 100 most frequent adjacent word pairs."""
    counts = bigram_counts(spark, tables_dir)
    return ranked(counts, [F.col("n").desc(), utf16_key("first"), utf16_key("second")], TOP_BIGRAMS)


TOP_BIGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {sql_utf16('first')}, {sql_utf16('second')}) AS INTEGER) AS rank,
       first, second, n
FROM ({BIGRAM_COUNTS_SQL})
ORDER BY rank LIMIT {TOP_BIGRAMS}
"""


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, n_rows, n_docs)``: lines with words found in two or more documents."""
    return W.repeated_lines(text_lines(spark, tables_dir))


REPEATED_LINES_SQL = """
SELECT line, count(*) AS n_rows, count(DISTINCT doc_path) AS n_docs
FROM text_lines WHERE regexp_matches(line, '[^ \\t\\n\\r\\f]')
GROUP BY line HAVING count(DISTINCT doc_path) >= 2
"""


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-words program over the corpus table, with outputs in scratch folders."""
    return jobs.run_top_words(
        spark,
        table_path(tables_dir, "text_lines"),
        scratch_path(spark, "word-counts"),
        scratch_path(spark, "top-words"),
    )


TOP_WORDS_JOB_SQL = f"""
SELECT word, n FROM ({_COUNTS}) ORDER BY n DESC, {sql_utf16('word')} LIMIT {jobs.TOP_WORDS}
"""


def words_of_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words-of-length program over the corpus table; returns ``(n_words)``."""
    return jobs.run_words_of_length(spark, table_path(tables_dir, "text_lines"), scratch_path(spark, "words-of-length"))


WORDS_OF_LENGTH_JOB_SQL = f"""
SELECT count(DISTINCT word) AS n_words FROM ({_WORDS}) WHERE strlen(word) IN (3, 5)
"""


def word_cooccurrence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, score)``: stationary weight of each word in the adjacent-pair graph.

    Nodes are all words; an edge first -> second weighs the pair's count.
    Damping 0.85, dangling words spread their weight evenly.
    """
    lines = text_lines(spark, tables_dir)
    nodes = W.tokenize(lines).select(F.col("word").alias("node")).distinct()
    edges = W.bigram_counts(lines).select(F.col("first").alias("src"), F.col("second").alias("dst"), F.col("n").alias("w"))
    return stationary_rank(nodes, edges).select(F.col("node").alias("word"), "score")


KEYWORDS = 10


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_path, rank, word, n, n_docs, score)``: the ten words that set each document apart from the corpus.

    A word scores its occurrences in the document times the logarithm of how rare documents with it are.
    Occurrences are counted once and checkpointed; a word that nearly every document
    holds is a skewed join key, which adaptive execution splits.
    """
    checkpoint_root(spark)
    words = W.tokenize(text_lines(spark, tables_dir), keep=["doc_path"])
    per_doc = words.groupBy("doc_path", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_all = per_doc.select("doc_path").distinct().count()
    spread = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    score = F.round(F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_docs")), 6)
    scored = per_doc.join(spread, "word").withColumn("score", score)
    best = ranked_top_k_per_group(scored, "doc_path", [F.desc("score"), utf16_key("word")], KEYWORDS)
    return best.select("doc_path", "rank", "word", "n", "n_docs", "score")


DOCUMENT_KEYWORDS_SQL = f"""
WITH per_doc AS (SELECT doc_path, word, count(*) AS n
                 FROM (SELECT doc_path, unnest({words_of('line')}) AS word FROM text_lines) GROUP BY ALL),
     scored AS (SELECT *, round(n * ln((SELECT count(DISTINCT doc_path) FROM per_doc) / n_docs), 6) AS score
                FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_docs FROM per_doc))
SELECT doc_path, row_number() OVER (PARTITION BY doc_path ORDER BY score DESC, {sql_utf16('word')}) AS rank, word, n, n_docs, score
FROM scored QUALIFY rank <= {KEYWORDS}
"""


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc_path, n, lines)``: which documents hold each word and on which lines.

    The index is stored so that ``lexlog.operators.search_index.look_up`` reads one word without a full scan.
    """
    path = scratch_path(spark, "search-index")
    write_index(word_postings(text_lines(spark, tables_dir)), path)
    return read_index(spark, path)


CORPUS_SEARCH_INDEX_SQL = f"""
SELECT word, doc_path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT doc_path, line_no, unnest({words_of('line')}) AS word FROM text_lines) GROUP BY word, doc_path
"""
