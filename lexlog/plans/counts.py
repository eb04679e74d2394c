"""Queries over ``saved_counts`` (line_id, kind, file_path, line) and count-table files.

Saved count tables are what earlier counting runs wrote: ``key<TAB>count``
lines of word or host counts. These queries reload, review, merge and rank
them, and check that a count table survives a write and a reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.functions.text import utf16_key as utf16_order
from lexlog.operators import saved_counts as S
from lexlog.operators.running import numbered
from lexlog.operators.words import tokenize, word_counts
from lexlog.plans.jobs import domain_counts
from lexlog.plans.logs import DOMAIN_REQUEST_COUNTS_SQL
from lexlog.plans.reference_sql import strict_int, utf16_key, words_of
from lexlog.session import scratch_path
from lexlog.sources.counts import read_counts, reload_count_lines, write_counts
from lexlog.sources.tables import access_lines, saved_counts, text_lines

_RELOADED = f"""
SELECT line_id, kind, file_path, line,
       coalesce(t[1], CASE WHEN kind = 'hosts' THEN 'null' ELSE 'empty' END) AS key,
       CASE WHEN t[2] IS NULL THEN CASE WHEN kind = 'hosts' THEN 0 ELSE 999 END
            ELSE CAST({strict_int('t[2]')} AS BIGINT) END AS n
FROM (SELECT *, {words_of('line')} AS t FROM saved_counts)
"""


def reload_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, kind, key, n)``: every saved line read back with its kind's defaults."""
    return reload_count_lines(saved_counts(spark, tables_dir)).select("line_id", "kind", "key", "n")


RELOAD_SAVED_COUNTS_SQL = f"SELECT line_id, kind, key, n FROM ({_RELOADED})"

SAVED_WORDS_TOP = 100
SAVED_HOSTS_TOP = 5


def _rank_and_save(spark: SparkSession, tables_dir: str, kind: str, k: int) -> DataFrame:
    best = S.rank_saved_counts(saved_counts(spark, tables_dir), kind, k)
    write_counts(best, "key", scratch_path(spark, f"ranked-{kind}"), single_file=True)
    return best


def rank_saved_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, n)``: the 100 highest saved word counts, also written as key<TAB>n lines."""
    return _rank_and_save(spark, tables_dir, "words", SAVED_WORDS_TOP)


def rank_saved_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, n)``: the 5 highest saved host counts, also written as key<TAB>n lines."""
    return _rank_and_save(spark, tables_dir, "hosts", SAVED_HOSTS_TOP)


RANK_SAVED_WORD_COUNTS_SQL = f"""
SELECT DISTINCT key, n FROM ({_RELOADED}) WHERE kind = 'words' ORDER BY n DESC, {utf16_key('key')}
LIMIT {SAVED_WORDS_TOP}
"""
RANK_SAVED_HOST_COUNTS_SQL = f"""
SELECT DISTINCT key, n FROM ({_RELOADED}) WHERE kind = 'hosts' ORDER BY n DESC, {utf16_key('key')}
LIMIT {SAVED_HOSTS_TOP}
"""


def saved_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, kind, file_path, line)`` of lines that are not a clean key<TAB>count."""
    return S.rejected_lines(saved_counts(spark, tables_dir))


_CLEAN = "regexp_full_match(line, '[^ \\t\\r\\n\\f]+\\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS INTEGER) IS NOT NULL"
SAVED_COUNT_REJECTS_SQL = f"""
SELECT line_id, kind, file_path, line FROM saved_counts WHERE NOT coalesce({_CLEAN}, false)
"""


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, key, n, runs)``: clean saved counts summed across runs."""
    return S.merge_saved_counts(saved_counts(spark, tables_dir))


MERGE_SAVED_COUNTS_SQL = f"""
SELECT kind, key, CAST(sum(n) AS BIGINT) AS n, count(DISTINCT run) AS runs
FROM (SELECT DISTINCT kind, file_path, line, split_part(line, chr(9), 1) AS key,
             CAST(split_part(line, chr(9), 2) AS BIGINT) AS n,
             regexp_replace(file_path, '/[^/]*$', '') AS run
      FROM saved_counts WHERE {_CLEAN})
GROUP BY kind, key
"""


def saved_count_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, key, values, min_n, max_n)`` for keys saved with differing counts."""
    return S.saved_count_conflicts(saved_counts(spark, tables_dir))


SAVED_COUNT_CONFLICTS_SQL = f"""
SELECT kind, key, count(DISTINCT n) AS values, min(n) AS min_n, max(n) AS max_n
FROM ({_RELOADED}) GROUP BY kind, key HAVING count(DISTINCT n) >= 2
"""


def count_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, n)``: the corpus word counts written as key<TAB>n text and read back.

    The folder is reloaded with the saved-count rules, but with 64-bit counts, which large corpora reach.
    """
    path = scratch_path(spark, "word-count-table")
    write_counts(word_counts(tokenize(text_lines(spark, tables_dir))), "word", path)
    return read_counts(spark, path, "words", count_type="bigint")


COUNT_TABLE_ROUND_TRIP_SQL = f"""
SELECT word AS key, count(*) AS n FROM (SELECT unnest({words_of('line')}) AS word FROM text_lines) GROUP BY word
"""


def save_ordered_counts(counts: DataFrame, key_col: str, path: str) -> DataFrame:
    """Writes a count table as key<TAB>n lines in UTF-16 order of its keys; returns ``(position, key, n)``.

    Fails if ``path`` exists.
    """
    placed = numbered(counts.select(F.col(key_col).alias("key"), "n"), [utf16_order("key")])
    write_counts(placed, "key", path)
    return placed.select("position", "key", "n")


def ordered_count_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, position, key, n)``: the word and the domain count table in key order, each saved to a folder of its own."""
    tables = {
        "words": (word_counts(tokenize(text_lines(spark, tables_dir))), "word"),
        "hosts": (domain_counts(access_lines(spark, tables_dir)), "host"),
    }
    saved = [
        save_ordered_counts(counts, key, scratch_path(spark, f"ordered-{kind}")).select(F.lit(kind).alias("kind"), "*")
        for kind, (counts, key) in tables.items()
    ]
    return saved[0].unionByName(saved[1])


ORDERED_COUNT_TABLES_SQL = f"""
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY {utf16_key('key')}) AS position, key, n
FROM (SELECT 'words' AS kind, key, n FROM ({COUNT_TABLE_ROUND_TRIP_SQL})
      UNION ALL SELECT 'hosts', host, n FROM ({DOMAIN_REQUEST_COUNTS_SQL}))
"""
