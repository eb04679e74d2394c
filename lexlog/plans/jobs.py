"""The four batch programs as entry points taking input and output paths.

* top words: count every word, save the full count table, then rank it and
  save the 100 most frequent words;
* words of length: count the distinct words of 3 or 5 UTF-8 bytes and save
  one labelled summary line;
* CDN billing: bill every client host and save one report line per host in
  host order;
* top domains: count requests per client domain name, save the full count
  table, then rank it and save the 5 busiest domains.

Each output folder must not exist yet; writing into an existing one fails
the job. The input is a file or folder of text lines, or a Parquet table
(path ending in ``.parquet``) whose ``line`` column holds them.

Run from the command line as ``python -m lexlog.plans.jobs <job> <paths...>``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.operators.access import domain_requests, host_request_counts, parse_access_log
from lexlog.operators.billing import BILLED_STATUS, PER_GB, PER_REQUEST, bill_report_line, cdn_bill
from lexlog.operators.ranking import sort_by_key, top_k
from lexlog.operators.words import count_distinct_words, filter_by_length, tokenize, word_counts
from lexlog.session import checkpoint_root
from lexlog.sources.counts import write_counts, write_summary
from lexlog.sources.text_files import read_lines, write_lines

TOP_WORDS = 100
TOP_DOMAINS = 5
WORD_LENGTHS = (3, 5)
LENGTH_SUMMARY_LABEL = "number of words of length 3 and 5 :"


def read_input_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """``(line)`` rows of a text input, or of a Parquet table's ``line`` column."""
    if input_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(input_path).select(F.col("line").cast("string").alias("line"))
    return read_lines(spark, input_path)


def top_words(lines: DataFrame, k: int = TOP_WORDS, text_col: str = "line") -> DataFrame:
    """``(word, n)``: the k most frequent words of a text column, count descending, then word."""
    return top_k(word_counts(tokenize(lines, text_col)), "word", k)


def run_top_words(
    spark: SparkSession, input_path: str, count_dir: str, result_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Saves the full word count table, then ranks it and saves the top k.

    The counts are checkpointed, so saving and ranking share one count and survive lost
    executors. The saved table is in key order (UTF-16). Ranking uses the typed table, so every word comes out
    exactly as written. Returns the top-k rows ``(word, n)``.
    """
    checkpoint_root(spark)
    counts = word_counts(tokenize(read_input_lines(spark, input_path))).checkpoint()
    write_counts(sort_by_key(counts, "word", utf16=True), "word", count_dir)
    best = top_k(counts, "word", k)
    write_counts(best, "word", result_dir, single_file=True)
    return best


def count_words_of_length(
    lines: DataFrame, text_col: str = "line", lengths: Sequence[int] = WORD_LENGTHS
) -> DataFrame:
    """One row ``(n_words)``: distinct words of a text column whose byte length is in ``lengths``."""
    return count_distinct_words(filter_by_length(tokenize(lines, text_col), lengths))


def words_of_length(lines: DataFrame, lengths: Sequence[int] = WORD_LENGTHS) -> DataFrame:
    """``count_words_of_length`` over the ``line`` column."""
    return count_words_of_length(lines, "line", lengths)


def run_words_of_length(
    spark: SparkSession, input_path: str, result_dir: str, lengths: Sequence[int] = WORD_LENGTHS
) -> DataFrame:
    """Saves ``number of words of length 3 and 5 :<TAB>n`` and returns ``(n_words)``."""
    write_summary(words_of_length(read_input_lines(spark, input_path), lengths), LENGTH_SUMMARY_LABEL, "n_words", result_dir)
    return read_summary(spark, result_dir, "n_words")


def read_summary(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """The value of a saved ``label<TAB>value`` summary line, as one bigint column."""
    value = F.substring_index(F.col("line"), "\t", -1)
    return read_lines(spark, path).select(value.cast("bigint").alias(value_col))


def run_cdn_billing(spark: SparkSession, input_path: str, result_dir: str) -> DataFrame:
    """Saves one report line per host in UTF-8 byte order of host; returns the bill.

    The bill (one row per host) is checkpointed, so writing the report and
    returning the bill do not parse the log twice.
    """
    checkpoint_root(spark)
    bill = cdn_bill_of_lines(read_input_lines(spark, input_path)).checkpoint()
    write_bill_report(bill, result_dir)
    return bill


def write_bill_report(bill: DataFrame, path: str) -> None:
    """Writes the labelled report line of every host, ordered by host."""
    # Sorting before formatting keeps the Python formatter out of the range
    # sampling that plans the sort.
    write_lines(bill_report_line(sort_by_key(bill, "host")), "line", path)


def cdn_bill_of_lines(
    lines: DataFrame,
    per_request: float = PER_REQUEST,
    per_gb: float = PER_GB,
    line_col: str = "line",
    billed_status: int = BILLED_STATUS,
) -> DataFrame:
    """The bill of raw log lines: one row per host, see ``lexlog.operators.billing.cdn_bill``."""
    return cdn_bill(parse_access_log(lines, keep=(), line_col=line_col), per_request, per_gb, billed_status)


def domain_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, n)``: requests per client domain name, any status."""
    return host_request_counts(domain_requests(parse_access_log(lines, keep=(), line_col=line_col).select("host")))


def top_domains(lines: DataFrame, k: int = TOP_DOMAINS, line_col: str = "line") -> DataFrame:
    """``(host, n)``: the k domain-name hosts with most requests, then host in UTF-16 order."""
    return top_k(domain_counts(lines, line_col), "host", k)


def run_top_domains(
    spark: SparkSession, input_path: str, count_dir: str, result_dir: str, k: int = TOP_DOMAINS
) -> DataFrame:
    """Saves the full domain count table, then ranks it and saves the top k.

    The saved table is ranked as a typed table rather than re-read from text:
    hosts may hold characters, such as a tab, that a text reload would split.
    Returns the top-k rows ``(host, n)``.
    """
    checkpoint_root(spark)
    counts = domain_counts(read_input_lines(spark, input_path)).checkpoint()
    write_counts(sort_by_key(counts, "host", utf16=True), "host", count_dir)
    best = top_k(counts, "host", k)
    write_counts(best, "host", result_dir, single_file=True)
    return best


def main(argv: Sequence[str]) -> int:
    jobs = {
        "top-words": (run_top_words, 3),
        "words-of-length": (run_words_of_length, 2),
        "cdn-billing": (run_cdn_billing, 2),
        "top-domains": (run_top_domains, 3),
    }
    if not argv or argv[0] not in jobs or len(argv) - 1 != jobs[argv[0]][1]:
        print("usage: python -m lexlog.plans.jobs top-words INPUT COUNTS RESULT | words-of-length INPUT RESULT"
              " | cdn-billing INPUT RESULT | top-domains INPUT COUNTS RESULT", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"lexlog {argv[0]}").getOrCreate()
    run, _ = jobs[argv[0]]
    run(spark, *argv[1:])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
