"""Names the language of documents, learned from reviewed ones.

A language is known by how often each run of three characters occurs in its words, word borders included, so words that
were never seen before count too. Every distinct word is scored once for all languages, and a document adds up
the scores of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.operators.words import tokenize

SMOOTHING = 0.1
UNKNOWN = "unknown"


def character_runs(word: Column) -> Column:
    """Runs of three characters of a word with a space at both ends, which words never hold."""
    padded = F.concat(F.lit(" "), F.lower(word), F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(padded, i, F.lit(3)))


def learn_languages(lines: DataFrame, language_col: str = "language") -> tuple[list[str], DataFrame]:
    """The languages of reviewed text lines, and ``(run, weights)``: the logarithm of each run's share in every language.

    A run that a language lacks gets a small share.
    """
    words = tokenize(lines, keep=[language_col]).groupBy(language_col, "word").agg(F.count(F.lit(1)).alias("n"))
    runs = words.select(language_col, "n", F.explode(character_runs(F.col("word"))).alias("run"))
    counts = runs.groupBy("run").pivot(language_col).agg(F.sum("n")).fillna(0)
    languages = [c for c in counts.columns if c != "run"]
    totals = counts.agg(F.count(F.lit(1)).alias("runs"), *[F.sum(F.col(f"`{name}`")).alias(name) for name in languages]).first()
    share = lambda name: (F.col(f"`{name}`") + SMOOTHING) / F.lit(float(totals[name] + SMOOTHING * totals["runs"]))
    return languages, counts.select("run", F.array(*[F.log(share(name)) for name in languages]).alias("weights"))


def identify_languages(lines: DataFrame, languages: list[str], weights: DataFrame, doc_col: str = "doc_path") -> DataFrame:
    """``(doc_path, language, words, score)`` for every document; ``score`` is the probability of the language under the model.

    Documents without a word, or without any run that was learned, are 'unknown' with a null score.
    """
    words = tokenize(lines, keep=[doc_col]).groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))
    numbers = range(len(languages))
    runs = words.select("word").distinct().select("word", F.explode(character_runs(F.col("word"))).alias("run"))
    scored = runs.join(weights, "run").groupBy("word").agg(*[F.sum(F.col("weights")[i]).alias(f"s{i}") for i in numbers])
    sums = F.array(*[F.sum(F.col("n") * F.col(f"s{i}")) for i in numbers])
    found = words.join(scored, "word", "left").groupBy(doc_col).agg(F.sum("n").alias("words"), sums.alias("sums"))
    best = F.array_max("sums")
    named = F.element_at(F.array(*map(F.lit, languages)), F.array_position("sums", best).cast("int"))
    odds = F.aggregate("sums", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    every = lines.select(doc_col).distinct()
    return every.join(found, doc_col, "left").select(
        doc_col,
        F.coalesce(named, F.lit(UNKNOWN)).alias("language"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        (1 / odds).alias("score"),
    )
