"""Pairs of names that differ by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlog.functions.text import utf16_key


def one_edit_pairs(names: DataFrame, name_col: str, n_col: str = "n") -> DataFrame:
    """``(host, other_host, n, other_n)``: names that one inserted, deleted or replaced character turns into each other.

    Takes distinct names with a count each; names hold no space. The first of a pair has the higher count, or with equal counts the
    smaller name in UTF-16 order. Two names of the same length differ at one place exactly when they are
    equal with that place blanked, and one is longer by a character exactly when deleting one of its characters gives the other. So
    equi-joins on these forms find the pairs. A form brings together only names that are pairs, so no key gathers
    more rows than it gives results.
    """
    name = F.col(name_col)
    named = names.select(name.alias("name"), F.col(n_col).alias("n")).where(F.length("name") > 0)
    places = F.sequence(F.lit(1), F.length("name"))

    def without(i: Column, instead: str) -> Column:
        return F.concat(F.substring("name", F.lit(1), i - 1), F.lit(instead), F.substring("name", i + 1, F.length("name")))

    blanked = named.select("name", "n", F.explode(F.transform(places, lambda i: without(i, " "))).alias("form"))
    shorter = named.select("name", "n", F.explode(F.array_distinct(F.transform(places, lambda i: without(i, "")))).alias("form"))
    other = lambda df: df.select(F.col("name").alias("other"), F.col("n").alias("other_n"), "form")
    replaced = blanked.join(other(blanked), "form").where(F.col("name") < F.col("other"))
    deleted = shorter.join(other(named.withColumn("form", F.col("name"))), "form")
    pairs = replaced.unionByName(deleted)
    first = (F.col("n") > F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (utf16_key("name") < utf16_key("other")))
    return pairs.select(
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("host"),
        F.when(first, F.col("other")).otherwise(F.col("name")).alias("other_host"),
        F.greatest("n", "other_n").alias("n"),
        F.least("n", "other_n").alias("other_n"),
    )
