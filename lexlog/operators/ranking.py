"""Orderings and top-k selections shared by word and host results.

Ties on the count break on the key in UTF-16 code-unit order, and ties at the
cut-off are cut, never extended. ``orderBy`` followed directly by ``limit`` is
planned as ``TakeOrderedAndProject``: every task keeps only its own k best rows,
so a top-k never becomes a full sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlog.functions.text import utf16_key


def count_order(key_cols: Sequence[str], n_col: str = "n") -> list[Column]:
    """Count descending, then each key ascending in UTF-16 order."""
    return [F.col(n_col).desc()] + [utf16_key(k).asc() for k in key_cols]


def sort_by_key(df: DataFrame, key_col: str, utf16: bool = False) -> DataFrame:
    """Orders rows by key: UTF-8 byte order, or UTF-16 order when asked."""
    return df.orderBy(utf16_key(key_col) if utf16 else F.col(key_col))


def sort_by_count(df: DataFrame, key_col: str | Sequence[str], n_col: str = "n") -> DataFrame:
    keys = [key_col] if isinstance(key_col, str) else list(key_col)
    return df.orderBy(*count_order(keys, n_col))


def top_k(df: DataFrame, key_col: str | Sequence[str], k: int, n_col: str = "n") -> DataFrame:
    """The first k rows by count descending and key ascending."""
    return sort_by_count(df, key_col, n_col).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of an ordering with their rank 1..k as the first column.

    The window runs over the at most k rows left after the limit.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def ranked_top_k_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group with their rank within the group.

    Spark inserts a partial group limit before the exchange, so each group
    sends at most k rows per task to the final ranking however large it is.
    """
    w = Window.partitionBy(group_col).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )
