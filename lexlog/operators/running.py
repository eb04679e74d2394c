"""Row numbers and running sums over a total order, without a window that holds a whole group.

Rows are dealt to tasks by ranges of the order. Each task adds up its own rows, and what the ranges before
it hold is carried over from one small sum for every range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlog.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id() holds the row's place within its partition in the low 33 bits


def numbered(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """All rows in the given order, with their place in it from 1 without gaps.

    The sorted rows are checkpointed, because the borders of the ranges come from a sample and must not change
    between counting and numbering. Writing the result keeps the order within and across files.
    """
    checkpoint_root(df.sparkSession)
    row_id = F.monotonically_increasing_id()
    placed = df.orderBy(*order).withColumn("_row", row_id).checkpoint()
    part, row = F.shiftright("_row", _ROW_BITS), F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row for every task of the sort
    before, offsets = 0, []
    for size in sizes:
        offsets += [F.lit(size["part"]), F.lit(before)]
        before += size["count"]
    start = F.create_map(*offsets)[part] if offsets else F.lit(0)
    return placed.withColumn(position_col, (start + row + 1).cast("bigint")).drop("_row")


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[Column], values: dict[str, str]) -> DataFrame:
    """Adds, for every row, the sums over the rows of its group up to and including it.

    ``values`` names the new column of each summed column. ``order`` must tell rows of a group apart well enough
    to spread them over tasks. A null group is a group of its own.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in group]
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", _ROW_BITS)).checkpoint()
    own = placed.groupBy(*group, "_part").agg(*[F.sum(value).alias(name) for name, value in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = own.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("_part").alias("_of"),
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in values],
    )
    same = F.col("_part") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    so_far = Window.partitionBy(*group, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[F.sum(value).over(so_far).alias(f"_own_{name}") for name, value in values.items()])
    return within.join(carried, same).select(*df.columns, *[(F.col(f"_own_{n}") + F.col(f"_{n}")).alias(n) for n in values])
