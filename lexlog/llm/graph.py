"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlog.llm.tables import stored

MAX_ROUNDS = 100


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of the edges a, b; component is the smallest id reachable.

    Alternates two steps that hang every node under the smallest of its neighbours: first
    the larger neighbours, then the smaller ones. Chains shrink by half or more per round, and every step
    only aggregates and joins, so a node with very many neighbours is no problem.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
        hung = larger.join(lowest, "a").select(F.col("v").alias("a"), F.col("low").alias("b"))
        hung = hung.unionByName(lowest.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        hung = stored(hung, "edges")
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = stored(edges.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components have not settled")
    under = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return under.unionByName(under.select(F.col("component").alias("id"), "component").distinct())
