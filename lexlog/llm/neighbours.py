"""Approximate nearest neighbours by counting collisions.

Every vector is projected on a set of random lines, and each line keeps its vectors in order. A query
opens a window around its own place on every line and widens all windows step by
step. Vectors inside many of the windows are near with high
probability, and only their true distance is computed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lexlog.llm.tables import read, stored

NEIGHBOURS = 10
LINES = 48
COLLISIONS = 0.55  # share of the lines on which a vector must fall inside the window
WIDENING = 1.3
BLOCK_ROWS = 8192  # vectors that share one set of sorted lines
QUERY_ROWS = 2048  # queries that visit a block together


def usable(vector: str) -> F.Column:
    """Vectors that can be compared: not null, not zero, all components finite."""
    c = F.col(vector)
    return (
        c.isNotNull()
        & (F.size(c) > 0)
        & ~F.exists(c, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
        & F.exists(c, lambda x: x != 0)
    )


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    """The k nearest (query id, id, distance) of every query found in one block; never a vector with the query's own id.

    Windows are wide enough once k verified vectors lie within their half-width: a nearer one would have collided too.
    """
    lines = np.random.default_rng(11).standard_normal((vectors.shape[1], LINES))
    places = (vectors @ lines).T
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, axis=1)
    needed = math.ceil(COLLISIONS * LINES)
    found = []
    for query, query_id, at in zip(queries, query_ids, queries @ lines):
        distance = np.full(len(ids), np.inf)
        seen = ids == query_id
        others = len(ids) - int(seen.sum())
        width = np.median([abs(p[np.clip(np.searchsorted(p, x) + k, 0, len(p) - 1)] - x) for p, x in zip(places, at)]) + 1e-12
        while others:
            low = [np.searchsorted(p, x - width, "left") for p, x in zip(places, at)]
            high = [np.searchsorted(p, x + width, "right") for p, x in zip(places, at)]
            inside = np.concatenate([o[a:b] for o, a, b in zip(order, low, high)])
            new = np.flatnonzero((np.bincount(inside, minlength=len(ids)) >= needed) & ~seen)
            seen[new] = True
            distance[new] = np.sqrt(((vectors[new] - query) ** 2).sum(axis=1))
            if np.count_nonzero(distance <= width) >= min(k, others) or len(inside) == LINES * len(ids):
                break
            width *= WIDENING
        for i in np.lexsort((ids, distance))[:k]:
            if distance[i] < np.inf:
                found.append((query_id, ids[i], distance[i]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of every query, by Euclidean distance.

    Vectors are dealt over blocks by a hash, and every block answers every query on its own, in groups of
    queries; the best of all blocks win. So tasks stay the same size however many vectors there are. Rows without an
    id, and vectors that can't be compared, take no part; queries only meet vectors of their own length. Returns
    query_id, rank, the neighbour's id and score (the distance); ties go to the smaller id.
    """
    pick = lambda df: df.filter(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    vectors, queries = stored(pick(vectors), "vectors"), stored(pick(queries), "queries")
    blocks, visits = vectors.count() // BLOCK_ROWS + 1, queries.count() // QUERY_ROWS + 1
    deal = lambda parts: F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("long")
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    size = F.size("vector").alias("size")
    left = vectors.select("id", "vector", size, deal(blocks).alias("block"), every(visits).alias("visit"))
    right = queries.select("id", "vector", size, every(blocks).alias("block"), deal(visits).alias("visit"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            found = search_block(np.stack(rows["vector"]), rows["id"].to_numpy(), np.stack(asked["vector"]), asked["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    key = ["block", "visit", "size"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
