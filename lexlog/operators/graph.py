"""Stationary weights of a weighted directed graph (PageRank with dangling nodes).

Nodes are numbered once, so that rounds shuffle numbers and not names. The normalised edges are cached,
partitioned by their source; each round joins them with the weight that flows into every node
and shuffles only the partially aggregated contributions to their targets.
The inflow is checkpointed to the shared checkpoint folder every few rounds, which
cuts the lineage, so a lost executor costs these rounds and the plan never grows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlog.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-9
MAX_ROUNDS = 400
ROUNDS_PER_CHECKPOINT = 2
CHECKPOINTS_PER_CYCLE = 5


def stationary_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    rounds_per_checkpoint: int = ROUNDS_PER_CHECKPOINT,
    partitions: int | None = None,
) -> DataFrame:
    """``(node, score)``: the solution of

        score(v) = (1 - d) / N + d * (sum over u -> v of score(u) * w(u, v) / W(u)
                                      + sum over dangling u of score(u) / N)

    with the scores summing to 1. ``nodes`` has a ``node`` column, ``edges``
    has ``src``, ``dst`` and a positive weight ``w``; every edge end must be
    a node. A node without out-going weight is dangling.

    Spreading dangling weight evenly adds the same amount to every node, so
    the solution is proportional to that of x = t + d * P'x with t = (1-d)/N,
    in which dangling weight is simply dropped; the scores are x / sum(x).

    Plain rounds of that equation settle slowly where parts of the graph hardly link to each other, such as the
    languages of a corpus. So after every cycle of rounds the next one starts from the mix of the
    checkpointed inflows whose changes cancel out best (reduced rank extrapolation). Iteration
    stops once the last rounds of a cycle, which are always plain ones, leave every single score within ``tolerance`` of its value.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / n_nodes

    numbered = nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").cast("double").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .join(numbered.select(F.col("node").alias("src"), F.col("id").alias("source")), "src")
        .join(numbered.select(F.col("node").alias("dst"), F.col("id").alias("target")), "dst")
        .select("source", "target", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "source")
        .cache()
    )

    def step(inflow: DataFrame) -> DataFrame:
        sources = links.join(inflow.withColumnRenamed("target", "source"), "source", "left")
        x_source = F.lit(teleport) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))
        return sources.groupBy("target").agg(F.sum(x_source * F.col("p")).alias("inflow"))

    remaining = damping**rounds_per_checkpoint / (1 - damping**rounds_per_checkpoint)
    start = links.select("target", F.lit(0.0).alias("inflow")).where(F.lit(False))
    for _ in range(0, max_rounds, rounds_per_checkpoint * CHECKPOINTS_PER_CYCLE):
        inflows = [start]
        for _ in range(CHECKPOINTS_PER_CYCLE):
            inflow = inflows[-1]
            for _ in range(rounds_per_checkpoint):
                inflow = step(inflow)
            inflows.append(inflow.checkpoint())
        history = side_by_side(inflows).cache()
        products, change, inflow_sum = compare_changes(history, teleport, damping)
        if change * remaining < tolerance:
            break
        mix = sum(F.col(f"inflow{k + 1}") * F.lit(share) for k, share in enumerate(best_mix(products)))
        start = history.select("target", mix.alias("inflow")).checkpoint()
        history.unpersist()
    else:
        raise RuntimeError("the word scores have not settled")
    history.unpersist()
    links.unpersist()
    total = n_nodes * teleport + damping * inflow_sum
    x = F.lit(teleport) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))
    scores = numbered.join(inflows[-1].withColumnRenamed("target", "id"), "id", "left").select("node", (x / F.lit(total)).alias("score"))
    return nodes.select("node").join(scores, "node")


def side_by_side(inflows: list[DataFrame]) -> DataFrame:
    """One row per target with its successive inflows as ``inflow0``, ``inflow1`` and so on."""
    stacked = reduce(DataFrame.unionByName, [df.withColumn("k", F.lit(k)) for k, df in enumerate(inflows)])
    of = lambda k: F.coalesce(F.sum(F.when(F.col("k") == k, F.col("inflow"))), F.lit(0.0))
    return stacked.groupBy("target").agg(*[of(k).alias(f"inflow{k}") for k in range(len(inflows))])


def compare_changes(history: DataFrame, teleport: float, damping: float) -> tuple[np.ndarray, float, float]:
    """Scalar products of the successive changes of all weights, the largest last change, and the sum of the last inflow.

    Changes are relative to the weight of their node, so that rare words count as much as frequent ones.
    """
    last = len(history.columns) - 2
    weight = F.greatest(F.lit(teleport) + damping * F.col(f"inflow{last}"), F.lit(teleport))
    changes = [damping * (F.col(f"inflow{k + 1}") - F.col(f"inflow{k}")) / weight for k in range(last)]
    pairs = [(i, j) for i in range(last) for j in range(i + 1)]
    found = history.agg(F.max(F.abs(changes[-1])), F.sum(f"inflow{last}"), *[F.sum(changes[i] * changes[j]) for i, j in pairs]).first()
    products = np.zeros((last, last))
    for (i, j), value in zip(pairs, found[2:]):
        products[i, j] = products[j, i] = value or 0.0
    return products, found[0] or 0.0, found[1] or 0.0


def best_mix(products: np.ndarray) -> list[float]:
    """Shares, adding up to 1, with which changes of these scalar products cancel out best."""
    size = np.sqrt(np.diag(products))
    shares = np.linalg.lstsq(products / np.outer(size, size), 1 / size, rcond=1e-12)[0] / size
    return (shares / shares.sum()).tolist()
