"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebook of every part is refined in rounds of assigning and averaging, all in whole numbers, so the
result doesn't depend on how the rows are split. The nearest entry is found by Orchard's search: every entry keeps the
others sorted by distance. A search walks along the list of its best entry so far, jumps to the list of a better
one when it meets it, never looks at an entry twice, and stops where the list gets to more than twice the distance
that it already has, since nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.tables import read, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every point, and its squared distance; ties go to the lower number.

    All points search at once, each with its own place in the lists.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=-1)
    neighbours = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    active = np.arange(len(points))
    while len(active):
        entry = neighbours[best[active], place[active]]
        # Distances are squared, so twice the distance is four times the number. Equal ones are looked at for ties.
        within = between[best[active], entry] <= 4 * distance[active]
        active, entry = active[within], entry[within]
        place[active] += 1
        new = ~visited[active, entry]
        looking, entry = active[new], entry[new]
        visited[looking, entry] = True
        found = ((points[looking] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[looking]) | ((found == distance[looking]) & (entry < best[looking]))
        moved = looking[better]
        best[moved], distance[moved], place[moved] = entry[better], found[better], 0
        active = active[place[active] < len(entries)]
    return best, distance


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows whose vector is complete, with its components in whole steps of 1/4096 as ``steps``.

    Vectors that are null, empty or hold a null or non-finite component are dropped. One whose length isn't a multiple
    of ``parts`` is an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    uneven = F.size("embedding") % parts != 0
    checked = F.when(uneven, F.raise_error(F.lit(f"a vector can't be cut into {parts} equal parts")).cast("array<bigint>")).otherwise(steps)
    return vectors.where((F.size("embedding") > 0) & finite).select("vec_id", "label", checked.alias("steps"))


def as_parts(steps: pd.Series, parts: int) -> np.ndarray:
    """Components by part, vector and position in the part."""
    return np.stack(steps.to_numpy()).astype(np.int64).reshape(len(steps), parts, -1).transpose(1, 0, 2)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            if len(batch):
                for part, points in enumerate(as_parts(batch["steps"], len(codebooks))):
                    entry, _ = nearest_entries(points, codebooks[part])
                    np.add.at(sums[part], entry, points)
                    np.add.at(counts[part], entry, 1)
        rows = [(p, e, sums[p, e].tolist(), int(counts[p, e])) for p, e in zip(*np.nonzero(counts))]
        yield pd.DataFrame(rows, columns=["part", "entry", "sums", "n"])

    # Every task sends one row per entry at most; adding them up leaves one row per entry and position.
    partial = vectors.select("steps").mapInPandas(add_up, "part int, entry int, sums array<bigint>, n bigint")
    totals = partial.select("part", "entry", "n", F.posexplode("sums").alias("at", "sum")).groupBy("part", "entry", "at")
    means = codebooks.copy()
    for row in totals.agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).collect():
        means[row["part"], row["entry"], row["at"]] = row["sum"] // row["n"]
    return means


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and position, from rows of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids, equal ids by their components. With fewer vectors than
    entries, there are only that many entries.
    """
    first = vectors.select("vec_id", "steps").orderBy("vec_id", "steps").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = as_parts(pd.Series([row["steps"] for row in first]), parts)
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)
    return codebooks


def assign_codes(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Adds code, two hex digits for every part, and error, the squared distance between a vector and what its code stands for."""

    @F.pandas_udf("code string, error bigint")
    def assign(steps: pd.Series) -> pd.DataFrame:
        found = [nearest_entries(points, codebooks[part]) for part, points in enumerate(as_parts(steps, len(codebooks)))]
        numbers = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in numbers], "error": sum(distance for _, distance in found)})

    return vectors.withColumn("found", assign("steps")).select(*vectors.columns, "found.code", "found.error")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for every complete vector of vec_id, embedding and label, and the codebooks.

    Other columns are left out; repeated rows stay and count as often as they occur.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook holds at most 256 entries")
    whole = stored(whole_vectors(vectors, parts), "vectors")
    codebooks = learn_codebooks(whole, parts, entries, rounds)
    return assign_codes(whole, codebooks).drop("steps"), codebooks


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their error, the error of all vectors with the same label, and a digest of the codebooks."""
    codes, codebooks = compress(read(spark, tables_dir, "embeddings"))
    codes = stored(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
