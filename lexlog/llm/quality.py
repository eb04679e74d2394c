"""Quality scores learned from preference pairs (Bradley-Terry).

The model never sees a label as a class. It sees pairs, one good and one bad
document, and learns weights under which the good one scores higher: logistic
loss on the difference of their features. A quantile of the scores then
separates accepted from rejected documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.tables import fold, labelled_sample, read, stored

LABELLED_ROWS = 3000  # of each label, at most
PAIRS = 60_000
ACCEPT = 0.7  # score at the quantile that separates accepted documents
PENALTY = 1e-3
QUANTILE_STEP = 0.001

PUNCTUATION = np.frombuffer(string.punctuation.encode(), dtype=np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Surface features of a whole text: shares of character classes, repetition and word shape."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    words = (text or "").split()
    lines = (text or "").split("\n")
    n = max(len(words), 1)
    shape = [
        counts[65:91].sum(),
        counts[97:123].sum(),
        counts[48:58].sum(),
        counts[128:].sum(),
        counts[10],
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        len(data) / n / 20,
        np.log1p(len(words)) / 10,
        1.0 if words else 0.0,
    ]
    return np.concatenate([np.sqrt(counts[PUNCTUATION]), np.sqrt(shape)])


@dataclass(frozen=True)
class QualityModel:
    """Linear score on standardized features; ``threshold`` is the separating quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the raw score; ``ACCEPT`` exactly at the threshold."""
        shift = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.threshold + shift, -500, 500)))


def fit_preferences(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS) -> QualityModel:
    """Learns the model from random (good, bad) pairs by Newton's method.

    With only one label there is no pair to learn from; every document then gets
    the same score, 1/2 for no label at all, else above or below ``ACCEPT`` as the label says.
    """
    width = len(text_features(""))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        threshold = 0.0 if len(labels) == 0 else (-2.0 if len(good) else 2.0)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), threshold + 0.85 * (len(labels) == 0))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.clip((features - mean) / scale, -8, 8)
    rng = np.random.default_rng(7)
    differences = x[rng.choice(good, pairs)] - x[rng.choice(bad, pairs)]
    weights = np.zeros(width)
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        gradient = PENALTY * weights - differences.T @ wrong / pairs
        curvature = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / pairs
        step = np.linalg.solve(curvature + PENALTY * np.eye(width), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, scale, weights, float(np.quantile(x @ weights, len(bad) / len(labels))))


def learn_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_ROWS) -> QualityModel:
    """Fits on at most ``rows_per_label`` documents of each label; only their features reach the driver.

    The threshold comes from all labelled documents: it lies where the share of scores below is their share of bad ones.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = (
        labelled_sample(docs, labels, "quality", rows_per_label)
        .select("doc_id", "label", features("text").alias("x"))
        .orderBy("doc_id", "label", "x")
        .collect()
    )
    x = np.array([r["x"] for r in rows]).reshape(len(rows), len(text_features("")))
    model = fit_preferences(x, np.array([r["label"] for r in rows], dtype=int))
    if len({r["label"] for r in rows}) < 2:
        return model

    @F.pandas_udf("double")
    def raw_score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.raw(text_features(t))) for t in texts], dtype=float)

    marked = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    scored = docs.filter(F.col("text").isNotNull()).select("doc_id", raw_score("text").alias("raw")).join(marked, "doc_id")
    scored = stored(scored, "label-scores")
    bad = 1 - scored.agg(F.avg("quality")).first()[0]
    # The middle between the scores just below and just above that share.
    around = [max(bad - QUANTILE_STEP, 0.0), min(bad + QUANTILE_STEP, 1.0)]
    return replace(model, threshold=float(np.mean(scored.agg(F.percentile_approx("raw", around, 100_000)).first()[0])))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Adds quality_score (0 to 1) and accepted to every row; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if len(texts):
                yield pd.Series(model.score(np.stack([text_features(t) for t in texts])))
            else:
                yield pd.Series([], dtype=float)

    kept = [c for c in docs.columns if c not in ("quality_score", "accepted")]
    return docs.select(*kept, score(F.col(text_col)).alias("quality_score")).withColumn(
        "accepted", F.col("quality_score") >= ACCEPT
    )


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (not learned from), score and predicted (1 from ``ACCEPT`` on).
    """
    docs = read(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_quality(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        F.col("accepted").cast("int").alias("predicted"),
    )
