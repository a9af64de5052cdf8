"""Small helpers to train linear models on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """At most ``rows`` labelled documents (``text``, ``label``), chosen and ordered by a hash of the id.

    Rows without a label or an id are left out. The sample is the same for any
    partitioning.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).orderBy(order, id_col).limit(rows)
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    return texts.orderBy(order, id_col).limit(rows).select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label")).toArrow()


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by accelerated gradient steps on scaled features."""
    scale = np.sqrt((x.astype(np.float32) ** 2).mean(axis=0)) + 1e-4
    z = (x / scale).astype(np.float32)
    rate = 4.0 / (np.linalg.norm(z, axis=1).astype(np.float64) ** 2).mean()
    w = np.zeros(x.shape[1], dtype=np.float32)
    ahead, bias, bias_ahead = w.copy(), 0.0, 0.0
    for k in range(steps):
        error = (1 / (1 + np.exp(-(z @ ahead + bias_ahead))) - y).astype(np.float32)
        new = ahead - rate * (z.T @ error / len(y) + penalty * ahead)
        new_bias = bias_ahead - rate * float(error.mean())
        push = k / (k + 3)
        ahead, bias_ahead = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias = new, new_bias
    return (w / scale).astype(np.float64), bias


def calibrate(scores: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton steps with smoothed targets."""
    good, bad = y.sum(), (1 - y).sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * scores + b, -50, 50)))
        w = np.maximum(p * (1 - p), 1e-9)
        g = np.array([((p - target) * scores).sum(), (p - target).sum()])
        h = np.array([[(w * scores**2).sum() + 1e-6, (w * scores).sum()], [(w * scores).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        step *= min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
    return float(a), float(b)
