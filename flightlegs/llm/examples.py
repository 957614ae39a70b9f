"""Labelled documents to learn from, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlegs.operators.staging import StagedTables

#: Labelled documents that a model is fitted on, at most about this many.
MOST_EXAMPLES = 20_000


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    most: int = MOST_EXAMPLES) -> DataFrame:
    """About ``most`` rows of ``text, label``, chosen by a hash of the id, written once and read back.

    Rows without a label take no part. ``labels`` may be ``docs`` itself; text
    and label then come from the same row, so a repeated row counts as often.
    """
    known = labels.where(F.col(label_col).isNotNull())
    share = min(1.0, most / max(1, known.count()))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000)
    text, label = F.col(text_col).cast("string").alias("text"), F.col(label_col).alias("label")
    if labels is docs:
        rows = known.where(chosen).repartition(id_col).select(text, label)  # few, even files, as the join writes them
    else:
        identity = F.col(id_col).alias("_id")
        rows = (docs.where(chosen).select(identity, text).join(known.where(chosen).select(identity, label), "_id")
                .select("text", "label"))
    return StagedTables(docs.sparkSession, "examples").write(rows)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, spread: float = 3.0) -> np.ndarray:
    """Weights of a logistic regression that stay near ``prior`` where the examples say nothing."""
    weights = prior.astype(float).copy()
    for _ in range(50):
        p = logistic(features @ weights)
        gradient = features.T @ (labels - p) - (weights - prior) / spread**2
        curvature = (features * (p * (1 - p))[:, None]).T @ features + np.eye(len(prior)) / spread**2
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights
