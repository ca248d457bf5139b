"""Bounded samples of labelled documents, and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1_000_000


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold``: the CRC-32 of its key as text, modulo
    the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def sample_per_class(labelled: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, as evenly from the classes of ``label`` as
    they allow. Rows are chosen by a hash of their key, so the sample is the
    same in every run and whatever the partitions."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        share = min(1.0, most / len(counts) / n)
        if value is not None:
            chosen |= (F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(_SCALE)) < int(share * _SCALE) + (share == 1))
    return labelled.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of a sample of labelled
    documents. The sampled labels are small by their bound and broadcast, so
    the documents are read but not shuffled. Null labels are left out."""
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sample = sample_per_class(known, "label", key, most)
    texts = docs.select(F.col(key), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), key).select("text", "label")


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities. Targets are
    kept off 0 and 1, so separable margins get a finite slope."""
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = logistic(x @ w)
        slope = x.T @ (target - p) - 1e-6 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(w[0]), float(w[1])
