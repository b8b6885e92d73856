"""Text quality by a support vector machine over naive Bayes features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import WordFeatures, batch_scores, logistic, text_sums
from orderlens.llm.labelled import SAMPLE_PER_CLASS, collect_features, sample_labels


def _features() -> WordFeatures:
    """Single tokens and runs of three; mixed pairs were too rare to help short of millions of labels."""
    return WordFeatures(bits=20, runs=True)


@dataclass(frozen=True)
class QualityModel:
    """A weight per hashed n-gram; the score is 0.5 on the separating plane."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    extract: WordFeatures = field(default_factory=_features)

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance of class 1 for each text."""
        features, starts = self.extract(texts)
        length = np.sqrt(np.maximum(np.diff(starts), 1))
        return logistic(self.slope * (text_sums(self.weights, features, starts) / length + self.bias))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Log ratio of each feature's smoothed share of texts in class 1 and in class 0."""
    shares = []
    for c in (1, 0):
        count = np.ones(size)
        for i in np.flatnonzero(labels == c):
            count[rows[i]] += weights[i]
        shares.append(count / (weights[labels == c].sum() + 2))
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: np.ndarray,
                            passes: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss machine, one dual variable at a time.

    Text ``i`` has ``values[f] / sqrt(len(rows[i]))`` for each of its
    features ``f`` and 1 for the bias; ``cost`` bounds its dual variable.
    """
    w, bias, alpha = np.zeros(len(values)), 0.0, np.zeros(len(rows))
    scaled = [values[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norm = np.array([x @ x + 1 for x in scaled])
    sign = labels * 2.0 - 1
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (w[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(alpha[i] - slack / norm[i], 0.0), cost[i])
            if step := (new - alpha[i]) * sign[i]:
                w[rows[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                        key: str = "doc_id", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on whole texts of at most ``per_class`` labelled documents of each class.

    With labels of one class only, or none, every text gets the share of
    class 1 (0.5 without labels).
    """
    extract = _features()
    (rows,), y, weight = collect_features(docs, sample_labels(labels, label, key, per_class), [extract], text, key)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(1 << extract.bits), float(30 * (2 * y.mean() - 1)) if len(y) else 0.0)
    ratio = log_count_ratios(rows, y, weight, 1 << extract.bits)
    # Both classes get the same say, whatever their share of the labels.
    cost = np.where(y == 1, len(y) / (2 * (y == 1).sum()), len(y) / (2 * (y == 0).sum()))
    w, bias = dual_coordinate_descent(rows, ratio, y, cost)
    return QualityModel(w * ratio, bias, 2.0, extract)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each whole text, from 0 to 1. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return docs.withColumn(name, batch_scores(lambda part: shared.value.score(part))(F.col(text)))
