"""Toxicity scores that do not depend on which group a text speaks of.

A logistic model is trained on labelled texts and, for those that name a
group, on copies in which the group is exchanged for another. The loss adds
the squared difference between the scores of a text and its copies, so that
naming a group does not itself raise the score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import WordFeatures, batch_scores, logistic, text_sums
from orderlens.llm.labelled import SAMPLE_PER_CLASS, collect_features, sample_labels

#: Terms that name groups of people. A term is exchanged for others of its line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
)


def _features() -> WordFeatures:
    return WordFeatures(bits=20, prefixes=(4, 5, 6, 7))


class SwappedFeatures(WordFeatures):
    """Features of texts after each identity term is exchanged for another of its kind."""

    def __init__(self, plain: WordFeatures, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, shift: int = 1):
        super().__init__(plain.bits, plain.prefixes, plain.runs)
        self.plain, self.terms, self.shift = plain, terms, shift
        self.swap = {t: group[(i + shift) % len(group)] for group in terms for i, t in enumerate(group)}
        self.pattern = re.compile(rf"\b({'|'.join(sorted(self.swap))})\b")

    def __reduce__(self) -> tuple:
        return type(self), (self.plain, self.terms, self.shift)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return super().__call__([self.pattern.sub(lambda m: self.swap[m[0]], t.lower()) for t in texts])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed word and word beginning."""

    weights: np.ndarray
    bias: float = 0.0
    extract: WordFeatures = field(default_factory=_features)

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that each text is toxic."""
        features, starts = self.extract(texts)
        return logistic(text_sums(self.weights, features, starts) + self.bias)


def fit_counterfactual(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
                       size: int, fairness: float = 1.0, sparsity: float = 1e-4, steps: int = 300,
                       rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias by proximal gradient steps with a rate for each weight.

    ``swapped`` has the features of each text after the exchange. The loss is
    the weighted mean log loss, plus ``fairness`` times the mean squared
    difference between the scores of a text and its exchanged copy, plus
    ``sparsity`` times the sum of absolute weights, which keeps chance words
    at 0.
    """
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    gained = [(i, np.setdiff1d(s, r), np.setdiff1d(r, s)) for i, (r, s) in enumerate(zip(rows, swapped, strict=True))]
    gained = [g for g in gained if len(g[1]) or len(g[2])]
    used = np.unique(np.concatenate([used, *[g[1] for g in gained]])) if gained else used
    column = np.searchsorted(used, np.concatenate(rows)) if gained else column
    moved = np.searchsorted(used, np.concatenate([np.concatenate(g[1:]) for g in gained])) if gained else np.zeros(0, int)
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(g[1]), len(g[2])]) for g in gained]) if gained else np.zeros(0)
    pair = np.repeat(np.arange(len(gained)), [len(g[1]) + len(g[2]) for g in gained])

    share = weights / weights.sum()
    w, bias, seen, seen_bias = np.zeros(len(used)), 0.0, np.full(len(used), 1e-10), 1e-10
    for _ in range(steps):
        error = share * (logistic(np.bincount(row, w[column], len(rows)) + bias) - labels)
        slope = np.bincount(column, error[row], len(used))
        if gained:
            change = np.bincount(pair, sign * w[moved], len(gained))
            slope += np.bincount(moved, 2 * fairness / len(gained) * sign * change[pair], len(used))
        seen += slope ** 2
        seen_bias += error.sum() ** 2
        step = rate / np.sqrt(seen)
        w -= step * slope
        w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity, 0)
        bias -= rate / np.sqrt(seen_bias) * error.sum()
    full = np.zeros(size)
    full[used] = w
    return full, float(bias)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                         key: str = "doc_id", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on whole texts of at most ``per_class`` labelled documents of each class.

    With labels of one class only, or none, every text gets the share of
    class 1 (0 without labels).
    """
    extract = _features()
    (rows, swapped), y, weight = collect_features(
        docs, sample_labels(labels, label, key, per_class), [extract, SwappedFeatures(extract)], text, key)
    if len(set(y)) < 2:
        return ToxicityModel(np.zeros(1 << extract.bits), 30.0 if len(y) and y[0] else -30.0, extract)
    return ToxicityModel(*fit_counterfactual(rows, swapped, y, weight, 1 << extract.bits), extract)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the chance that each whole text is toxic. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(name, batch_scores(lambda part: shared.value.score(part))(F.col(text)))
