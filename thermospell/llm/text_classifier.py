"""A lightweight document quality classifier based on text statistics, for any space-delimited language.

The model is a logistic regression on piecewise linear functions of about a dozen features, so it can penalize both
extremes of a feature such as word length.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98)
RIDGE = 1.0

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
_SHORT_WORD, _LONG_WORD = 3, 24

FEATURE_COUNT = len(_BYTE_CLASSES) + 7


def text_measures(text: bytes) -> list[float]:
    """Extract features: word count, word lengths, duplicate word, bigram and line ratios, and byte class ratios."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    num_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= _SHORT_WORD) / num_words,
        np.count_nonzero(word_lengths >= _LONG_WORD) / num_words,
        (len(words) - len(set(words))) / num_words,
        (num_words - 1 - len(set(pairwise(words)))) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1),
    ]


@dataclass(frozen=True)
class TextClassifier:
    """Scores a text's features as evidence: the shift from ``prior`` in the log-odds that it is high quality."""

    prior: float
    knots: np.ndarray
    highest: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit to labels in [0, 1] using Newton's method. With fewer than two distinct labels, evidence is always 0."""
        prior = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(
                prior,
                np.zeros((1, FEATURE_COUNT)),
                np.zeros(FEATURE_COUNT),
                np.zeros(FEATURE_COUNT),
                0.0,
            )
        knots = np.quantile(features, KNOT_QUANTILES, axis=0)
        max_values = features.max(axis=0)
        design = _compute_hinge_features(features, knots, max_values)
        means = design.mean(axis=0)
        scales = np.tile(features.std(axis=0) + 0.01, len(knots))
        weights = _fit_ridge_logistic(
            np.column_stack([(design - means) / scales, np.ones(len(labels))]),
            labels,
            prior,
        )
        slopes = weights[:-1] / scales
        return cls(prior, knots, max_values, slopes, weights[-1] - means @ slopes)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (
            _compute_hinge_features(features, self.knots, self.highest) @ self.weights
            + self.bias
        )


def _compute_hinge_features(
    features: np.ndarray, knots: np.ndarray, max_values: np.ndarray
) -> np.ndarray:
    """Compute ``max(feature - knot, 0)`` for each feature and knot, with features clipped to the training range."""
    return np.maximum(np.minimum(features, max_values)[:, None] - knots, 0).reshape(
        len(features), knots.size
    )


def _fit_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = design @ weights + offset
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = (1 + np.tanh((design @ weights + offset) / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - RIDGE * weights
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < 1e-6:
            return weights
