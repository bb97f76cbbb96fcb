"""A noisy-OR sentence classifier trained on document-level labels (multiple-instance learning).

A sentence's score is a logistic function of its summed feature weights, rescaled so that a sum of 0 scores 0. A
document is positive if any sentence is positive, or with a small `leak` probability that models label noise. Weights
are non-negative, so benign words can neither offset offensive content nor accumulate into a positive prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BIAS = -5.0

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.15
_MIN_LEAK = 1e-3
# Adam's decay rates for the first and second moments of the gradient.
_DECAY_RATES = (0.9, 0.99)


def hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) for each sentence's weight sum. Under noisy-OR, these add up to the document's hazard."""
    return np.logaddexp(0, weight_sums + BIAS) - np.logaddexp(0, BIAS)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probability scores: 1 - exp(-hazard)."""
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class SentenceBags:
    """Labelled documents as bags of sentences.

    `sentences` maps each feature occurrence to its sentence, and `documents` maps each sentence to its document.
    """

    features: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    labels: np.ndarray
    importance: np.ndarray

    def gradient(self, weights: np.ndarray, leak: float) -> tuple[np.ndarray, float]:
        """Return the gradient of the negative log-likelihood and the leak after one expectation-maximisation step."""
        weight_sums = np.bincount(
            self.sentences, weights[self.features], len(self.documents)
        )
        doc_scores = hazard_to_probability(
            np.bincount(self.documents, hazard(weight_sums), len(self.labels))
            - np.log1p(-leak)
        )
        doc_gradient = self.importance * (1 - self.labels / doc_scores)
        sentence_gradient = doc_gradient[self.documents] / (
            1 + np.exp(-weight_sums - BIAS)
        )
        updated_leak = np.sum(self.importance * self.labels * leak / doc_scores) / (
            self.importance.sum() + 1
        )
        return np.bincount(
            self.features, sentence_gradient[self.sentences], len(weights)
        ), max(float(updated_leak), _MIN_LEAK)

    def fit(self, n_features: int, l1_penalty: float) -> tuple[np.ndarray, float]:
        """Fit the weights and leak by L1-regularised maximum likelihood, using projected Adam."""
        weights, leak = np.zeros(n_features), _MIN_LEAK
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, _TRAINING_STEPS + 1):
            gradient, leak = self.gradient(weights, leak)
            first_moment += (1 - _DECAY_RATES[0]) * (
                gradient + l1_penalty - first_moment
            )
            second_moment += (1 - _DECAY_RATES[1]) * (
                (gradient + l1_penalty) ** 2 - second_moment
            )
            direction = (
                first_moment
                / (1 - _DECAY_RATES[0] ** step)
                / (np.sqrt(second_moment / (1 - _DECAY_RATES[1] ** step)) + 1e-9)
            )
            weights = np.maximum(
                weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction, 0
            )
        return weights, leak
