"""Fit and calibrate sparse multinomial logistic regression on a bounded set of examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 121)


class Example(NamedTuple):
    """A sparse feature vector with unique feature indices, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) with an elastic net penalty (McMahan et al., 2013).

    Each weight has its own learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``. A
    weight is exactly zero while the magnitude of its accumulator ``z`` is at most ``l1``.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train deterministically and return weights of shape ``(n_features, n_classes)``."""
        z, grad_norm = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                active_z = z.take(features, 0)
                active_norm = grad_norm.take(features, 0)
                weights = self._weights(active_z, active_norm)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = values[:, None] * error
                grad_norm[features] = updated_norm = np.sqrt(
                    active_norm**2 + gradient**2
                )
                proximal_term = (updated_norm - active_norm) / self.alpha * weights
                z[features] = active_z + gradient - proximal_term
        return self._weights(z, grad_norm)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + grad_norm) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def calibrate_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | None = None
) -> tuple[float, float]:
    """Return the minimum log loss on held-out examples and the temperature that achieves it.

    As in Platt scaling, labels are smoothed with a pseudocount of one error, so that a perfectly
    classified sample does not produce overconfident probabilities.
    """
    n_examples, n_classes = logits.shape
    smoothing = 1 / (n_examples + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        neg_log_probs = (
            np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True) - scaled_logits
        )
        return np.average(
            (targets * neg_log_probs).sum(axis=1), weights=sample_weights
        ).item()

    return min(
        (log_loss(temperature), temperature) for temperature in _TEMPERATURES.tolist()
    )
