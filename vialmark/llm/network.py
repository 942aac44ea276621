"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS, _BATCH_ROWS = 32, 256
_LEARNING_RATE, _WEIGHT_DECAY = 3e-3, 1e-3
_CALIBRATION_FRACTION = 0.2
# Early stopping: end after _PATIENCE consecutive checks with no loss improvement above _LEAST_GAIN.
_PATIENCE = 5
_STEPS_PER_CHECK = 100
_LEAST_GAIN = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 201)
_FEATURE_LIMIT = 8


@dataclass(frozen=True)
class Network:
    """A binary classifier. ``weights`` is [hidden matrix, hidden bias, output vector, output bias]."""

    center: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, self.standardized(features))[1]

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.center) / self.spread, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train on 80% of the examples until the loss converges, and fit the temperature on the rest.

    With no examples, the network always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    weights = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    n_holdout = int(_CALIBRATION_FRACTION * len(labels))
    holdout_indices, train_indices = np.split(rng.permutation(len(labels)), [n_holdout])
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-6
    network = Network(mean, std, weights)
    _train(
        weights,
        network.standardized(features[train_indices]),
        labels[train_indices],
        rng,
    )
    if not n_holdout:
        return network
    temperature = fit_temperature(
        network.logits(features[holdout_indices]), labels[holdout_indices]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss.

    Uses Platt's label smoothing to avoid overconfidence on a perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: _log_loss(logits / temperature, smoothed_labels),
        )
    )


def _train(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place using Adam on random mini-batches."""
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    best_loss, stalled_checks, step = np.inf, 0, 0
    while stalled_checks < _PATIENCE:
        for batch in rng.integers(len(labels), size=(_STEPS_PER_CHECK, _BATCH_ROWS)):
            step += 1
            gradients = _gradients(weights, inputs[batch], labels[batch])
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                weight -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        loss = _log_loss(_forward(weights, inputs)[1], labels)
        best_loss, stalled_checks = (
            (loss, 0)
            if loss < best_loss - _LEAST_GAIN
            else (
                best_loss,
                stalled_checks + 1,
            )
        )


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
