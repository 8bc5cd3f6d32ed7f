"""A two-layer binary classifier with temperature scaling (Guo et al., ICML 2017), fitted to a bounded sample."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 3000
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 1e-4
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(1 / 4, 16, 121)


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.center) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the weights on 80% of the rows and calibrate the temperature on the held-out rest.

    If the training split lacks either class, the network predicts the smoothed positive rate for every row.
    """
    num_features = features.shape[1]
    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    if len(np.unique(labels[~is_holdout])) < 2:
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        constant_layers = (
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )
        return Network(np.zeros(num_features), np.ones(num_features), constant_layers)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-4
    layers = _train(
        (features[~is_holdout] - center) / scale,
        labels[~is_holdout],
        np.random.default_rng(seed),
    )
    network = Network(center, scale, layers)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).mean(axis=1).argmin()]
    )


def _train(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Minimize log loss using Adam with linear learning rate decay."""
    num_features = inputs.shape[1]
    layers = (
        rng.normal(0, (2 / num_features) ** 0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        rows = rng.integers(len(labels), size=BATCH_SIZE)
        hidden, logits = _forward(layers, inputs[rows])
        errors = (_sigmoid(logits) - labels[rows]) / BATCH_SIZE
        hidden_errors = np.outer(errors, layers[2]) * (hidden > 0)
        gradients = (
            inputs[rows].T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient = gradient + WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return layers


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
