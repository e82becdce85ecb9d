"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_TRAIN_STEPS = 1200
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_GROUP_LASSO_PENALTY = 1e-3
_CV_FOLDS = 4


class MLPClassifier(NamedTuple):
    """Weights of a ReLU hidden layer and an output layer, each with its bias stored last."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        activations = np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)
        return activations @ self.output[:-1] + self.output[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, units: int, seed: int
) -> MLPClassifier:
    """Train on all rows and fit the temperature on out-of-fold logits.

    If the labels are empty or all one class, the model always predicts the smoothed positive rate.
    """
    positives = int(labels.sum())
    if positives in (0, len(labels)):
        output = np.append(
            np.zeros(units), np.log((positives + 1) / (len(labels) - positives + 1))
        )
        return MLPClassifier(np.zeros((features.shape[1] + 1, units)), output)

    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _CV_FOLDS
    oof_logits = np.empty(len(labels))
    for holdout in (fold_ids == fold for fold in range(_CV_FOLDS)):
        oof_logits[holdout] = _train(
            features[~holdout], labels[~holdout], units, seed
        ).logits(features[holdout])
    model = _train(features, labels, units, seed)
    return model._replace(temperature=fit_temperature(oof_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of ``logits`` (Guo et al., 2017).

    Labels are smoothed as in Platt (1999) to avoid overconfidence on perfectly separable data.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _train(
    features: np.ndarray, labels: np.ndarray, units: int, seed: int
) -> MLPClassifier:
    """Minimise the log loss with Adam, on standardised features.

    A group lasso penalty on each input's weights prunes noisy features, which the model would
    otherwise overfit when there are few labelled rows.
    """
    rng = np.random.default_rng(seed)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = np.column_stack([(features - center) / scale, np.ones(len(features))])
    hidden = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], units))
    output = rng.normal(0, units**-0.5, units + 1)
    moments = [np.zeros((2, *weights.shape)) for weights in (hidden, output)]
    for step in range(1, _TRAIN_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        activations = np.maximum(inputs[batch_idx] @ hidden, 0)
        error = (
            _sigmoid(activations @ output[:-1] + output[-1]) - labels[batch_idx]
        ) / _BATCH_ROWS
        lasso_grad = (
            _GROUP_LASSO_PENALTY
            * hidden
            / (np.linalg.norm(hidden, axis=1, keepdims=True) + 1e-6)
        )
        gradients = (
            inputs[batch_idx].T @ (np.outer(error, output[:-1]) * (activations > 0))
            + lasso_grad,
            np.append(error @ activations, error.sum()),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAIN_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            (hidden, output), gradients, moments
        ):
            gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    # Fold the standardisation into the first layer.
    input_weights = hidden[:-1] / scale[:, None]
    return MLPClassifier(
        np.vstack([input_weights, hidden[-1] - center @ input_weights]), output
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
