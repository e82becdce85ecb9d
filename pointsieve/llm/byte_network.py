"""A convolutional classifier over byte windows, with multiple filter widths (Kim, 2014).

Bytes are one-hot encoded, so each convolution reduces to a sum of table lookups, one per byte in
the receptive field. Activations are max-pooled over the window and passed to a softmax layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PADDING = ord(" ")

# Small enough for the activations of a batch to fit in the CPU cache.
_INFERENCE_BATCH_WINDOWS = 16

_TRAIN_BATCH_WINDOWS = 96
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-5

# Fraction of training windows that are randomly truncated so the model handles short texts.
_TRUNCATION_RATE = 0.25


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN.

    ``filters`` is indexed by ``[offset, byte, filter]`` and is zero beyond each filter's width.
    ``output`` holds the output layer's weights, with the bias in the last row.
    """

    filters: np.ndarray
    output: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by ``[position, window, filter]``."""
        byte_ids = windows.T.astype(np.intp, order="C")
        n_positions = len(byte_ids) - len(self.filters) + 1
        activations = self.filters[0].take(byte_ids[:n_positions], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                byte_ids[offset : offset + n_positions], axis=0
            )
        return activations

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Compute class probabilities from max-pooled activations."""
        logits = np.maximum(pooled, 0) @ self.output[:-1] + self.output[-1]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for one or more byte windows."""
        batch_starts = range(0, len(windows), _INFERENCE_BATCH_WINDOWS)
        pooled = [
            self.responses(windows[i : i + _INFERENCE_BATCH_WINDOWS]).max(axis=0)
            for i in batch_starts
        ]
        return self.classify(np.concatenate(pooled))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss for the filters and the output layer.

        Because of max pooling, each filter's gradient flows only through its argmax position.
        """
        activations = self.responses(windows)
        max_positions = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        logit_grad = self.classify(pooled)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)

        pooled_grad = (logit_grad @ self.output[:-1].T) * (pooled > 0)
        filter_grad = np.zeros(self.filters.shape)
        for offset, offset_grad in enumerate(filter_grad):
            byte_ids = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(offset_grad, (byte_ids, np.arange(pooled.shape[1])), pooled_grad)
        return filter_grad, np.vstack(
            [np.maximum(pooled, 0).T @ logit_grad, logit_grad.sum(axis=0)]
        )


def fit_byte_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with one filter per entry in ``widths``, using Adam.

    ``labels`` are zero-based class indices. Classes are sampled in proportion to the square root
    of their size to reduce class imbalance.
    """
    rng = np.random.default_rng(seed)
    width_mask = np.arange(max(widths))[:, None, None] < np.array(widths)
    filters = rng.normal(0, 0.1, (max(widths), 256, len(widths))) * width_mask
    output = rng.normal(0, 0.1, (len(widths) + 1, labels.max(initial=-1) + 1))
    network = ByteNetwork(filters.astype(np.float32), output)
    if output.shape[1] < 2:
        return network

    sample_weights = np.bincount(labels)[labels] ** -0.5
    batches = rng.choice(
        len(labels),
        (steps, _TRAIN_BATCH_WINDOWS),
        p=sample_weights / sample_weights.sum(),
    )
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in network]
    window_length = windows.shape[1]
    for step, indices in enumerate(batches, 1):
        cutoffs = rng.integers(
            max(widths), window_length / _TRUNCATION_RATE, (len(indices), 1)
        )
        inputs = np.where(np.arange(window_length) < cutoffs, windows[indices], PADDING)
        filter_grad, output_grad = network.gradients(inputs, labels[indices])
        gradients = (filter_grad * width_mask).astype(np.float32), output_grad
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            gradient += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
