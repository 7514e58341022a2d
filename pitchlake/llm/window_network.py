"""A small neural network that predicts a masked token's class from its left and right context."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from pitchlake.llm.arrays import sizes_to_offsets

_EMBEDDING_DIM = 16
_HIDDEN_DIM = 32
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class WindowNetwork:
    """A feed-forward classifier: concatenated embeddings of a context window, a ReLU hidden layer and a softmax.

    All parameters are stored in the flat vector ``weights``, which makes networks easy to average.
    """

    shapes: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, window: int, class_counts: np.ndarray, seed: int
    ) -> Self:
        """Initialize a network that predicts the class frequencies regardless of its input."""
        input_dim = window * _EMBEDDING_DIM
        num_classes = len(class_counts)
        rng = np.random.default_rng(seed)
        layers = [
            rng.normal(0, 0.1, (vocab_size, _EMBEDDING_DIM)),
            rng.normal(0, input_dim**-0.5, (input_dim, _HIDDEN_DIM)),
            np.full(_HIDDEN_DIM, 0.1),
            np.zeros((_HIDDEN_DIM, num_classes)),
            np.log(class_counts / class_counts.sum()),
        ]
        weights = np.concatenate([layer.ravel() for layer in layers]).astype(np.float32)
        return cls(tuple(layer.shape for layer in layers), weights)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class given its context window."""
        logits = self._forward(windows)[2]
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss with respect to ``weights``."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers()
        inputs, hidden, logits = self._forward(windows)
        logit_grads = np.exp(logits)
        logit_grads /= logit_grads.sum(axis=0) * len(targets)
        logit_grads[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grads = (output_weights @ logit_grads).T * (hidden > 0)
        embedding_indices = (
            windows[:, :, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        ).ravel()
        layer_grads = [
            np.bincount(
                embedding_indices,
                (hidden_grads @ hidden_weights.T).ravel(),
                embeddings.size,
            ),
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.weights.dtype
        )

    def trained(
        self, minibatches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float
    ) -> tuple[Self, int]:
        """Train a copy with one Adam step per (windows, targets) minibatch and return it with the example count."""
        network = replace(self, weights=self.weights.copy())
        num_examples = 0
        first_moment, second_moment = np.zeros((2, len(self.weights)), np.float32)
        for step, (windows, targets) in enumerate(minibatches, 1):
            # The epsilon keeps the moment estimates of unused weights from decaying into denormals, which are slow.
            gradient = network.gradient(windows, targets) + 1e-15
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient * gradient - second_moment)
            step_size = rate * (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
            np.subtract(
                network.weights,
                step_size * first_moment / (np.sqrt(second_moment) + 1e-5),
                out=network.weights,
            )
            num_examples += len(targets)
        return network, num_examples

    def _layers(self) -> list[np.ndarray]:
        offsets = sizes_to_offsets([np.prod(shape) for shape in self.shapes])
        return [
            self.weights[start:stop].reshape(shape)
            for start, stop, shape in zip(offsets, offsets[1:], self.shapes)
        ]

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs and hidden activations (a row per window) and max-shifted logits (a column per window)."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers()
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        logits = output_weights.T @ hidden.T
        logits += output_bias[:, None]
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
