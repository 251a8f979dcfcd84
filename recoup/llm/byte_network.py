"""A byte-level CNN classifier with multiple filter widths, max pooling and a softmax output (Kim, 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding byte for short windows. It never occurs in valid UTF-8.
PADDING = 0xFF

_BYTES_PER_BATCH = 4096
_LEARNING_RATE = 0.02
# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. All filters share one matrix, and ``reach`` masks the weights beyond each filter's width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        dimensions: int = 8,
        seed: int = 0,
    ) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        filter_mask = (
            np.arange(max(widths) * dimensions)[:, None]
            < np.repeat(widths, filters_per_width) * dimensions
        )
        num_filters = filter_mask.shape[1]
        weights = (
            rng.normal(0, 0.3, (256, dimensions)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, classes)),
            np.zeros(classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights), filter_mask)

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window (a row of bytes), using batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        spans = self._spans(windows)
        batch_size = max(1, _BYTES_PER_BATCH // windows.shape[1])
        for start in range(0, len(windows), batch_size):
            pooled[start : start + batch_size] = (
                self._responses(spans[start : start + batch_size]).max(axis=2).T
            )
        return self._classify(pooled)[1]

    def train(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        steps: int,
        batch_size: int = 64,
        seed: int = 0,
    ) -> None:
        """Fit the weights in place with Adam, using class-balanced sampling for the mini-batches."""
        rng = np.random.default_rng(seed)
        sample_weights = 1 / np.bincount(classes)[classes]
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, batch in enumerate(
            rng.choice(
                len(windows),
                (steps, batch_size),
                p=sample_weights / sample_weights.sum(),
            ),
            1,
        ):
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
            gradients = self.gradients(windows[batch], classes[batch])
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                m += (1 - _MEAN_DECAY) * (gradient - m)
                v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
                weight -= learning_rate * m / (np.sqrt(v) + 1e-8)

    def gradients(
        self, windows: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss. Only each filter's argmax position contributes."""
        spans = self._spans(windows)
        feature_maps = self._responses(spans)
        features, logit_grad = self._classify(feature_maps.max(axis=2).T)
        rows = np.arange(len(windows))
        logit_grad[rows, classes] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.output.T) * (features > 0)
        argmax_bytes = spans[rows[:, None], feature_maps.argmax(axis=2).T]
        argmax_inputs = self.embedding[argmax_bytes]
        embedding_grad = np.zeros_like(self.embedding)
        np.add.at(
            embedding_grad,
            argmax_bytes,
            (pooled_grad[:, :, None] * self.filters.T).reshape(argmax_inputs.shape),
        )
        filter_grad = (
            np.einsum(
                "wf,wft->tf", pooled_grad, argmax_inputs.reshape(*pooled_grad.shape, -1)
            )
            * self.reach
        )
        return (
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes in the widest filter's receptive field, indexed by window and position."""
        width = len(self.filters) // self.embedding.shape[1]
        return sliding_window_view(
            np.pad(windows, ((0, 0), (0, width - 1)), constant_values=PADDING),
            width,
            axis=1,
        )

    def _responses(self, spans: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by filter, window and position.

        Putting the long axis last makes the matrix multiplication several times faster.
        """
        inputs = self.embedding.take(spans, axis=0).reshape(-1, len(self.filters))
        return (self.filters.T @ inputs.T).reshape(-1, *spans.shape[:2])

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
