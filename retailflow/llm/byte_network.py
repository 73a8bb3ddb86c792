"""A convolutional classifier for fixed-length byte windows (based on Kim, 2014)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Extract a row of `size` bytes per start offset, filled with `PADDING` from its end offset."""
    positions = starts[:, None] + np.arange(size)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(PADDING)
    )


class ByteNetwork:
    """A CNN with byte embeddings, multiple kernel sizes, global max pooling and softmax output."""

    def __init__(
        self,
        num_classes: int,
        rng: np.random.Generator,
        kernel_sizes: Sequence[int] = (2, 3, 4),
        filters_per_width: int = 16,
        dimensions: int = 8,
    ):
        self._span = max(kernel_sizes)
        # All filters share one matrix. Weights beyond a filter's kernel size are masked to zero.
        kernel_offsets = np.arange(self._span).repeat(dimensions)
        self._reaches = kernel_offsets[:, None] < np.repeat(
            kernel_sizes, filters_per_width
        )
        fan_in, num_filters = self._reaches.shape
        weights = {
            "embeddings": rng.normal(0, 1, (PADDING + 1, dimensions)),
            "filters": rng.normal(0, fan_in**-0.5, (fan_in, num_filters))
            * self._reaches,
            "filter_bias": np.zeros(num_filters),
            "output": rng.normal(0, 0.01, (num_filters, num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        pooled = [self._convolve(batch)[-1].max(axis=0) for batch in batches]
        return self._classify(np.concatenate(pooled))[-1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `weights`."""
        ngrams, inputs, activations = self._convolve(windows)
        window_idx = np.arange(len(windows))
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        # Max pooling backpropagates only through each filter's argmax position.
        argmax_idx = activations.argmax(axis=0), window_idx[:, None]
        grad_inputs = grad_pooled[:, :, None] * self.weights["filters"].T
        ids = ngrams[argmax_idx].ravel()
        grad_cols = grad_inputs.reshape(len(ids), -1).T
        return {
            "embeddings": np.stack(
                [np.bincount(ids, c, PADDING + 1) for c in grad_cols], axis=1
            ),
            "filters": np.einsum("wfi,wf->if", inputs[argmax_idx], grad_pooled)
            * self._reaches,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, embeddings and activations, indexed by position and window."""
        filters = self.weights["filters"]
        ngrams = sliding_window_view(windows.T, self._span, axis=0)
        inputs = (
            self.weights["embeddings"].take(ngrams, axis=0).reshape(-1, len(filters))
        )
        shape = (*ngrams.shape[:2], -1)
        return ngrams, inputs.reshape(shape), (inputs @ filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
