"""A log-bilinear model that predicts a symbol from the previous two (Mnih and Hinton, 2007).

The context is projected to a vector, `r[a] C1 + r[b] C2`. A symbol's logit is the dot product of
its embedding with that vector, plus a bias. Training uses noise-contrastive estimation (NCE; Mnih
and Teh, 2012) to avoid summing over all symbols. Scoring uses the full softmax, so its
probabilities sum to one.
"""

import numpy as np

_NOISE_PER_EXAMPLE = 4


class LogBilinear:
    """A model initialised near the `unigram` distribution, which is also the noise distribution."""

    def __init__(self, unigram: np.ndarray, dimensions: int, rng: np.random.Generator):
        self.symbols = len(unigram)
        self._unigram = unigram
        weights = {
            "context": rng.normal(0, 0.1, (self.symbols, dimensions)),
            "positions": np.stack([np.eye(dimensions), np.eye(dimensions) / 2]),
            "target": rng.normal(0, 0.1, (self.symbols, dimensions)),
            "bias": np.zeros(self.symbols),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def set_flat_weights(self, flat: np.ndarray) -> None:
        for value in self.weights.values():
            value.flat, flat = flat[: value.size], flat[value.size :]

    def draw_noise(self, n_examples: int, rng: np.random.Generator) -> np.ndarray:
        counts = rng.multinomial(_NOISE_PER_EXAMPLE * n_examples, self._unigram)
        return rng.permutation(np.arange(self.symbols).repeat(counts)).reshape(
            -1, n_examples
        )

    def gradients(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        penalty: float,
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean NCE loss, with one column of `noise` samples per target.

        `contexts` has one row per position, nearest first. `penalty` is the L2 coefficient.
        """
        context, positions, target, bias = self.weights.values()
        candidates = np.vstack([targets, noise])
        pair_indices = contexts[:, None, :].astype(np.int64) * self.symbols + candidates
        lag1, lag2 = self._affinities()
        # Logits are relative to the unigram distribution, so the noise probability cancels out.
        logits = (lag1 + bias).take(pair_indices[0]) + lag2.take(pair_indices[1])
        errors = 1 / (1 + len(noise) * np.exp(-logits.clip(-30, 30)))
        errors[0] -= 1
        errors = errors.ravel().astype(float) / len(targets)
        grad_pairs = [
            np.bincount(idx.ravel(), errors, self.symbols**2) for idx in pair_indices
        ]
        grad_pairs = np.array(grad_pairs, np.float32).reshape(
            2, self.symbols, self.symbols
        )
        grad_predicted = grad_pairs @ target
        return {
            "context": (grad_predicted @ positions.mT).sum(axis=0) + penalty * context,
            "positions": context.T @ grad_predicted + penalty * positions,
            "target": (grad_pairs.mT @ (context @ positions)).sum(axis=0)
            + penalty * target,
            "bias": grad_pairs[0].sum(axis=0) + penalty * bias,
        }

    def logit_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return additive logit tables for the context symbols one and two positions back."""
        lag1, lag2 = self._affinities()
        return (
            lag1 + self.weights["bias"] + np.log(self._unigram, dtype=np.float32),
            lag2,
        )

    def _affinities(self) -> np.ndarray:
        return (
            self.weights["context"]
            @ self.weights["positions"]
            @ self.weights["target"].T
        )


class Normaliser:
    """Computes exact log-probabilities using a precomputed softmax denominator per context."""

    def __init__(self, model: LogBilinear):
        self._symbols = model.symbols
        self._near, self._far = model.logit_tables()
        # Logits add across positions, so one matrix product of exponentials gives all denominators.
        exp_lag1 = np.exp(self._near, dtype=float)
        exp_lag2 = np.exp(self._far, dtype=float)
        self._log_sums = np.log(exp_lag1 @ exp_lag2.T)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        lag1_offsets, lag2_offsets = contexts.astype(np.int64) * self._symbols
        logits = self._near.take(lag1_offsets + targets) + self._far.take(
            lag2_offsets + targets
        )
        return logits - self._log_sums.take(lag1_offsets + contexts[1])
