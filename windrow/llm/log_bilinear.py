"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context token embeddings are multiplied by position-specific matrices and summed into a
predicted vector. A token's score is its output embedding's dot product with that, plus a bias.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 1024
_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.05


class LogBilinear:
    """A language model over token ids in `[0, len(prior))`. Id `len(prior)` is the left padding.

    All parameters are views into the flat `weights` array, which makes models easy to average.
    """

    def __init__(self, prior: np.ndarray, context: int, size: int, weights: np.ndarray):
        self.prior = prior
        self.context = context
        self.size = size
        self.weights = weights
        offsets = np.cumsum(
            [(len(prior) + 1) * size, context * size * size, len(prior) * size]
        )
        inputs, positions, outputs, self.bias = np.split(weights, offsets)
        self.inputs, self.positions, self.outputs = (
            part.reshape(-1, size) for part in (inputs, positions, outputs)
        )

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, size: int, seed: int = 0
    ) -> LogBilinear:
        """Initialise a model that predicts `prior` for every context."""
        rng = np.random.default_rng(seed)
        parts = [
            rng.normal(scale=0.1, size=(len(prior) + 1) * size),
            np.tile(np.eye(size).ravel(), context),
            np.zeros(len(prior) * size),
            np.log(prior),
        ]
        return cls(prior, context, size, np.concatenate(parts).astype(np.float32))

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of the given weights."""
        return LogBilinear(
            self.prior, self.context, self.size, weights.astype(self.weights.dtype)
        )

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.prior, self.context, self.size, self.weights)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalised over the full vocabulary."""
        shape = (len(self.inputs),) * self.context
        keys, inverse = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        predicted = (
            self._embed(np.stack(np.unravel_index(keys, shape), axis=1))
            @ self.positions
        )
        # Append a constant 1 to fold the bias into the dot product.
        predicted = np.pad(predicted, [(0, 0), (0, 1)], constant_values=1)
        outputs = np.column_stack([self.outputs, self.bias])

        log_sum_exp = np.empty(len(keys))
        for start in range(0, len(keys), 256):
            scores = predicted[start : start + 256] @ outputs.T
            row_max = scores.max(axis=1)
            scores -= row_max[:, None]
            log_sum_exp[start : start + 256] = row_max + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        scores = np.einsum(
            "ij,ij->i", predicted.take(inverse, axis=0), outputs.take(targets, axis=0)
        )
        return scores - log_sum_exp[inverse]

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean NCE loss of the targets against `noise_ids`.

        The noise samples are drawn from the prior and shared across the batch, so a single matrix
        multiplication scores them all.
        """
        embedded = self._embed(contexts)
        predicted = embedded @ self.positions
        target_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs[noise_ids]
        nce_bias = self.bias - np.log(len(noise_ids) * self.prior).astype(
            self.bias.dtype
        )
        d_target = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors) + nce_bias[targets]
            )
            - 1
        )
        d_noise = _sigmoid(predicted @ noise_vectors.T + nce_bias[noise_ids])
        d_predicted = d_target[:, None] * target_vectors + d_noise @ noise_vectors

        grad = self.with_weights(np.zeros_like(self.weights))
        grad.positions += embedded.T @ d_predicted
        d_embedded = (d_predicted @ self.positions.T).reshape(-1, self.size)
        _scatter_add_rows(grad.inputs, contexts.ravel(), d_embedded)
        _scatter_add_rows(grad.outputs, targets, d_target[:, None] * predicted)
        _scatter_add_rows(grad.outputs, noise_ids, d_noise.T @ predicted)
        grad.bias += np.bincount(targets, d_target, len(self.prior))
        grad.bias += np.bincount(noise_ids, d_noise.sum(axis=0), len(self.prior))
        return grad.weights / len(targets)

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


class Trainer:
    """Trains a copy of a model incrementally with AdaGrad."""

    def __init__(
        self, model: LogBilinear, squared_grad_sums: np.ndarray, seed: list[int]
    ):
        self.model = model.with_weights(model.weights)
        self.squares = squared_grad_sums.copy()
        self.examples = 0
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the examples, in shuffled mini-batches."""
        model = self.model
        num_batches = -(-len(targets) // _BATCH_SIZE)
        noise_batches = self._random.choice(
            len(model.prior), (num_batches, _NOISE_SAMPLES), p=model.prior
        )
        for batch, noise_ids in zip(
            np.array_split(self._random.permutation(len(targets)), num_batches),
            noise_batches,
        ):
            grad = model.gradient(
                contexts.take(batch, axis=0), targets[batch], noise_ids
            )
            self.squares += grad * grad
            model.weights -= _LEARNING_RATE * grad / np.sqrt(self.squares)
        self.examples += len(targets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices[:, None] * table.shape[1] + np.arange(table.shape[1])
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
