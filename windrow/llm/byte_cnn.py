"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution,
max pooling, a ReLU and a hidden layer. The hidden activations are then mean- and max-pooled across
chunks to produce one probability per text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from windrow.llm.arrays import sizes_to_offsets, ranges

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 6, 32, 16

# Filter positions per chunk. Chunks overlap by WIDTH - 1 bytes, so no n-gram is lost at a boundary.
CHUNK_POSITIONS = 192
_CHUNK_BYTES = CHUNK_POSITIONS + WIDTH - 1

# Start-of-text marker and padding byte. Neither occurs in valid UTF-8.
_START, _FILL = b"\xfe", b"\xff"

# For a filter initialized from an n-gram, each matching byte adds _GAIN to the activation. The
# ReLU output is zero once the activation is _SLACK * _GAIN below that of an exact match.
_GAIN, _SLACK = 8.0, 0.4

# Sized so that the activations of one batch of chunks fit in the CPU cache.
_CHUNK_BATCH_SIZE = 64

# Target bytes per training batch. The batch size is reduced for long texts.
_BATCH_BYTES = 2**18


class ByteChunks:
    """Texts as fixed-width byte rows. Text `t` has at least one row, starting at `first[t]`."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [(_START + text).ljust(_CHUNK_BYTES, _FILL) for text in texts]
        sizes = np.array([len(text) for text in padded])
        self.counts = -(-(sizes - WIDTH + 1) // CHUNK_POSITIONS)
        self.first = sizes_to_offsets(self.counts)[:-1]
        text_offsets = sizes_to_offsets(sizes)
        chunk_offsets = (
            ranges(np.zeros_like(self.counts), self.counts) * CHUNK_POSITIONS
        )
        # Shift each text's last chunk back to align with the end of the text.
        starts = np.minimum(
            self.spread(text_offsets[:-1]) + chunk_offsets,
            self.spread(text_offsets[1:]) - _CHUNK_BYTES,
        )
        self.rows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), _CHUNK_BYTES
        )[starts]

    def blocks(self) -> list[slice]:
        """Return slices that split the rows into batches of at most `_CHUNK_BATCH_SIZE`."""
        starts = range(0, len(self.rows), _CHUNK_BATCH_SIZE)
        return [slice(start, start + _CHUNK_BATCH_SIZE) for start in starts]

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per chunk."""
        return np.repeat(text_values, self.counts, axis=0)


class ByteCnn:
    """Network weights with forward and backward passes. An untrained network predicts 0.5."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(size=(256, EMBEDDING)),
            "filters": rng.normal(
                0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)
            ),
            # Roughly cancels a chunk's maximum activation at initialization.
            "filter_bias": np.full(FILTERS, -2.0),
            "hidden": rng.normal(size=(FILTERS, HIDDEN)) / FILTERS**0.5,
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(2 * HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    @classmethod
    def watching(cls, ngrams: Sequence[bytes], seed: int = 0) -> ByteCnn:
        """Create an untrained network with one filter per n-gram, inactive on almost all others."""
        network = cls(seed)
        weights = network.weights
        unit_vectors = (
            weights["embedding"] / np.linalg.norm(weights["embedding"], axis=1)[:, None]
        )
        filters = np.zeros((WIDTH * EMBEDDING, len(ngrams)), np.float32)
        for filter_idx, ngram in enumerate(ngrams):
            filters[: len(ngram) * EMBEDDING, filter_idx] = unit_vectors[
                list(ngram)
            ].ravel()
        weights["embedding"] = unit_vectors * EMBEDDING**0.5
        weights["filters"] = filters * _GAIN / EMBEDDING**0.5
        weights["filter_bias"] = np.float32(
            [_GAIN * (_SLACK - len(ngram)) for ngram in ngrams]
        )
        # A single active filter is enough to activate the hidden layer.
        weights["hidden"] = 4 * np.abs(
            np.resize(weights["hidden"], (len(ngrams), HIDDEN))
        )
        weights["hidden_bias"] -= 1
        return network

    @property
    def is_trained(self) -> bool:
        """Whether the network has been trained on at least one example."""
        return bool(self.weights["output"].any())

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        chunks = ByteChunks(texts)
        pooled = [
            self._responses(chunks.rows[block]).max(axis=0) for block in chunks.blocks()
        ]
        return self._head(np.concatenate(pooled), chunks)[-1]

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights, chunks = self.weights, ByteChunks(texts)
        block_maxima = [
            self._strongest(chunks.rows[block]) for block in chunks.blocks()
        ]
        pooled, ngrams = map(np.concatenate, zip(*block_maxima))
        features, hidden, text_features, probabilities = self._head(pooled, chunks)

        d_logit = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
        d_mean, d_max = np.split(np.outer(d_logit, weights["output"]), 2, axis=1)
        max_mask = (hidden == chunks.spread(text_features[:, HIDDEN:])).astype(
            hidden.dtype
        )
        d_max /= np.add.reduceat(max_mask, chunks.first)
        d_mean /= chunks.counts[:, None]
        d_hidden = (chunks.spread(d_mean) + max_mask * chunks.spread(d_max)) * (
            1 - hidden**2
        )
        d_pooled = d_hidden @ weights["hidden"].T * (features > 0)

        # Max pooling propagates gradients only to each filter's argmax n-gram in a chunk.
        d_embedding = np.zeros((256, EMBEDDING))
        d_filters = np.zeros_like(weights["filters"])
        for block in chunks.blocks():
            byte_ids = ngrams[block].ravel().astype(np.intp)
            inputs = (
                weights["embedding"]
                .take(byte_ids, axis=0)
                .reshape(*d_pooled[block].shape, -1)
            )
            d_filters += np.einsum("cfi,cf->if", inputs, d_pooled[block])
            d_inputs = (d_pooled[block, :, None] * weights["filters"].T).reshape(
                -1, EMBEDDING
            )
            d_embedding += np.stack(
                [np.bincount(byte_ids, d, 256) for d in d_inputs.T], axis=1
            )
        return {
            "embedding": d_embedding,
            "filters": d_filters,
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": text_features.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, with shape (position, chunk, filter)."""
        ngrams = sliding_window_view(rows.T, WIDTH, axis=0)
        inputs = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(-1, WIDTH * EMBEDDING)
        )
        return (inputs @ self.weights["filters"]).reshape(
            CHUNK_POSITIONS, len(rows), -1
        )

    def _strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation and its n-gram for each chunk and filter."""
        activations = self._responses(rows)
        chunk_idx = np.arange(len(rows))[:, None]
        max_positions = activations.argmax(axis=0)
        ngrams = sliding_window_view(rows, WIDTH, axis=1)[chunk_idx, max_positions]
        return (
            activations[max_positions, chunk_idx, np.arange(max_positions.shape[1])],
            ngrams,
        )

    def _head(self, pooled: np.ndarray, chunks: ByteChunks) -> tuple[np.ndarray, ...]:
        """Run the classifier head on `pooled`, returning intermediate outputs and probabilities."""
        weights = self.weights
        features = np.maximum(pooled + weights["filter_bias"], 0)
        hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
        mean = (
            np.add.reduceat(hidden, chunks.first, dtype=np.float64)
            / chunks.counts[:, None]
        )
        text_features = np.hstack([mean, np.maximum.reduceat(hidden, chunks.first)])
        logits = text_features @ weights["output"] + weights["output_bias"]
        return features, hidden, text_features, 0.5 + 0.5 * np.tanh(logits / 2)


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    batch_size: int = 24,
    learning_rate: float = 0.02,
    network: ByteCnn | None = None,
) -> ByteCnn:
    """Train `network`, or a randomly initialized one, with Adam and linear learning rate decay.

    The learning rate decays to zero. If `texts` is empty, the network is returned unchanged.
    """
    network, rng = network or ByteCnn(seed), np.random.default_rng(seed)
    if not len(texts):
        return network
    # Oversample short texts: they are rare, the hardest to classify and the cheapest to process.
    sizes = np.array([len(text) + WIDTH for text in texts])
    sample_probs = sizes**-0.5 / (sizes**-0.5).sum()
    batch_size = int(np.clip(_BATCH_BYTES / (sample_probs @ sizes), 1, batch_size))
    batches = rng.choice(len(texts), (steps, batch_size), p=sample_probs)
    first_moment = {
        name: np.zeros_like(values) for name, values in network.weights.items()
    }
    second_moment = {
        name: np.zeros_like(values) for name, values in network.weights.items()
    }
    for step, indices in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in network.gradients(
            [texts[i] for i in indices], labels[indices]
        ).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            network.weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network
