"""A hidden Markov model over symbols: the forward-backward pass for a batch of sequences."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# This module runs inside tasks. Sent along by value, it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEQUENCE_BATCH_SIZE = 1000


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches down, since inference takes some fifty times the memory of its input."""
    for batch in batches:
        for start in range(0, len(batch), _SEQUENCE_BATCH_SIZE):
            yield batch.slice(start, _SEQUENCE_BATCH_SIZE)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of going from state to state, and of each symbol in each state."""

    transitions: np.ndarray
    emissions: np.ndarray

    def infer(self, sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Run equally long sequences, in which -1 stands for a step that was not observed.

        Returns each step's state probabilities, by sequence, step and state, and the expected
        counts of all transitions and emissions, side by side with one row per state.
        """
        symbols = _as_matrix(sequences).T
        states, alphabet = self.emissions.shape
        evidence = np.vstack([self.emissions.T, np.ones(states)])[symbols]

        forward = np.empty_like(evidence)
        backward = np.ones_like(evidence)
        belief = np.full(states, 1 / states)
        for step, seen in enumerate(evidence):
            seen /= (belief * seen).sum(axis=1, keepdims=True)
            forward[step] = belief * seen
            belief = forward[step] @ self.transitions
        for step in range(len(evidence) - 1, 0, -1):
            backward[step - 1] = (evidence[step] * backward[step]) @ self.transitions.T

        posterior = forward * backward
        observed = symbols >= 0
        both = observed[:-1] & observed[1:]
        moves = self.transitions * (
            forward[:-1][both].T @ (evidence * backward)[1:][both]
        )
        shown = [
            np.bincount(symbols[observed], share, alphabet)
            for share in posterior[observed].T
        ]
        return posterior.swapaxes(0, 1), np.hstack([moves, shown])

    def most_probable(
        self, sequences: pa.ListArray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each step's likeliest state, and its probability.

        The state is -1 unless there is an observation within `reach` steps on both sides.
        """
        posterior, _ = self.infer(sequences)
        observed = np.pad(_as_matrix(sequences) >= 0, ((0, 0), (reach, reach)))
        near = np.lib.stride_tricks.sliding_window_view(
            observed, reach + 1, axis=1
        ).any(axis=2)
        steps = posterior.shape[1]
        is_known = near[:, :steps] & near[:, reach:]
        return np.where(is_known, posterior.argmax(axis=2), -1), posterior.max(axis=2)


def _as_matrix(sequences: pa.ListArray) -> np.ndarray:
    return sequences.flatten().to_numpy().reshape(len(sequences), -1)
