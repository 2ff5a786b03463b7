"""The scaled forward-backward algorithm, vectorized over a batch of sequences.

It applies to any chain model whose path weight is a product of start, transition and per-token
weights, including hidden Markov models and linear-chain conditional random fields.
"""

from typing import NamedTuple

import numpy as np

from cohortstats.llm.buffers import lengths_to_offsets, positions_within_runs


class Posterior(NamedTuple):
    """Posterior marginals and expected counts over all state paths.

    ``states``: per-token state probabilities, in time-major order.
    ``starts`` and ``transitions``: expected counts over all sequences.
    ``log_weight``: the natural log of the total path weight, summed over the sequences.
    """

    states: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray
    log_weight: float


class SequenceBatch:
    """A batch of sequences packed in time-major order: all first tokens, all second tokens, etc.

    Longer sequences come first within a time step, so the sequences active at each step are a
    prefix of those active at the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        offsets = lengths_to_offsets(batch_sizes)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self._places = offsets[positions_within_runs(lengths)] + rank.repeat(lengths)
        self._running = batch_sizes
        self._bounds = offsets.tolist()

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-token values from sequence order to time-major order."""
        packed = np.empty_like(values)
        packed[self._places] = values
        return packed

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-token values from time-major order back to sequence order."""
        return values[self._places]

    def log_weights(
        self, start: np.ndarray, transition: np.ndarray, weights: np.ndarray
    ):
        """Return the natural log of each sequence's total path weight. Overwrites ``weights``."""
        scales = self._forward(start, transition, weights)
        sequence_ids = np.arange(len(self._lengths)).repeat(self._lengths)
        return np.bincount(
            sequence_ids, np.log(self.restore(scales)), len(self._lengths)
        )

    def posterior(self, start: np.ndarray, transition: np.ndarray, weights: np.ndarray):
        """Compute the ``Posterior`` with the forward-backward algorithm. Overwrites ``weights``."""
        alpha = weights.copy()
        scales = self._forward(start, transition, alpha)
        weights /= scales[:, None]
        beta = np.ones_like(alpha)
        transition_t = np.ascontiguousarray(transition.T)
        offsets = self._bounds
        for step in range(len(offsets) - 2, 0, -1):
            prev_begin, begin, end = offsets[step - 1 : step + 2]
            message = weights[begin:end]
            message *= beta[begin:end]
            np.dot(
                message, transition_t, out=beta[prev_begin : prev_begin + end - begin]
            )

        first_step_end = offsets[1]
        prev_indices = np.arange(first_step_end, offsets[-1]) - self._running[
            :-1
        ].repeat(self._running[1:])
        transition_counts = transition * (
            alpha.take(prev_indices, axis=0).T @ weights[first_step_end:]
        )
        alpha *= beta
        log_weight = float(np.log(scales).sum(dtype=np.float64))
        return Posterior(
            alpha, alpha[:first_step_end].sum(axis=0), transition_counts, log_weight
        )

    def _forward(
        self, start: np.ndarray, transition: np.ndarray, alpha: np.ndarray
    ) -> np.ndarray:
        """Convert token weights to normalized forward probabilities in place; return the scales."""
        ones = np.ones((len(start), 1), alpha.dtype)
        scales = np.empty((len(alpha), 1), alpha.dtype)
        predicted = start[None, :]
        for begin, end in zip(self._bounds, self._bounds[1:]):
            step_alpha = alpha[begin:end]
            step_alpha *= predicted[: end - begin]
            step_alpha /= np.dot(step_alpha, ones, out=scales[begin:end])
            predicted = np.dot(step_alpha, transition)
        return scales.ravel()
