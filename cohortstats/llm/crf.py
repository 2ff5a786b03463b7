"""A linear-chain conditional random field (CRF) for binary token labeling with hashed features."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cohortstats.llm.buffers import positions_within_runs
from cohortstats.llm.chains import SequenceBatch, Posterior

FEATURE_BITS = 21

# Clip scores so that exp() cannot overflow, whatever step the optimiser tries.
_MAX_SCORE = 50.0


@dataclass(frozen=True)
class LinearChainCRF:
    """Log-space parameters of a CRF with labels 0 (negative) and 1 (positive).

    A positive token contributes ``bias`` plus its feature ``weights`` to the sequence score.
    ``transition[a, b]`` is the score of label b following label a. The first token of a sequence
    is treated as following label 0.
    """

    weights: np.ndarray
    bias: float
    transition: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of label 1, given its whole sequence.

        ``features`` holds 64-bit hashes, with one row per feature type and one column per token.
        Sequences are concatenated, and ``lengths`` gives the number of tokens in each.
        """
        sequences = SequenceBatch(lengths)
        scores = (
            self.weights[_feature_indices(features)].sum(axis=0, dtype=np.float64)
            + self.bias
        )
        positive_probs = _compute_posterior(
            sequences, sequences.arrange(scores), self.transition
        ).states[:, 1]
        return sequences.restore(positive_probs).clip(0, 1)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood minus ``penalty / 2 * ||params||^2``."""
    sequences = SequenceBatch(lengths)
    active_features, columns = np.unique(
        _feature_indices(features).ravel(), return_inverse=True
    )
    columns = np.ascontiguousarray(
        sequences.arrange(columns.reshape(features.shape).T).T
    )
    prev_labels = np.roll(labels, 1) & (positions_within_runs(lengths) > 0)
    observed = np.bincount(2 * prev_labels + labels, minlength=4)
    is_positive = sequences.arrange(labels)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transition = params[:4]
        bias = params[4]
        weights = params[5:]
        scores = (weights[columns].sum(axis=0) + bias).clip(-_MAX_SCORE, _MAX_SCORE)
        posterior = _compute_posterior(sequences, scores, transition.reshape(2, 2))
        expected = posterior.transitions.ravel() + [*posterior.starts, 0, 0]
        residuals = posterior.states[:, 1] - is_positive
        weight_gradient = sum(
            np.bincount(column, residuals, len(active_features)) for column in columns
        )
        loss = posterior.log_weight - scores[is_positive].sum() - observed @ transition
        return loss, np.concatenate(
            [expected - observed, [residuals.sum()], weight_gradient]
        )

    best_params = minimise(objective, 5 + len(active_features), penalty)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[active_features] = best_params[5:]
    return LinearChainCRF(weights, float(best_params[4]), best_params[:4].reshape(2, 2))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    penalty: float,
    max_iterations: int = 60,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex function plus an L2 penalty with L-BFGS, starting from zero.

    ``objective`` must return the unpenalised loss and its gradient.
    """

    def penalised_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params)
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    params, history = np.zeros(n_params), deque(maxlen=10)
    loss, gradient = penalised_objective(params)
    for _ in range(max_iterations):
        step = -_times_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = penalised_objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step) or step @ step < 1e-20:
                break
            step /= 2
        if loss - new_loss <= tolerance * abs(loss):
            break
        history.append((step, new_gradient - gradient))
        params, loss, gradient = params + step, new_loss, new_gradient
    return params


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    vector, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector += step * (alpha - gradient_delta @ vector / (step @ gradient_delta))
    return vector


def _feature_indices(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - FEATURE_BITS)).view(np.int64)


def _compute_posterior(
    sequences: SequenceBatch, scores: np.ndarray, transition: np.ndarray
) -> Posterior:
    weights = np.column_stack(
        [np.ones(len(scores)), np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))]
    )
    return sequences.posterior(np.exp(transition[0]), np.exp(transition), weights)
