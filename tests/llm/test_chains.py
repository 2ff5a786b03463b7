"""Test the forward-backward algorithm against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from cohortstats.llm.buffers import splitmix64
from cohortstats.llm.chains import SequenceBatch
from cohortstats.llm.crf import fit_crf


@pytest.mark.parametrize("lengths", [[3, 0, 5, 1, 5], [1], [0, 0], []])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(1)
    lengths = np.array(lengths, int)
    start = rng.random(3)
    transition = rng.random((3, 3))
    emissions = rng.random((lengths.sum(), 3))
    expected_states = np.zeros_like(emissions)
    expected_transitions = np.zeros((3, 3))
    normalizers = []
    for token_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths))[:-1]:
        path_weights = {
            path: start[list(path[:1])].prod()
            * emissions[token_indices, list(path)].prod()
            * np.prod([transition[state_pair] for state_pair in pairwise(path)])
            for path in product(range(3), repeat=len(token_indices))
        }
        normalizers.append(sum(path_weights.values()))
        for path, weight in path_weights.items():
            expected_states[token_indices, list(path)] += weight / normalizers[-1]
            for state_pair in pairwise(path):
                expected_transitions[state_pair] += weight / normalizers[-1]

    batch = SequenceBatch(lengths)
    posterior = batch.posterior(start, transition, batch.arrange(emissions))
    assert batch.restore(posterior.states) == pytest.approx(expected_states)
    assert posterior.transitions == pytest.approx(expected_transitions)
    assert posterior.log_weight == pytest.approx(np.log(normalizers).sum())
    log_weights = batch.log_weights(start, transition, batch.arrange(emissions))
    assert log_weights == pytest.approx(np.log(normalizers))


def test_scaling_prevents_underflow_on_long_sequences():
    uniform = np.full(2, 0.5)
    batch = SequenceBatch(np.array([20_000]))
    (log_weight,) = batch.log_weights(
        uniform, np.stack([uniform, uniform]), np.full((20_000, 2), 1e-9)
    )
    assert log_weight == pytest.approx(20_000 * np.log(1e-9))


def test_crf_labels_ambiguous_token_from_context():
    def hash_features(tokens):
        return splitmix64(np.array([tokens], np.uint64))

    negative, positive, ambiguous = 1, 2, 3
    tokens = [
        negative,
        positive,
        ambiguous,
        positive,
        negative,
        negative,
        ambiguous,
        negative,
    ] * 50
    labels = np.array([0, 1, 1, 1, 0, 0, 0, 0] * 50, bool)
    model = fit_crf(hash_features(tokens), labels, np.full(50, 8))
    test_features = hash_features(
        [positive, ambiguous, positive, negative, ambiguous, negative]
    )
    marginals = model.marginals(test_features, np.array([3, 3]))
    assert list(marginals.round()) == [1, 1, 1, 0, 0, 0]
