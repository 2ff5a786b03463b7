"""Weak supervision: combine the votes of noisy labeling rules without ground-truth labels.

Each rule is assumed to have its own fixed accuracy whenever it votes. Expectation-maximisation
estimates the accuracies from rule agreement across the whole table (Dawid and Skene, 1979).
Only the row count per vote pattern is collected, and the number of rules bounds the result size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal
from cohortstats.operators.frames import aggregate, project

MAX_RULES = 12

# Prior accuracy, used to initialize and smooth every estimate, and its weight as a pseudo-count.
_PRIOR, _PRIOR_VOTES = 0.85, 20

# Clip accuracies so that a rule's vote is never inverted and no rule can overrule all the others.
_LEAST, _MOST = 0.55, 0.99

_MAX_STEPS = 1000


@dataclass(frozen=True)
class LabelingRule:
    """Votes -1 where the SQL predicate ``bad`` is true, otherwise +1 where ``good`` is true.

    It abstains (0) where neither is true.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


@dataclass(frozen=True)
class LabelModel:
    """The estimated class prior (fraction of good rows) and the accuracy of each rule."""

    good_share: float
    accuracies: Mapping[LabelingRule, float]

    @property
    def probability(self) -> str:
        """SQL expression for the posterior probability that a row is good."""
        weighted_votes = (
            f"{literal(_logit(p))} * ({rule.vote})"
            for rule, p in self.accuracies.items()
        )
        return f"1 / (1 + exp(-({literal(_logit(self.good_share))} + {' + '.join(weighted_votes)})))"

    @property
    def objections(self) -> str:
        """SQL expression for the names of the rules that label a row as bad."""
        name_exprs = (
            f"if({rule.bad}, {literal(rule.name)}, NULL)" for rule in self.accuracies
        )
        return f"array_compact({array_of(name_exprs)})"


def fit_label_model(df: DataFrame, rules: Sequence[LabelingRule]) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    vote_exprs = {f"vote_{i}": rule.vote for i, rule in enumerate(rules)}
    patterns = aggregate(
        project(df, [], **vote_exprs), list(vote_exprs), rows="count(*)"
    ).collect()
    pattern_matrix = np.array(sorted(patterns), float).reshape(-1, len(rules) + 1)
    votes = pattern_matrix[:, :-1]
    counts = pattern_matrix[:, -1]

    # Model the class prior as the accuracy of an extra rule that labels every row as good.
    votes = np.column_stack([np.ones(len(counts)), votes])
    accuracy = np.full(votes.shape[1], _PRIOR)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        estimate = (expected_correct + _PRIOR * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy, prev_accuracy = estimate.clip(_LEAST, _MOST), accuracy
        if np.abs(accuracy - prev_accuracy).max() < 1e-9:
            break
    return LabelModel(float(accuracy[0]), dict(zip(rules, accuracy[1:].tolist())))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
