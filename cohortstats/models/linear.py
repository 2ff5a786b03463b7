"""Least-squares models: linear regression, and group means adjusted for per-unit effects."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from cohortstats.functions.sql import (
    array_of,
    literal,
    quote_identifier,
    quote_identifiers,
)
from cohortstats.operators.frames import (
    aggregate,
    find_field,
    create_literal_df,
    project,
)

# Relative cutoff below which singular values of the feature correlation matrix are treated as zero.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """Result of an ordinary least squares fit. ``rmse`` is None for empty input."""

    intercept: float
    weights: dict[str, float]
    row_count: int
    rmse: float | None


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Fit ordinary least squares in two passes: one for the means, one for the covariances.

    Values must be finite. Constant and collinear features are allowed, in which case one of the
    equivalent solutions is returned.
    """
    columns = [f"double({name})" for name in quote_identifiers([*features, label])]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = aggregate(
        df, [], means=array_of(f"avg({column})" for column in columns)
    ).scalar()
    centered_cols = {
        f"_{i}": f"{column} - _means[{i}]" for i, column in enumerate(columns)
    }
    (stats,) = aggregate(
        project(df.withColumn("_means", means), ["_means"], **centered_cols),
        [],
        row_count="count(*)",
        means=array_of(f"first(_means[{i}])" for i in range(len(columns))),
        varies=array_of(f"min({name}) < max({name})" for name in centered_cols),
        covariances=array_of(f"sum(_{i} * _{j}) / count(*)" for i, j in pairs),
    ).collect()
    if not stats.row_count:
        return LinearFit(0.0, dict.fromkeys(features, 0.0), 0, None)

    covariance = _build_symmetric_matrix(pairs, stats.covariances) * np.outer(
        stats.varies, stats.varies
    )
    feature_cov = covariance[:-1, :-1]
    label_cov = covariance[:-1, -1]
    scale = np.sqrt(np.where(np.diag(feature_cov) > 0, np.diag(feature_cov), 1.0))
    correlation = feature_cov / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlation, label_cov / scale, rcond=RANK_TOLERANCE)[0] / scale
    )
    return LinearFit(
        intercept=float(stats.means[-1] - weights @ stats.means[:-1]),
        weights=dict(zip(features, weights.tolist())),
        row_count=stats.row_count,
        rmse=math.sqrt(max(covariance[-1, -1] - weights @ label_cov, 0.0)),
    )


def adjusted_means(
    df: DataFrame,
    factor: str,
    levels: Sequence,
    unit: str,
    measure: str,
    penalty: float,
) -> DataFrame:
    """Estimate the mean of each ``factor`` level jointly with one effect per ``unit``.

    Minimizes the squared error of level mean plus unit effect, with an L2 ``penalty`` on the
    effects. Given the level means, each effect has a closed form. Substituting it leaves one
    equation per level (the Schur complement), so a single shuffle by unit gives the exact solution
    for any number of units.

    Returns one row per observed level: ``row_count``, ``avg_<measure>``, ``adjusted_<measure>``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the minimum is not unique")
    indices = range(len(levels))
    value = f"double({quote_identifier(measure)})"
    level_filters = [
        f"{quote_identifier(factor)} = {literal(level)} AND {value} IS NOT NULL"
        for level in levels
    ]
    unit_totals_df = aggregate(
        df,
        [unit],
        **{f"_n{i}": f"double(count_if({level_filters[i]}))" for i in indices},
        **{f"_s{i}": f"sum(if({level_filters[i]}, {value}, 0D))" for i in indices},
    )
    penalized_count = (
        f"({' + '.join(f'_n{i}' for i in indices)} + {literal(float(penalty))})"
    )
    unit_sum = f"({' + '.join(f'_s{i}' for i in indices)})"
    pairs = list(combinations_with_replacement(indices, 2))
    (totals,) = aggregate(
        unit_totals_df,
        [],
        counts=_sum_array_expr(f"_n{i}" for i in indices),
        sums=_sum_array_expr(f"_s{i}" for i in indices),
        absorbed=_sum_array_expr(
            f"_n{i} * {unit_sum} / {penalized_count}" for i in indices
        ),
        coupling=_sum_array_expr(
            f"_n{i} * _n{j} / {penalized_count}" for i, j in pairs
        ),
    ).collect()

    counts = np.array(totals.counts)
    sums = np.array(totals.sums)
    observed = np.flatnonzero(counts)
    schur_complement = np.diag(counts) - _build_symmetric_matrix(pairs, totals.coupling)
    adjusted = np.linalg.solve(
        schur_complement[np.ix_(observed, observed)], (sums - totals.absorbed)[observed]
    )
    rows = [
        (levels[i], int(counts[i]), sums[i] / counts[i], x)
        for i, x in zip(observed, adjusted)
    ]
    schema = (
        f"{quote_identifier(factor)} {find_field(df, factor).dataType.simpleString()}, row_count bigint, "
        f"{quote_identifier(f'avg_{measure}')} double, {quote_identifier(f'adjusted_{measure}')} double"
    )
    return create_literal_df(df.sparkSession, rows, schema)


def _sum_array_expr(terms: Iterable[str]) -> str:
    return array_of(f"coalesce(sum({term}), 0D)" for term in terms)


def _build_symmetric_matrix(
    pairs: Sequence[tuple[int, int]], values: Sequence[float]
) -> np.ndarray:
    """Build a symmetric matrix from the ``values`` of its upper triangle."""
    size = pairs[-1][0] + 1
    matrix = np.zeros((size, size))
    for (i, j), value in zip(pairs, values):
        matrix[i, j] = matrix[j, i] = value
    return matrix
