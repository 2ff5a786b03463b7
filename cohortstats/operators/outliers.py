"""Outlier detection by median absolute deviation (MAD) and removal by sigma clipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.numbers import is_finite, weighted_covariance, weighted_mean
from cohortstats.functions.sql import UNBOUNDED_FRAME, literal, over, quote_identifier
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
    union_all,
)
from cohortstats.operators.skew import join_group_lookup, find_hot_groups
from cohortstats.operators.statistics import group_median
from cohortstats.sources.workspace import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826

# Values this close to the mean are rarely clipped. Affects performance only, not results.
CORE_SIGMAS = 2


def find_mad_outliers(
    df: DataFrame, keys: Sequence[str], measure: str, sigmas: float = 3.0
) -> DataFrame:
    """Return the distinct rows more than ``sigmas`` scaled MADs from their group's median.

    Adds the exact ``median_<measure>`` and ``mad_<measure>``. Duplicate rows count once, non-finite
    values are ignored, and a group with a MAD of 0 has no outliers. Non-skewed groups need a single
    shuffle; medians of hot groups are computed from value slices.
    """
    quoted_measure = quote_identifier(measure)
    median_column = f"median_{measure}"
    mad_column = f"mad_{measure}"

    def add_median_and_mad(input_df: DataFrame, add_median: Callable) -> DataFrame:
        abs_deviation = f"abs({quoted_measure} - {quote_identifier(median_column)})"
        deviations = with_columns(
            add_median(input_df, keys, measure, median_column), _gap=abs_deviation
        )
        return add_median(deviations, keys, "_gap", mad_column)

    finite_df = df.filter(is_finite(quoted_measure))
    hot_groups = find_hot_groups(finite_df, keys)
    mad_dfs = [
        add_median_and_mad(
            hot_groups.gather_others(finite_df).distinct(), _add_median_by_window
        )
    ]
    if hot_groups:
        hot_df = materialize(finite_df.filter(hot_groups.condition).distinct())
        mad_dfs.append(add_median_and_mad(hot_df, _add_median_by_slices))
    is_outlier = f"{quote_identifier(mad_column)} > 0 AND _gap > {literal(sigmas * MAD_TO_SIGMA)} * {quote_identifier(mad_column)}"
    return union_all(mad_dfs).filter(is_outlier).drop("_gap")


def _add_median_by_window(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    quoted_column = quote_identifier(column)
    group_window = over(keys, quoted_column, UNBOUNDED_FRAME)
    offset_expr = f"2 * bigint(row_number() {over(keys, quoted_column)}) - 1 - count(*) {group_window}"
    median_expr = (
        f"avg(if(abs(_offset) <= 1, double({quoted_column}), NULL)) {group_window}"
    )
    return with_columns(
        with_columns(df, _offset=offset_expr), **{name: median_expr}
    ).drop("_offset")


def _add_median_by_slices(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    medians = materialize(group_median(df, keys, column).toDF(*keys, name))
    # Safe to broadcast: one row per hot group, and the number of hot groups is bounded.
    return null_safe_join(df, F.broadcast(medians), keys)


def sigma_clipped_stats(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    sigmas: float = 3.0,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute per-group statistics after sigma clipping to convergence.

    Each iteration drops values more than ``sigmas`` standard deviations plus ``tolerance`` from
    the mean. Returns one row per group with a finite value: the initial ``value_count``,
    ``kept_count``, ``round_count`` (iterations that dropped a value) and the moments of the
    retained values.

    Each iteration materializes one row per unconverged group, whose min and max show whether
    another is needed. To avoid rescanning all values, each group's core (the values near its mean)
    is aggregated into one row and only tail values are kept individually. This working set is
    rebuilt when a clipping bound falls inside a core.
    """
    value_expr = f"double({quote_identifier(measure)})"
    single_row_stats = {
        "_value": value_expr,
        "_low": value_expr,
        "_high": value_expr,
        "_rows": "1L",
        "_variance": "0D",
    }
    values = project(df.filter(is_finite(value_expr)), keys, **single_row_stats)
    clip_threshold = f"{literal(sigmas)} * _std + {literal(tolerance)}"
    has_outliers = f"greatest(_max - _mean, _mean - _min) > {clip_threshold}"
    core_has_outliers = (
        f"greatest(_core_max - _mean, _mean - _core_min) > {clip_threshold}"
    )
    is_within_bounds = (
        f"_low >= _min AND _high <= _max AND abs(_low - _mean) <= {clip_threshold}"
    )
    status_exprs = {
        "unsettled": f"any({has_outliers})",
        "core_is_cut": f"any({core_has_outliers})",
    }

    converged_dfs, working_set = [], None
    moments = _pooled_moments(values, keys, value_count="count(*)")
    while True:
        state_df = materialize(moments)
        converged_dfs.append(
            with_columns(
                state_df.filter(f"NOT {has_outliers}"),
                round_count=literal(len(converged_dfs)),
            )
        )
        (status,) = aggregate(state_df, [], **status_exprs).collect()
        if not status.unsettled:
            break
        bounds = state_df.filter(has_outliers)
        if working_set is None or status.core_is_cut:
            with_bounds_df = join_group_lookup(values, bounds, keys, "inner")
            working_set = _aggregate_core_and_tails(
                with_bounds_df.filter(is_within_bounds), keys
            )
        retained_df = join_group_lookup(working_set, bounds, keys, "inner").filter(
            is_within_bounds
        )
        moments = _pooled_moments(retained_df, keys, value_count="max(value_count)")
    stat_columns = {"avg": "_mean", "std": "_std", "min": "_min", "max": "_max"}
    return project(
        union_all(converged_dfs),
        [*keys, "value_count", "kept_count", "round_count"],
        **{f"{name}_{measure}": column for name, column in stat_columns.items()},
    )


def _aggregate_core_and_tails(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize one row for the values near each group's mean and one per distinct tail value."""
    tail_expr = f"if(abs(_value - _mean) > {CORE_SIGMAS} * _std, _value, NULL)"
    partial_stats = aggregate(
        with_columns(values, _tail=tail_expr),
        [*keys, "_tail"],
        _value="coalesce(_tail, avg(_value))",
        _low="min(_value)",
        _high="max(_value)",
        _rows="count(*)",
        _variance="var_pop(_value)",
    )
    return materialize(partial_stats.drop("_tail"))


def _pooled_moments(
    partial_stats: DataFrame, keys: Sequence[str], value_count: str
) -> DataFrame:
    is_constant = "min(_low) = max(_high)"
    within_variance = weighted_mean("_variance", "_rows")
    between_variance = weighted_covariance("_value", "_value", "_rows")
    return aggregate(
        partial_stats,
        keys,
        value_count=value_count,
        kept_count="sum(_rows)",
        _mean=f"if({is_constant}, min(_low), {weighted_mean('_value', '_rows')})",
        _std=f"if({is_constant}, 0D, sqrt({within_variance} + greatest({between_variance}, 0D)))",
        _min="min(_low)",
        _max="max(_high)",
        _core_min="min(if(_low < _high, _low, NULL))",
        _core_max="max(if(_low < _high, _high, NULL))",
    )
