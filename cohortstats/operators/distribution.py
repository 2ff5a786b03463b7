"""Exact percentiles, modes and moments for groups of any size.

Each group's values are first aggregated into *runs*: partial aggregates over rows that are
contiguous in value order. A single window over a group's runs then yields every statistic.

In a non-skewed group, each distinct value is a run. A hot (skewed) group is instead bucketed into
value ranges, called slices. The first pass aggregates each slice to find the few that contain a
requested rank. The second pass reads the values of those slices along with the non-skewed groups.
Results are therefore exact without sorting a hot group or shuffling it to a single task.

A run covers ``_rows`` rows with values from ``_low`` to ``_high`` and stores their ``_mean`` and
``_variance``. ``_hits`` counts the rows equal to the target, and ``_repeats`` is the frequency of
each value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    array_of,
    quote_columns,
    literal,
    over,
    quote_identifier,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    find_numeric_field,
    project,
)
from cohortstats.operators.skew import HotGroups, join_group_lookup, find_hot_groups
from cohortstats.sources.workspace import materialize


@dataclass(frozen=True)
class SummarySpec:
    """Statistics to compute for a measure in addition to counts, mean, variance, min and max.

    ``percents``: percentiles from 0 to 100, linearly interpolated between adjacent values.
    ``mode``: also compute the mode, choosing the smallest value on a tie. This is the only option
    that shuffles all distinct values of a hot group.
    ``null_mode``: allow null to be the mode; non-null values take precedence on a tie.
    ``target``: also count the rows equal to this value.
    ``frequency``: the count column, if the input is pre-aggregated to one row per group and value.
    """

    measure: str
    percents: Sequence[float] = (50,)
    mode: bool = False
    null_mode: bool = False
    target: float | None = None
    frequency: str | None = None

    def __post_init__(self):
        if not self.percents or not all(
            0 <= percent <= 100 for percent in self.percents
        ):
            raise ValueError("give one or more percents from 0 to 100")


def summarize(df: DataFrame, keys: Sequence[str], spec: SummarySpec) -> DataFrame:
    """Compute summary statistics in at most three scans of ``df``.

    Returns one row per group, or a single global row if ``keys`` is empty.

    Columns: the keys; ``row_count``; ``value_count`` (non-null values); ``target_count``;
    ``avg``; ``std`` and ``var`` (population); ``max``; ``min``; ``percentiles``, an array in the
    requested order; and ``mode`` if requested. Statistics are null for groups with no values.
    """
    values_df = _select_weighted_values(df, keys, spec)
    hot_groups = find_hot_groups(values_df, keys, sliced_by="_value")
    partial_runs = (
        _build_skew_aware_runs(values_df, hot_groups, spec)
        if hot_groups
        else _build_runs_by_row(values_df, keys, spec)
    )
    runs = aggregate(
        partial_runs.repartition(*quote_columns(keys)) if keys else partial_runs,
        [*keys, "_low"],
        _rows="sum(_rows)",
        _hits="sum(_hits)",
        _repeats="sum(_repeats)",
        **{name: f"max({name})" for name in ("_high", "_mean", "_variance")},
    )
    return summarize_runs(runs, keys, spec)


def summarize_overlapping(
    df: DataFrame,
    cell_keys: Sequence[str],
    expand_to_groups: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    spec: SummarySpec,
) -> DataFrame:
    """Compute the ``summarize`` statistics, except the mode, for overlapping groups.

    The ``cell_keys`` columns determine which groups a row belongs to. ``expand_to_groups`` takes
    any DataFrame with those columns and replicates each row once per group, adding the group's
    ``keys``. It is applied to slice aggregates and the values of a few slices, never to all rows.
    """
    if spec.mode:
        raise ValueError(
            "slice summaries of different cells cannot be merged into a mode"
        )
    values_df = _select_weighted_values(df, cell_keys, spec)
    global_hot_group = find_hot_groups(values_df, [], sliced_by="_value")
    if not global_hot_group:
        return summarize_runs(
            expand_to_groups(_build_runs_by_value(values_df, cell_keys, spec)),
            keys,
            spec,
        )
    group_slice_keys = [*keys, "_slice"]
    cell_slice_keys = [*cell_keys, "_slice"]
    sliced_df = global_hot_group.slices.assign(values_df, "_value")
    slice_runs = expand_to_groups(
        materialize(_build_runs_by_slice(sliced_df, cell_keys, spec))
    )
    percentile_slices = materialize(_find_percentile_slices(slice_runs, keys, spec))
    slices_to_read = project(
        null_safe_join(slice_runs, percentile_slices, group_slice_keys, "left_semi"),
        cell_slice_keys,
    ).distinct()
    slice_values_df = join_group_lookup(
        sliced_df, materialize(slices_to_read), cell_slice_keys, "left_semi"
    )
    value_runs = _build_runs_by_value(slice_values_df, cell_slice_keys, spec)
    runs = null_safe_join(
        slice_runs, percentile_slices, group_slice_keys, "left_anti"
    ).unionByName(
        null_safe_join(
            expand_to_groups(value_runs),
            percentile_slices,
            group_slice_keys,
            "left_semi",
        )
    )
    return summarize_runs(runs, keys, spec)


def _select_weighted_values(
    df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    measure = find_numeric_field(df, spec.measure).name
    weight_expr = (
        f"bigint({quote_identifier(spec.frequency)})" if spec.frequency else "1L"
    )
    return project(
        df, keys, _value=quote_identifier(measure), _rows=weight_expr
    ).filter("_rows > 0")


def _count_by_value(df: DataFrame, keys: Sequence[str], spec: SummarySpec) -> DataFrame:
    """Count rows per group and value, unless the input is pre-aggregated."""
    return (
        df if spec.frequency else aggregate(df, [*keys, "_value"], _rows="sum(_rows)")
    )


def _hits(spec: SummarySpec) -> str:
    return f"if(_value = {literal(spec.target)}, _rows, 0L)"


def _build_runs_by_value(
    df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Build one run per distinct value in each group."""
    return _build_runs_by_row(_count_by_value(df, keys, spec), keys, spec)


def _build_runs_by_row(
    df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Build one run per input row."""
    return project(
        df,
        [*keys, "_rows"],
        _low="_value",
        _high="_value",
        _repeats="_rows",
        _hits=_hits(spec),
        _mean="double(_value)",
        _variance="0D",
    )


def _build_runs_by_slice(
    sliced_df: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Build one run per slice and weight. Equal weights make Spark's unweighted moments exact."""
    return aggregate(
        with_columns(sliced_df, _repeats="_rows"),
        [*keys, "_slice", "_repeats"],
        _low="min(_value)",
        _high="max(_value)",
        _rows="sum(_rows)",
        _hits=f"sum({_hits(spec)})",
        _mean="avg(double(_value))",
        _variance="var_pop(_value)",
    )


def _build_skew_aware_runs(
    df: DataFrame, hot_groups: HotGroups, spec: SummarySpec
) -> DataFrame:
    """Build slice-level runs for hot groups and row-level runs for all other groups.

    Slices needed to resolve a percentile also get row-level runs.
    """
    keys = hot_groups.keys
    group_slice_keys = [*hot_groups.keys, "_slice"]
    hot_df = df.filter(hot_groups.condition)
    weighted_df = _count_by_value(hot_df, keys, spec) if spec.mode else hot_df
    slice_runs = materialize(
        _build_runs_by_slice(
            hot_groups.slices.assign(weighted_df, "_value"), keys, spec
        )
    )
    # Safe to broadcast: at most two slices per percentile for each of a bounded set of hot groups.
    percentile_slices = F.broadcast(
        with_columns(_find_percentile_slices(slice_runs, keys, spec), _open="true")
    )
    flagged_df = null_safe_join(
        hot_groups.slices.assign(df, "_value"),
        percentile_slices,
        group_slice_keys,
        "left",
    )
    row_runs = _build_runs_by_row(
        flagged_df.filter(f"_open OR NOT {hot_groups.condition}"), keys, spec
    )
    remaining_slice_runs = null_safe_join(
        slice_runs, percentile_slices, group_slice_keys, "left"
    ).filter("_open IS NULL")
    return row_runs.unionByName(remaining_slice_runs.drop("_slice", "_open"))


def _place(count_expr: str, percent: float) -> str:
    """Return SQL for the zero-based position of a percentile among ``count_expr`` sorted values."""
    return f"(({count_expr} - 1) * {literal(float(percent))} / 100)"


def _find_percentile_slices(
    runs: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Find each group's non-constant slices that contain a value adjacent to a percentile."""
    partitioned_runs = runs.repartition(*quote_columns(keys)) if keys else runs
    slice_sizes = aggregate(
        partitioned_runs.filter("_low IS NOT NULL"),
        [*keys, "_slice"],
        _size="sum(_rows)",
        _varies="min(_low) < max(_high)",
    )
    cumulative_sizes = with_columns(
        slice_sizes,
        _upto=f"sum(_size) {over(keys, '_slice', CUMULATIVE_FRAME)}",
        _total=f"sum(_size) {over(keys, '_slice', UNBOUNDED_FRAME)}",
    )
    positions = [_place("_total", percent) for percent in spec.percents]
    contains_rank = " OR ".join(
        f"_upto - _size <= ceil({p}) AND floor({p}) < _upto" for p in positions
    )
    return project(
        cumulative_sizes.filter(f"_varies AND ({contains_rank})"), [*keys, "_slice"]
    )


def _percentile_expr(percent: float) -> str:
    """Return a SQL aggregate that interpolates a percentile between its two adjacent values."""
    lower = f"double(min(if(_upto > floor({_place('_total', percent)}), _low, NULL)))"
    upper = f"double(min(if(_upto > ceil({_place('_total', percent)}), _low, NULL)))"
    fraction = f"mod({_place('max(_total)', percent)}, 1)"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def summarize_runs(
    runs: DataFrame, keys: Sequence[str], spec: SummarySpec
) -> DataFrame:
    """Compute the ``summarize`` statistics from runs.

    The window functions and the aggregation share a single shuffle and sort.
    """
    group_window = over(keys, "_low", UNBOUNDED_FRAME)
    non_null_count = "if(_low IS NULL, 0L, _rows)"
    window_exprs = {
        "_upto": f"sum({non_null_count}) {over(keys, '_low', CUMULATIVE_FRAME)}",
        "_total": f"sum({non_null_count}) {group_window}",
        "_sum": f"sum(_rows * _mean) {group_window}",
    }
    # Special-case constant groups so floating-point error cannot produce a non-zero variance.
    is_constant = "min(_low) = max(_high)"
    deviation = "(_mean - try_divide(_sum, _total))"
    sum_of_squares = f"sum(_rows * (_variance + {deviation} * {deviation}))"
    variance = (
        f"if({is_constant}, 0D * min(_low), try_divide({sum_of_squares}, max(_total)))"
    )
    agg_exprs = {
        "row_count": "coalesce(sum(_rows), 0)",
        "value_count": "coalesce(max(_total), 0)",
        "target_count": "coalesce(sum(_hits), 0)",
        "avg": f"if({is_constant}, double(min(_low)), try_divide(max(_sum), max(_total)))",
        "std": f"sqrt({variance})",
        "var": variance,
        "max": "max(_high)",
        "min": "min(_low)",
        "percentiles": array_of(_percentile_expr(percent) for percent in spec.percents),
    }
    if spec.mode:
        frequency_expr = (
            "_repeats" if spec.null_mode else "if(_low IS NULL, 0L, _repeats)"
        )
        window_exprs["_most"] = f"max({frequency_expr}) {group_window}"
        agg_exprs["mode"] = "min(if(_repeats = _most, _low, NULL))"
    return aggregate(with_columns(runs, **window_exprs), keys, **agg_exprs)
