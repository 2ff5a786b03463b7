"""Single-pass approximate aggregations using Spark's sketches. Only the sketches are shuffled.

Each task builds one sketch per group. A very large table has so many tasks that merging all their
sketches would overload a single reducer, so they are first merged in buckets of input partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.numbers import present
from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    all_not_null,
    array_of,
    quote_columns,
    literal,
    literals,
    over,
    quote_identifier,
    named_struct,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
)
from cohortstats.operators.periods import index_periods
from cohortstats.operators.skew import get_shuffle_parallelism

TASKS_PER_BUNDLE = 1000

# 2**14 HyperLogLog registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    percents: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the percentile ``<measure>_value`` per group and ``pct``, within ``rank_error``.

    Each bucket is summarized as evenly spaced quantiles, which are merged weighted by row count.
    The sketch and the quantile spacing each use a quarter of the error budget.
    """
    accuracy = math.ceil(4 / rank_error)
    num_quantiles = math.ceil(2 / rank_error)
    probabilities = literals((i + 0.5) / num_quantiles for i in range(num_quantiles))
    value_expr = f"double({quote_identifier(measure)})"
    # The sketch cannot order NaN relative to numbers, so NaN values are sketched separately.
    values = project(
        df.filter(all_not_null([measure])),
        keys,
        _value=value_expr,
        _nan=f"isnan({value_expr})",
    )
    partials = _aggregate_by_bucket(
        values,
        [*keys, "_nan"],
        _rows="count(*)",
        _steps=f"percentile_approx(_value, array({probabilities}), {accuracy})",
    )
    cumulative_weights = with_columns(
        project(partials, [*keys, "_rows"], _value="explode(_steps)"),
        _upto=f"sum(_rows) {over(keys, '_value', CUMULATIVE_FRAME)}",
        _total=f"sum(_rows) {over(keys, '_value', UNBOUNDED_FRAME)}",
    )
    percentile_exprs = [
        f"min(if(_upto >= {literal(p / 100)} * _total, _value, NULL))" for p in percents
    ]
    percentiles = aggregate(
        cumulative_weights,
        keys,
        value_count=f"sum(_rows) div {num_quantiles}",
        _picks=array_of(percentile_exprs),
    )
    return project(
        percentiles.filter("value_count > 0").selectExpr(
            "*", "posexplode(_picks) AS (_i, _value)"
        ),
        keys,
        pct=f"array({literals(percents)})[_i]",
        value_count="value_count",
        **{f"{measure}_value": "_value"},
    )


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact ``null_count`` and a HyperLogLog ``distinct_estimate`` for each column.

    Missing values count as one distinct value.
    """
    hash_exprs = {}
    partial_exprs = {}
    column_stats = []
    for i, field in enumerate(df.schema):
        hash_exprs[f"_hash_{i}"] = (
            f"if({present(field)} IS NULL, NULL, xxhash64({quote_identifier(field.name)}))"
        )
        partial_exprs[f"_sketch_{i}"] = f"hll_sketch_agg(_hash_{i}, {HLL_PRECISION})"
        partial_exprs[f"_gaps_{i}"] = f"count(*) - count(_hash_{i})"
        merged_sketch = f"hll_union_agg(_sketch_{i})"
        null_count = f"coalesce(sum(_gaps_{i}), 0)"
        # Union the sketch with itself so the estimate uses only its registers and does not
        # depend on input row order.
        estimate = f"hll_sketch_estimate(hll_union({merged_sketch}, {merged_sketch}))"
        column_stats.append(
            named_struct(
                column_name=literal(field.name),
                null_count=null_count,
                distinct_estimate=f"{estimate} + least({null_count}, 1)",
            )
        )
    partials = _aggregate_by_bucket(project(df, [], **hash_exprs), [], **partial_exprs)
    return aggregate(partials, [], _columns=array_of(column_stats)).selectExpr(
        "inline(_columns)"
    )


def approx_frequent_values(
    df: DataFrame, keys: Sequence[str], measure: str, min_support: float = 0.01
) -> DataFrame:
    """Find all values with a relative frequency of at least ``min_support`` in their group.

    Values below half of ``min_support`` are never returned. A sketch that tracks m values has a
    count error of at most 3.5 / m of the group's ``value_count``. Here that is under a quarter of
    ``min_support``, and the filter threshold is midway between the two frequency bounds.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(15 / min_support)
    partials = _aggregate_by_bucket(
        df.filter(all_not_null([measure])),
        keys,
        _rows="count(*)",
        _sketch=f"approx_top_k_accumulate(double({quote_identifier(measure)}) + 0D, {max_items_tracked})",
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items_tracked}), {k})"
    merged_df = aggregate(partials, keys, value_count="sum(_rows)", _top=top_k_expr)
    candidates = merged_df.selectExpr("*", "inline(_top) AS (_item, _count)")
    return project(
        candidates.filter(f"_count >= {literal(0.75 * min_support)} * value_count"),
        keys,
        **{measure: "_item"},
        value_count="value_count",
        count_estimate="_count",
    )


def period_sketches(
    df: DataFrame, period_col: str, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Compute the exact ``row_count`` and an HLL ``sketch`` of members per period and group."""
    group_keys = [period_col, *keys]
    sketch_expr = f"hll_sketch_agg({quote_identifier(member_col)}, {HLL_PRECISION})"
    valid_df = df.filter(all_not_null([period_col, member_col]))
    partials = _aggregate_by_bucket(
        valid_df, group_keys, _rows="count(*)", _sketch=sketch_expr
    )
    return aggregate(
        partials, group_keys, row_count="sum(_rows)", sketch="hll_union_agg(_sketch)"
    )


def members_by_period_range(
    sketches: DataFrame, period_col: str, keys: Sequence[str]
) -> DataFrame:
    """Roll up ``period_sketches`` into ``row_count`` and ``member_estimate`` for every period range.

    Uses one cumulative sketch union per start period, so the cost scales with the output size.
    """
    periods = index_periods(sketches, period_col)
    quoted_period = quote_identifier(period_col)
    from_col = f"from_{period_col}"
    to_col = f"to_{period_col}"
    period_index_expr = f"explode(sequence(0L, {periods.count()} - 1))"
    period_spine = project(
        project(sketches, keys).distinct(), keys, _place=period_index_expr
    )
    dense_df = null_safe_join(
        period_spine.join(periods, "_place"), sketches, [period_col, *keys], "left"
    )
    # The data is small until it is exploded, so prevent AQE from coalescing its partitions.
    partitioned_df = dense_df.repartition(
        get_shuffle_parallelism(sketches), "_place", *quote_columns(keys)
    )
    cumulative_window = over([*keys, "_first"], "_place", CUMULATIVE_FRAME)
    ranges = project(
        with_columns(partitioned_df, _first="explode(sequence(0L, _place))"),
        [*keys, "_first"],
        **{to_col: quoted_period},
        row_count=f"sum(row_count) {cumulative_window}",
        member_estimate=f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window})",
    )
    start_periods = project(periods, [], _first="_place", **{from_col: quoted_period})
    labeled_ranges = ranges.filter("row_count > 0").join(start_periods, "_first")
    return project(
        labeled_ranges, [from_col, to_col, *keys, "row_count", "member_estimate"]
    )


def _aggregate_by_bucket(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    bucketed_df = with_columns(
        df, _bundle=f"spark_partition_id() div {TASKS_PER_BUNDLE}"
    )
    return aggregate(bucketed_df, [*keys, "_bundle"], **aggregates)
