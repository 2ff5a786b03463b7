"""Row numbers, running totals and top-N rows, without sorting a hot group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    quote_columns,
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
from cohortstats.operators.skew import (
    HotGroups,
    find_hot_groups,
    get_shuffle_parallelism,
)
from cohortstats.sources.workspace import checkpoint_df, materialize

MAX_BROADCAST_SLICES = 1_000_000


def range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort rows globally by range partitioning and then sorting within each partition.

    The input partition ID acts as a tiebreaker, so even a heavily duplicated sort key is
    distributed across many tasks.
    """
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce them.
    tagged_df = with_columns(df, _origin="spark_partition_id()")
    partitioned_df = tagged_df.repartitionByRange(
        get_shuffle_parallelism(df), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the whole table and add a one-based row number. The result preserves the sort order.

    Uses a range-partitioned sort. Only each partition's row count and first ID are collected, to
    convert partition-local positions into global row numbers.
    """
    sorted_df = checkpoint_df(_sort_with_partition_ids(df, order_by))
    partition_stats = sorted(
        aggregate(sorted_df, ["_part"], size="count(*)", first_id="min(_id)").collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    return project(
        sorted_df,
        df.columns,
        **{output_col: f"_id + array({literals(offsets)})[_part]"},
    )


def with_cumulative_offsets(
    df: DataFrame, order_by: Sequence[Column], size_expr: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_expr`` over all rows in the given order.

    Each range partition is summed independently; only one total per partition is collected.
    """
    sorted_df = materialize(_sort_with_partition_ids(df, order_by))
    totals = dict(aggregate(sorted_df, ["_part"], total=f"sum({size_expr})").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    local_offset = (
        f"sum({size_expr}) {over(['_part'], '_id', CUMULATIVE_FRAME)} - {size_expr}"
    )
    partitioned_df = sorted_df.repartitionById(get_shuffle_parallelism(df), "_part")
    return project(
        partitioned_df,
        df.columns,
        **{output_col: f"{local_offset} + array({literals(offsets)})[_part]"},
    )


def with_group_row_number(
    df: DataFrame, hot: HotGroups, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a one-based row number per ``hot.keys`` group. Hot groups use a range-partitioned sort."""
    keys = quote_columns(hot.keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if not hot:
        return df.withColumn(output_col, row_number)
    if not keys:
        return with_global_row_number(df, order_by, output_col)
    hot_df, non_hot_df = hot.split(df)
    sorted_df = with_global_row_number(hot_df, [*map(F.col, keys), *order_by], "_place")
    # Safe to broadcast: one row per hot group, and the number of hot groups is bounded.
    group_offsets = F.broadcast(aggregate(sorted_df, hot.keys, _start="min(_place)"))
    numbered_df = project(
        null_safe_join(sorted_df, group_offsets, hot.keys),
        df.columns,
        **{output_col: "_place - _start + 1"},
    )
    return numbered_df.unionByName(non_hot_df.withColumn(output_col, row_number))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    source: DataFrame | None = None,
    **weights: str,
) -> DataFrame:
    """Add ``<name>_upto`` and ``<name>_total`` for each named, non-null weight.

    ``_upto`` sums the weight over the group's rows whose numeric ``order_col`` is at most the
    current row's, with nulls first; ``_total`` sums it over the whole group. Hot groups are summed
    per slice (value range), and each slice is then offset by the total of the preceding slices.

    If ``df`` only adds columns to a materialized table, pass that table as ``source``. Slice
    statistics are then computed from it, so ``df`` is evaluated only once.
    """
    source = df if source is None else source
    hot = find_hot_groups(source, keys, sliced_by=order_col)
    order_expr = f"double({quote_identifier(order_col)})"
    if not hot:
        return with_columns(df, **_window_sum_exprs(weights, keys, order_expr))

    slice_keys = [*keys, "_slice"]
    slice_sums = {
        f"_{name}_slices": f"sum({weight})" for name, weight in weights.items()
    }
    offsets = with_columns(
        aggregate(
            hot.slices.assign(source.filter(hot.condition), order_col),
            slice_keys,
            **slice_sums,
        ),
        **_window_sum_exprs(
            {sum_col: sum_col for sum_col in slice_sums}, keys, "_slice"
        ),
    )
    if len(hot.shares) * hot.slices.count <= MAX_BROADCAST_SLICES:
        offsets = F.broadcast(offsets)

    # All rows in a single-value slice get the same totals, so they can be salted across tasks.
    is_tie = f"{hot.condition} AND {hot.slices.is_tie(order_col)}"
    salted_df = with_columns(
        hot.slices.assign(df, order_col),
        _slice=f"if({hot.condition}, _slice, 0)",
        _lane=f"if({is_tie}, spark_partition_id(), -1)",
    )
    local_sums = with_columns(
        salted_df, **_window_sum_exprs(weights, ["_slice", *keys, "_lane"], order_expr)
    )
    total_exprs = {}
    for name, sum_col in zip(weights, slice_sums):
        slice_offset = f"coalesce({sum_col}_upto - {sum_col}, 0)"
        total_exprs[f"{name}_upto"] = (
            f"if(_lane >= 0, {sum_col}_upto, {slice_offset} + {name}_upto)"
        )
        total_exprs[f"{name}_total"] = f"coalesce({sum_col}_total, {name}_total)"
    return project(
        null_safe_join(local_sums, offsets, slice_keys, "left"),
        df.columns,
        **total_exprs,
    )


def top_row_per_group(
    df: DataFrame, keys: Sequence[str], order_exprs: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``order_exprs`` values in each group; nulls rank lowest.

    Additional group-level ``aggregates`` are computed in the same pass. Each task shuffles only
    one row per group.
    """
    non_key_cols = [column for column in df.columns if column not in keys]
    payload = named_struct(
        **{column: quote_identifier(column) for column in non_key_cols}
    )
    top_expr = f"max_by({payload}, struct({', '.join(order_exprs)}))"
    top_df = aggregate(df, keys, _top=top_expr, **aggregates)
    return project(top_df.select("*", "_top.*"), [*df.columns, *aggregates])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``.

    Spark applies the row number limit both before and after the shuffle, so each task
    shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*quote_columns(keys)).orderBy(*order_by)
    )
    return df.withColumn(output_col, row_number).filter(
        f"{quote_identifier(output_col)} <= {int(n)}"
    )


def _sort_with_partition_ids(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally, adding the partition ID as ``_part`` and a monotonically increasing ``_id``."""
    sorted_df = range_partition_and_sort(df, order_by)
    return with_columns(
        sorted_df, _part="spark_partition_id()", _id="monotonically_increasing_id()"
    )


def _window_sum_exprs(
    weights: dict[str, str], keys: Sequence[str], order_expr: str
) -> dict[str, str]:
    sum_exprs = {}
    for name, weight in weights.items():
        sum_exprs[f"{name}_upto"] = f"sum({weight}) {over(keys, order_expr)}"
        sum_exprs[f"{name}_total"] = (
            f"sum({weight}) {over(keys, order_expr, UNBOUNDED_FRAME)}"
        )
    return sum_exprs
