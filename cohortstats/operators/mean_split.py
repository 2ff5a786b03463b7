"""Mean splits, which compare the rows above a column's mean with those below it.

Rows where the column equals the mean or is null or NaN are excluded from both sides. Results have
the columns ``split_mean``, ``above_count``, ``below_count``, ``avg_<measure>_above`` and
``avg_<measure>_below``. A mean is null when there are no values to average.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal, quote_identifier, named_struct
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    project,
)
from cohortstats.operators.skew import HotGroups, find_hot_groups, with_group_aggregates
from cohortstats.sources.workspace import materialize

MAX_SPLIT_DEPTH = 10

# Pooled mean of the measure over any subset of ``level_totals`` rows.
POOLED_MEAN_EXPR = "try_divide(sum(_sum), sum(_values))"


def label_by_mean_side(df: DataFrame, column: str) -> DataFrame:
    """Add ``side`` (above or below) and ``split_mean``, dropping rows equal to the overall mean."""
    value_expr = _number(column)
    with_mean_df = df.withColumn(
        "split_mean", aggregate(df, [], mean=f"avg({value_expr})").scalar()
    )
    off_mean_df = with_mean_df.filter(f"{value_expr} != split_mean")
    return project(
        off_mean_df,
        df.columns,
        side=f"if({value_expr} > split_mean, 'above', 'below')",
        split_mean="split_mean",
    )


def filter_by_mean_side(df: DataFrame, column: str, side: str) -> DataFrame:
    """Return the rows strictly ``above`` or strictly ``below`` the column's overall mean."""
    if side not in ("above", "below"):
        raise ValueError("side must be 'above' or 'below'")
    return project(
        label_by_mean_side(df, column).filter(f"side = {literal(side)}"), df.columns
    )


def mean_split_by_columns(
    df: DataFrame, columns: Sequence[str], measure: str, tolerance: float = 0.0
) -> DataFrame:
    """Compute a global mean split for each column, identified by ``factor_name``.

    Takes two scans regardless of the number of columns. Values within ``tolerance`` of the mean
    are treated as equal to it.
    """
    means = aggregate(
        df, [], means=array_of(f"avg({_number(column)})" for column in columns)
    )
    split_structs = []
    for index, column in enumerate(columns):
        is_above = f"{_number(column)} > _means[{index}] + {literal(tolerance)}"
        is_below = f"{_number(column)} < _means[{index}] - {literal(tolerance)}"
        avg_exprs = {
            f"avg_{measure}_above": f"avg(if({is_above}, {quote_identifier(measure)}, NULL))",
            f"avg_{measure}_below": f"avg(if({is_below}, {quote_identifier(measure)}, NULL))",
        }
        split_structs.append(
            named_struct(
                factor_name=literal(column),
                split_mean=f"first(_means[{index}])",
                above_count=f"count_if({is_above})",
                below_count=f"count_if({is_below})",
                **avg_exprs,
            )
        )
    with_means_df = df.withColumn("_means", means.scalar())
    return aggregate(with_means_df, [], _splits=array_of(split_structs)).selectExpr(
        "inline(_splits)"
    )


def mean_split(
    df: DataFrame, column: str, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Split each group at its own mean of ``column``, or split globally if ``keys`` is empty."""
    if not keys:
        return mean_split_by_columns(df, [column], measure).drop("factor_name")
    totals = level_totals(df, keys, column, measure)
    return mean_split_from_totals(totals, find_hot_groups(df, keys), measure).drop(
        "level_rows"
    )


def level_totals(
    df: DataFrame, keys: Sequence[str], column: str, measure: str
) -> DataFrame:
    """Pre-aggregate by group and ``column`` value, so a split can be computed at any mean.

    Each ``_level`` has a row count (``_rows``) and the measure's count (``_values``) and ``_sum``.
    These totals are additive, so they can also be used as streaming aggregation state.
    """
    return aggregate(
        project(
            df,
            keys,
            _level=_number(column),
            _measure=f"double({quote_identifier(measure)})",
        ),
        [*keys, "_level"],
        _rows="count(*)",
        _values="count(_measure)",
        _sum="sum(_measure)",
    )


def mean_split_from_totals(
    totals: DataFrame, hot_groups: HotGroups, measure: str
) -> DataFrame:
    """Compute each group's mean split from ``level_totals`` output.

    Also returns ``level_rows``, the number of rows with a non-null level.
    """
    with_sums_df = with_group_aggregates(
        totals,
        hot_groups,
        _level_sum="sum(_level * _rows)",
        _level_rows="sum(if(_level IS NULL, 0, _rows))",
    )
    with_mean_df = with_columns(
        with_sums_df, _mean="try_divide(_level_sum, _level_rows)"
    )
    side_filters = {
        "above": "FILTER (WHERE _level > _mean)",
        "below": "FILTER (WHERE _level < _mean)",
    }
    count_exprs = {
        f"{side}_count": f"coalesce(sum(_rows) {clause}, 0)"
        for side, clause in side_filters.items()
    }
    avg_exprs = {
        f"avg_{measure}_{side}": f"try_divide(sum(_sum) {clause}, sum(_values) {clause})"
        for side, clause in side_filters.items()
    }
    return aggregate(
        with_mean_df,
        hot_groups.keys,
        level_rows="max(_level_rows)",
        split_mean="max(_mean)",
        **count_exprs,
        **avg_exprs,
    )


def recursive_split(
    df: DataFrame, column: str, measure: str, depth: int, tolerance: float = 0.0
) -> DataFrame:
    """Recursively split rows at the mean of ``column``, up to ``depth`` times.

    Returns one row per non-empty band: ``band_path`` (``r`` for the root, then ``a`` for above or
    ``b`` for below per split), ``row_count``, ``split_mean`` and ``avg_<measure>``. The input is
    scanned once; each iteration reads the per-value totals and collects one row per band.
    """
    if not 0 <= depth <= MAX_SPLIT_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_SPLIT_DEPTH}")
    totals = materialize(
        level_totals(df, [], column, measure).filter("_level IS NOT NULL")
    )
    banded_df = with_columns(totals, _band="'r'")
    all_bands = []
    for _ in range(depth + 1):
        current_bands = aggregate(
            banded_df,
            ["_band"],
            row_count="sum(_rows)",
            split_mean="sum(_level * _rows) / sum(_rows)",
            average=POOLED_MEAN_EXPR,
        ).collect()
        if not current_bands:
            break
        all_bands += current_bands
        band_means = ", ".join(
            f"{literal(band['_band'])}, {literal(band.split_mean)}"
            for band in current_bands
        )
        centred_df = with_columns(
            banded_df, _offset=f"_level - map({band_means})[_band]"
        )
        off_mean_df = centred_df.filter(f"abs(_offset) > {literal(tolerance)}")
        banded_df = with_columns(
            off_mean_df, _band="concat(_band, if(_offset > 0, 'a', 'b'))"
        )
    avg_column = quote_identifier(f"avg_{measure}")
    schema = (
        f"band_path string, row_count bigint, split_mean double, {avg_column} double"
    )
    return create_literal_df(df.sparkSession, all_bands, schema)


def _number(column: str) -> str:
    return f"nanvl(double({quote_identifier(column)}), NULL)"
