"""Grouped statistics for numeric measures. All statistics are exact and ignore nulls by default."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cohortstats.functions.numbers import weighted_mean
from cohortstats.functions.sql import (
    all_of,
    all_not_null,
    array_of,
    literal,
    literals,
    over,
    quote_identifier,
    quote_identifiers,
    named_struct,
)
from cohortstats.operators.distribution import (
    SummarySpec,
    summarize,
    summarize_overlapping,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
    unpivot_numeric_columns,
)
from cohortstats.operators.ranking import with_running_totals
from cohortstats.sources.workspace import materialize

# Maps each output column prefix to its Spark aggregate function.
MOMENTS = {
    "avg": "avg",
    "std": "stddev_pop",
    "var": "var_pop",
    "max": "max",
    "min": "min",
}
STATISTICS = (*MOMENTS, "median", "mode")


def moment_exprs(
    measure: str, moments: Sequence[str] = tuple(MOMENTS)
) -> dict[str, str]:
    """Build aggregates named ``<moment>_<measure>``, using population stddev and variance."""
    return {
        f"{name}_{measure}": f"{MOMENTS[name]}({quote_identifier(measure)})"
        for name in moments
    }


def statistic_columns(
    suffix: str, statistics: Sequence[str] = STATISTICS
) -> dict[str, str]:
    """Build expressions that select ``summarize`` statistics as ``<statistic>_<suffix>``."""
    return {
        f"{name}_{suffix}": (
            "percentiles[0]" if name == "median" else quote_identifier(name)
        )
        for name in statistics
    }


def group_moments(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    moments: Sequence[str] = tuple(MOMENTS),
) -> DataFrame:
    """Compute the requested ``moments`` (avg, std, var, max, min) per group in a single pass."""
    return aggregate(df, keys, **moment_exprs(measure, moments))


def group_median(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute ``median_<measure>`` per group, averaging the two middle values for even counts."""
    medians = summarize(df, keys, SummarySpec(measure))
    return project(medians, keys, **statistic_columns(measure, ["median"]))


def group_stats(
    df: DataFrame, keys: Sequence[str], measure: str, count_nulls: bool = False
) -> DataFrame:
    """Compute all ``STATISTICS`` per group. If ``count_nulls`` is set, null can be the mode."""
    stats = summarize(df, keys, SummarySpec(measure, mode=True, null_mode=count_nulls))
    return project(stats, keys, **statistic_columns(measure))


def group_percentiles(
    df: DataFrame, keys: Sequence[str], measure: str, percents: Sequence[float]
) -> DataFrame:
    """Return ``value_count`` and percentile ``<measure>_value`` per non-empty group and ``pct``."""
    non_null_df = df.filter(f"{quote_identifier(measure)} IS NOT NULL")
    stats = summarize(non_null_df, keys, SummarySpec(measure, percents)).filter(
        "value_count > 0"
    )
    return project(
        stats.selectExpr("*", "posexplode(percentiles) AS (_i, _v)"),
        keys,
        pct=f"array({literals(percents)})[_i]",
        value_count="value_count",
        **{f"{measure}_value": "_v"},
    )


def multi_measure_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``STATISTICS`` per group and ``measure_name`` in one scan, treating NaN as null."""
    group_keys = [*keys, "measure_name"]
    unpivoted = unpivot_numeric_columns(df, keys, measures, "measure_name")
    counts = materialize(
        aggregate(unpivoted, [*group_keys, "_value"], _count="count(*)")
    )
    stats = summarize(
        counts, group_keys, SummarySpec("_value", mode=True, frequency="_count")
    )
    return project(stats, [*group_keys, "value_count"], **statistic_columns("value"))


def compare_samples(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    first_weight: str,
    second_weight: str,
) -> DataFrame:
    """Compare two samples per group, each defined by a frequency weight column.

    Returns ``first_count``, ``second_count``, ``first_avg``, ``second_avg`` and ``max_share_gap``.
    ``max_share_gap`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference
    between the samples' empirical CDFs. It is null if either sample is empty.
    """
    value, weight_a, weight_b = quote_identifiers(
        [measure, first_weight, second_weight]
    )
    return aggregate(
        with_running_totals(df, keys, measure, _a=weight_a, _b=weight_b),
        keys,
        first_count=f"sum({weight_a})",
        second_count=f"sum({weight_b})",
        first_avg=weighted_mean(value, f"nullif({weight_a}, 0)"),
        second_avg=weighted_mean(value, f"nullif({weight_b}, 0)"),
        max_share_gap="max(abs(try_divide(_a_upto, _a_total) - try_divide(_b_upto, _b_total)))",
    )


def expand_grouping_sets(
    df: DataFrame,
    keys: Mapping[str, str],
    levels: Mapping[str, Sequence[str]],
    label_column: str,
) -> DataFrame:
    """Replicate each row once per grouping set, with the set's label in ``label_column``.

    ``keys`` maps each grouping key to its source column, and ``levels`` maps each label to its
    grouping set. Keys outside a grouping set are null in that set's rows.
    """
    grouping_structs = array_of(
        named_struct(
            **{label_column: literal(label)},
            **{
                key: f"if({key in level_keys}, {quote_identifier(source)}, NULL)"
                for key, source in keys.items()
            },
        )
        for label, level_keys in levels.items()
    )
    non_key_columns = [column for column in df.columns if column not in keys]
    return df.selectExpr(
        *quote_identifiers(non_key_columns), f"inline({grouping_structs})"
    )


def all_groupings_stats(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute ``row_count`` and all ``STATISTICS`` for every subset of ``keys``, like SQL CUBE.

    ``grouped_by`` lists the grouping set's keys, or is ``all`` for the grand total. Only summaries
    and repeated values are replicated, so the cost grows little with the number of grouping sets.
    """
    subsets = [
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    ]
    levels = {",".join(subset) or "all": subset for subset in subsets}
    key_aliases = {key: f"_cell_{i}" for i, key in enumerate(keys)}
    cell_keys = list(key_aliases.values())
    group_keys = ["grouped_by", *keys]
    projected = project(
        df,
        [],
        _value=quote_identifier(measure),
        **{key_aliases[key]: quote_identifier(key) for key in keys},
    )

    def expand_groups(cells_df: DataFrame) -> DataFrame:
        return expand_grouping_sets(cells_df, key_aliases, levels, "grouped_by")

    stats = summarize_overlapping(
        projected, cell_keys, expand_groups, group_keys, SummarySpec("_value")
    )

    # A globally unique value can only be the mode of a group whose values are all distinct, in
    # which case the mode is the minimum. Only repeated values therefore need per-group counts.
    cell_counts = aggregate(
        projected.filter("_value IS NOT NULL"),
        ["_value", *cell_keys],
        _count="count(*)",
    )
    repeated = with_columns(
        cell_counts, _overall=f"sum(_count) {over(['_value'])}"
    ).filter("_overall > 1")
    group_counts = aggregate(
        expand_groups(repeated), ["_value", *group_keys], _count="sum(_count)"
    )
    modes = aggregate(
        group_counts.filter("_count > 1"),
        group_keys,
        _mode="min((-_count, _value))._value",
    )
    combined = with_columns(
        null_safe_join(stats, modes, group_keys, "left"), mode="coalesce(_mode, `min`)"
    )
    return project(combined, [*group_keys, "row_count"], **statistic_columns(measure))


def rollup_stats(
    df: DataFrame, levels: Mapping[str, Sequence[str]], spec: SummarySpec, distinct: str
) -> DataFrame:
    """Run ``summarize`` at each level of a rollup hierarchy, labelled in ``level_name``.

    Each level's keys must be a prefix of the finest level's keys. Also adds ``distinct_count``,
    the number of distinct non-null values in the ``distinct`` column.
    """
    finest_keys = list(max(levels.values(), key=len))
    if any(
        list(level_keys) != finest_keys[: len(level_keys)]
        for level_keys in levels.values()
    ):
        raise ValueError("the levels do not form a hierarchy")
    key_sources = {key: key for key in finest_keys}
    # Sorting is fastest with the highest-cardinality key first.
    group_keys = [*reversed(finest_keys), "level_name"]
    values = expand_grouping_sets(
        project(df, [*finest_keys, spec.measure]), key_sources, levels, "level_name"
    )
    first_occurrences = expand_grouping_sets(
        _count_first_occurrences(df, finest_keys, distinct),
        key_sources,
        levels,
        "level_name",
    )
    level_cases = " ".join(
        f"WHEN {literal(name)} THEN _new_{len(k)}" for name, k in levels.items()
    )
    counts = aggregate(
        first_occurrences,
        group_keys,
        distinct_count=f"sum(CASE level_name {level_cases} END)",
    )
    stats = null_safe_join(
        summarize(values, group_keys, spec), counts, group_keys, "left"
    )
    return with_columns(stats, distinct_count="coalesce(distinct_count, 0)")


def _count_first_occurrences(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return finest-grain counts that sum to the distinct count of ``column`` at any rollup level.

    ``_new_<n>`` counts each value in only one of the groups that share their first n keys. Rows
    are deduplicated first, so a value's window partition holds just one row per group.
    """
    window = over([column], ", ".join(quote_identifiers([column, *keys])))
    flags = {}
    for depth in range(len(keys) + 1):
        matches_previous = all_of(
            f"lag({c}) {window} <=> {c}"
            for c in quote_identifiers([column, *keys[:depth]])
        )
        flags[f"_new_{depth}"] = f"NOT ({matches_previous})"
    deduplicated = (
        project(df, [column, *keys]).filter(all_not_null([column])).distinct()
    )
    flagged = project(deduplicated, keys, **flags)
    return aggregate(flagged, keys, **{name: f"count_if({name})" for name in flags})
