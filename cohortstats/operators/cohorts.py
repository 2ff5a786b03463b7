"""Threshold-based cohort analysis: funnels, bulk threshold set evaluation and sensitivity grids."""

import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortstats.functions.csv_fields import matches_fully
from cohortstats.functions.numbers import is_finite
from cohortstats.functions.sql import (
    BITS_PER_WORD,
    array_of,
    combine_balanced,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
    named_struct,
)
from cohortstats.operators.distribution import SummarySpec, summarize_overlapping
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.thresholds import (
    DECIMAL_PATTERN,
    Threshold,
    build_threshold_predicate,
)
from cohortstats.sources.workspace import materialize

# Maximum number of saved threshold sets evaluated per scan. Additional sets need more scans.
SETS_PER_SCAN = 16 * BITS_PER_WORD


def compute_threshold_funnel(
    df: DataFrame, keys: Sequence[str], thresholds: Sequence[Threshold], measure: str
) -> DataFrame:
    """Apply thresholds sequentially in a single pass, returning one row per group and ``rule_no``.

    ``entered_count`` counts the rows that passed all earlier rules, and breaks down into
    ``null_count``, ``failed_count`` and ``passed_count``. ``alone_count`` counts the rows that meet
    the rule regardless of the others, and ``avg_<measure>`` is the mean over the rows that passed.
    """
    stages = []
    for index, rule in enumerate(thresholds):
        entered = build_threshold_predicate(df, thresholds[:index])
        condition = rule.condition(df)
        stages.append(
            named_struct(
                rule_no=literal(index + 1),
                entered_count=f"count_if({entered})",
                null_count=f"count_if({entered} AND {condition} IS NULL)",
                failed_count=f"count_if({entered} AND NOT {condition})",
                passed_count=f"count_if({entered} AND {condition})",
                alone_count=f"count_if({condition})",
                **{
                    f"avg_{measure}": f"avg(if({entered} AND {condition}, {quote_identifier(measure)}, NULL))"
                },
            )
        )
    totals_df = aggregate(df, keys, _stages=array_of(stages))
    return totals_df.selectExpr(*quote_identifiers(keys), "inline(_stages)")


def parse_saved_thresholds(arguments_df: DataFrame, df: DataFrame) -> DataFrame:
    """Parse each ``arg_text`` like ``Threshold.parse``, validating against ``df``'s numeric columns.

    Adds ``column_name``, ``bound``, ``is_max`` and ``problem`` (the validation error, if any).
    """
    numeric_cols = [
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    lowercase_text = (
        f"translate(arg_text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    bound_text = "trim(get(_pieces, 1))"
    parsed_df = with_columns(
        with_columns(arguments_df, _pieces=f"split({lowercase_text}, ',')"),
        column_name="trim(get(_pieces, 0))",
        bound=f"if({matches_fully(bound_text, DECIMAL_PATTERN.pattern)}, try_cast({bound_text} AS double), NULL)",
        is_max="get(_pieces, 2) = 'true'",
    )
    error_expr = f"""
        CASE WHEN NOT array_size(_pieces) <=> 3 THEN 'is not of the form column,number,flag'
             WHEN NOT array_contains(array({literals(numeric_cols)}), column_name)
                  THEN 'names no numeric column'
             WHEN {is_finite("bound")} IS NOT TRUE THEN 'has no finite decimal number' END
    """
    return with_columns(parsed_df, problem=error_expr).drop("_pieces")


def evaluate_saved_threshold_sets(
    df: DataFrame, parsed_df: DataFrame, measure: str, target: float
) -> DataFrame:
    """Run ``evaluate_threshold_sets`` for each ``rule_set`` from ``parse_saved_thresholds``.

    Adds an ``is_valid`` flag; invalid sets get null metrics. Valid sets are first reduced to their
    tightest bounds, and only those bounds are fetched to the driver, one batch per scan. Set names
    are never collected.
    """
    tightest_bounds_df = aggregate(
        with_columns(parsed_df, column_name="if(problem IS NULL, column_name, NULL)"),
        ["rule_set", "column_name", "is_max"],
        bound="if(is_max, min(bound), max(bound))",
    )
    sets_df = aggregate(
        tightest_bounds_df,
        ["rule_set"],
        is_valid="every(column_name IS NOT NULL)",
        rules="collect_list((column_name, bound, is_max))",
    )
    sets_df = materialize(with_columns(sets_df, set_id="monotonically_increasing_id()"))
    valid_sets = project(
        sets_df.filter("is_valid"), ["set_id", "rules"]
    ).toLocalIterator()
    batches = (
        {set_id: [Threshold(*rule) for rule in rules] for set_id, rules in batch}
        for batch in batched(valid_sets, SETS_PER_SCAN)
    )
    stats_dfs = [
        materialize(evaluate_threshold_sets(df, batch, measure, target))
        for batch in batches
    ]
    results_df = sets_df.join(
        union_all(stats_dfs or [evaluate_threshold_sets(df, {}, measure, target)]),
        "set_id",
        "left",
    )
    return results_df.drop("set_id", "rules")


def evaluate_threshold_sets(
    df: DataFrame,
    threshold_sets: Mapping[int, Sequence[Threshold]],
    measure: str,
    target: float,
) -> DataFrame:
    """Compute cohort statistics for every ``set_id`` in one scan.

    Returns ``match_count``, ``target_count`` and ``avg_<measure>``. Each row gets a bitmask with
    one bit per set, and each threshold it fails clears the bits of the sets that use it. Rows are
    pre-aggregated by bitmask, so only the aggregates are exploded to their sets.
    """
    bitmasks = _build_membership_bitmasks(df, list(threshold_sets.values()))
    value = quote_identifier(measure)
    agg_exprs = {
        "_rows": "count(*)",
        "_hits": f"count_if({value} = {literal(target)})",
        "_values": f"count({value})",
        "_sum": f"sum(double({value}))",
    }
    totals_df = aggregate(with_columns(df, **bitmasks), list(bitmasks), **agg_exprs)
    set_bitmask = f"{array_of(bitmasks)}[int(_set div {BITS_PER_WORD})]"
    members_df = with_columns(
        totals_df, _set=f"explode(sequence(0, {len(threshold_sets)}))"
    ).filter(
        f"_set < {len(threshold_sets)} AND getbit({set_bitmask}, _set % {BITS_PER_WORD}) = 1"
    )
    all_sets_df = df.sparkSession.range(
        len(threshold_sets), numPartitions=1
    ).selectExpr("int(id) AS _set")
    stats_df = aggregate(
        members_df.unionByName(all_sets_df, allowMissingColumns=True),
        ["_set"],
        match_count="coalesce(sum(_rows), 0)",
        target_count="coalesce(sum(_hits), 0)",
        **{f"avg_{measure}": "try_divide(sum(_sum), sum(_values))"},
    )
    return stats_df.selectExpr(
        f"bigint(array({literals(threshold_sets)})[_set]) AS set_id", "*"
    ).drop("_set")


def _build_membership_bitmasks(
    df: DataFrame, threshold_sets: Sequence[Sequence[Threshold]]
) -> dict[str, str]:
    """Build bitmask column expressions where a set's bit is 1 if the row meets all its thresholds."""
    bitmasks = {}
    for offset in range(0, len(threshold_sets) + 1, BITS_PER_WORD):
        bits_by_condition = defaultdict(int)
        for bit, rules in enumerate(threshold_sets[offset : offset + BITS_PER_WORD]):
            for rule in rules:
                bits_by_condition[rule.condition(df)] |= 1 << bit
        condition_masks = [
            f"if({condition}, -1L, ~{bits}L)"
            for condition, bits in bits_by_condition.items()
        ]
        bitmasks[f"_sets_from_{offset}"] = combine_balanced(
            "&", condition_masks, empty="-1L"
        )
    return bitmasks


def sensitivity_grid(
    df: DataFrame,
    axes: Mapping[str, Mapping[int, Threshold]],
    measure: str,
    target: float,
) -> DataFrame:
    """Compute statistics for every combination of one threshold per axis, including empty cohorts.

    ``axes`` maps an output column to its labeled thresholds, which must all bound the same column
    in the same direction. Returns ``match_count``, ``target_count``, ``avg_<measure>`` and the
    exact ``median_<measure>``.
    """
    sorted_axes = {
        name: _sort_loosest_first(thresholds) for name, thresholds in axes.items()
    }
    # Thresholds on an axis are nested, so a row that passes n of them passes the n loosest.
    pass_counts = {
        f"_reach_{name}": " + ".join(
            f"int({rule.condition(df)})" for rule in thresholds.values()
        )
        for name, thresholds in sorted_axes.items()
    }
    loosest = [next(iter(thresholds.values())) for thresholds in sorted_axes.values()]
    filtered_df = project(
        df.filter(build_threshold_predicate(df, loosest)), [measure], **pass_counts
    )

    def explode_cohorts(cohorts_df: DataFrame) -> DataFrame:
        for (name, thresholds), count_col in zip(
            sorted_axes.items(), quote_identifiers(pass_counts)
        ):
            cohorts_df = with_columns(
                cohorts_df,
                **{
                    name: f"explode(slice(array({literals(thresholds)}), 1, {count_col}))"
                },
            )
        return cohorts_df

    spec = SummarySpec(measure, target=target)
    stats_df = summarize_overlapping(
        filtered_df, list(pass_counts), explode_cohorts, list(axes), spec
    )
    max_pass_counts = {
        count_col: literal(len(thresholds))
        for count_col, thresholds in zip(pass_counts, sorted_axes.values())
    }
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    all_cohorts_df = explode_cohorts(project(single_row_df, [], **max_pass_counts))
    return aggregate(
        stats_df.unionByName(all_cohorts_df, allowMissingColumns=True),
        list(axes),
        match_count="coalesce(max(row_count), 0)",
        target_count="coalesce(max(target_count), 0)",
        **{f"avg_{measure}": "max(`avg`)", f"median_{measure}": "max(percentiles[0])"},
    )


def _sort_loosest_first(thresholds: Mapping[int, Threshold]) -> dict[int, Threshold]:
    if len({(rule.column.lower(), rule.is_max) for rule in thresholds.values()}) != 1:
        raise ValueError(
            "the thresholds of an axis must bound one column from one side"
        )
    return dict(
        sorted(
            thresholds.items(),
            key=lambda kv: -kv[1].bound if kv[1].is_max else kv[1].bound,
        )
    )
