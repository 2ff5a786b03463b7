"""Learn cohort thresholds for a measure using a regression tree with exact splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal, quote_identifier
from cohortstats.operators.frames import aggregate, with_columns, create_literal_df
from cohortstats.operators.ranking import with_running_totals
from cohortstats.sources.workspace import materialize

MAX_DEPTH = 8

# Feature and threshold per internal node. Node 1 is the root; node n has children 2n and 2n+1.
TreeSplits = dict[int, tuple[str, float]]


def learn_cohorts(
    df: DataFrame, features: Sequence[str], measure: str, depth: int
) -> DataFrame:
    """Fit a regression tree that splits finite-valued rows into at most ``2 ** depth`` cohorts.

    Returns one row per cohort, numbered by ascending mean, with ``min_<feature>`` and
    ``max_<feature>`` (inclusive thresholds that select exactly that cohort), ``record_count`` and
    ``avg_<measure>``. Features are not binned: every distinct value is a candidate split.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    sum_expr = f"sum(double({quote_identifier(measure)}))"
    points_df = materialize(aggregate(df, features, _rows="count(*)", _sum=sum_expr))
    splits: TreeSplits = {}
    for _ in range(depth):
        splits |= _find_best_splits(points_df, features, splits)

    bound_exprs = {
        f"{agg}_{f}": f"{agg}({quote_identifier(f)})"
        for f in features
        for agg in ("min", "max")
    }
    leaves_df = aggregate(
        with_columns(points_df, _leaf=_leaf(splits)),
        ["_leaf"],
        **bound_exprs,
        record_count="sum(_rows)",
        **{f"avg_{measure}": "sum(_sum) / sum(_rows)"},
    ).drop("_leaf")
    sorted_leaves = sorted(leaves_df.collect(), key=lambda leaf: (leaf[-1], leaf))
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in leaves_df.dtypes
    )
    rows = [(cohort_no, *leaf) for cohort_no, leaf in enumerate(sorted_leaves, start=1)]
    return create_literal_df(df.sparkSession, rows, f"cohort_no int, {schema}")


def _leaf(splits: TreeSplits, node: int = 1) -> str:
    """Build the SQL expression that maps a row to its leaf node ID."""
    if node not in splits:
        return literal(node)
    feature, threshold = splits[node]
    left = _leaf(splits, 2 * node)
    right = _leaf(splits, 2 * node + 1)
    return f"if(double({quote_identifier(feature)}) <= {literal(threshold)}, {left}, {right})"


def _find_best_splits(
    points_df: DataFrame, features: Sequence[str], splits: TreeSplits
) -> TreeSplits:
    """Find the split that most reduces squared error for each splittable leaf."""
    values = array_of(f"double({quote_identifier(feature)})" for feature in features)
    unpivoted_df = points_df.selectExpr(
        f"{_leaf(splits)} AS _leaf",
        "_rows",
        "_sum",
        f"posexplode({values}) AS (_feature, _value)",
    )
    keys = ["_leaf", "_feature"]
    totals_df = materialize(
        aggregate(unpivoted_df, [*keys, "_value"], _rows="sum(_rows)", _sum="sum(_sum)")
    )
    candidates_df = with_running_totals(totals_df, keys, "_value", n="_rows", s="_sum")
    residual_sum = "(s_upto - s_total * n_upto / n_total)"
    gain = f"{residual_sum} * {residual_sum} * n_total / n_upto / (n_total - n_upto)"
    best_splits_df = aggregate(
        candidates_df.filter("n_upto < n_total"),
        ["_leaf"],
        best=f"max(({gain}, _feature, _value))",
    )
    return {
        leaf: (features[index], value)
        for leaf, (_, index, value) in best_splits_df.collect()
    }
