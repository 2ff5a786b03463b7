"""Associations between a measure and other columns: rates by level, effect sizes, correlations."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from cohortstats.functions.numbers import is_finite, weighted_covariance
from cohortstats.functions.sql import (
    array_of,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
    named_struct,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    to_aliased_columns,
    project,
    union_all,
)
from cohortstats.operators.rates import Target, target_rate
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

MAX_CORRELATED_COLUMNS = 63


def aggregate_by_factor_level(
    df: DataFrame, factors: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate by each factor in a single scan, keyed by factor name and level (as a string)."""
    # Group by copies of the factors so aggregates can still reference the original columns.
    factor_aliases = {
        f"_factor_{i}": quote_identifier(factor) for i, factor in enumerate(factors)
    }
    when_clauses = " ".join(
        f"WHEN grouping({c}) = 0 THEN {literal(f)}"
        for c, f in zip(factor_aliases, factors)
    )
    grouped = with_columns(df, **factor_aliases).groupingSets(
        [[alias] for alias in factor_aliases], *factor_aliases
    )
    level_stats = grouped.agg(
        *to_aliased_columns(factor_name=f"CASE {when_clauses} END", **agg_exprs)
    )
    level_expr = (
        f"coalesce({', '.join(f'string({alias})' for alias in factor_aliases)})"
    )
    return level_stats.selectExpr(
        "factor_name", f"{level_expr} AS factor_level", *quote_identifiers(agg_exprs)
    )


def target_rate_by_factor(
    df: DataFrame, factors: Sequence[str], target: Target
) -> DataFrame:
    """Compute the target rate for each factor level and its ``lift`` over the overall rate."""
    rate_column = quote_identifier(f"{target.label}_percentage")
    overall_rate = target_rate(df, [], target).select(rate_column).scalar()
    level_stats = aggregate_by_factor_level(df, factors, **target.formulas).withColumn(
        "_overall", overall_rate
    )
    return with_columns(level_stats, lift=f"try_divide({rate_column}, _overall)").drop(
        "_overall"
    )


def factor_effects(df: DataFrame, factors: Sequence[str], target: Target) -> DataFrame:
    """Compute the effect size of each factor on the target column.

    ``within_variance`` is the pooled within-level variance, ``explained_share`` is the
    between-level share of total variance (eta squared), and ``chi_square`` is Pearson's statistic
    for factor level against target match. Rows with a null factor or measure are excluded.
    """
    measure = quote_identifier(target.column)
    level_stats = aggregate_by_factor_level(
        df.filter(f"{measure} IS NOT NULL"),
        factors,
        size="count(*)",
        hits=f"double(count_if({target.condition}))",
        mean=f"avg(double({measure}))",
        variance=f"var_pop({measure})",
        low=f"min({measure})",
        high=f"max({measure})",
    ).filter("factor_level IS NOT NULL")
    all_factors_df = df.sparkSession.sql(
        f"SELECT explode(array({literals(factors)})) AS factor_name"
    )
    factor_stats = aggregate(
        level_stats.unionByName(all_factors_df, allowMissingColumns=True),
        ["factor_name"],
        row_count="coalesce(sum(size), 0)",
        level_count="count(size)",
        within_variance="sum(if(low = high, 0, size * variance)) / sum(size)",
        between_variance=weighted_covariance("mean", "mean", "size"),
        varies="min(low) < max(high)",
        rate="sum(hits) / sum(size)",
        hit_squares="sum(hits * hits / size) - sum(hits) * sum(hits) / sum(size)",
    )
    between_variance = "greatest(between_variance, 0)"
    return project(
        factor_stats,
        ["factor_name", "row_count", "level_count", "within_variance"],
        explained_share=f"if(varies, try_divide({between_variance}, {between_variance} + within_variance), NULL)",
        chi_square="try_divide(greatest(hit_squares, 0), rate * (1 - rate))",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the population covariance and Pearson correlation for each pair of columns.

    Each pair uses the rows where both values are finite. The correlation is null if either column
    is constant. Rows are aggregated once per missing-value pattern, and only those partial
    aggregates are replicated to the column pairs they apply to.
    """
    if not 2 <= len(columns) <= MAX_CORRELATED_COLUMNS:
        raise ValueError(f"give 2 to {MAX_CORRELATED_COLUMNS} columns")
    pairs = list(combinations(range(len(columns)), 2))
    pair_structs = array_of(
        named_struct(
            pair=literal(pair_index),
            a=f"_columns[{i}]",
            b=f"_columns[{j}]",
            **_product_column_names(i, j),
        )
        for pair_index, (i, j) in enumerate(pairs)
    )
    pair_moments = _moments_by_missing_pattern(df, columns).selectExpr(
        "_rows", f"inline({pair_structs})"
    )
    valid_moments = pair_moments.filter("a.mean IS NOT NULL AND b.mean IS NOT NULL")
    all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS pair"
    )

    def covariance_expr(x: str, y: str) -> str:
        """Return SQL for the sum of the within-pattern and between-pattern covariance."""
        between_covariance = weighted_covariance(f"{x}.mean", f"{y}.mean", "_rows")
        return f"(sum({x}{y}) / sum(_rows) + {between_covariance})"

    stddev_product = (
        f"sqrt({covariance_expr('a', 'a')}) * sqrt({covariance_expr('b', 'b')})"
    )
    both_vary = "min(a.low) < max(a.high) AND min(b.low) < max(b.high)"
    agg_exprs = {
        "pair_count": "coalesce(sum(_rows), 0)",
        "covariance": covariance_expr("a", "b"),
        "correlation": f"if({both_vary}, try_divide({covariance_expr('a', 'b')}, {stddev_product}), NULL)",
    }
    return aggregate(
        union_all([valid_moments, all_pairs_df]), ["pair"], **agg_exprs
    ).selectExpr(
        f"array({literals(columns[i] for i, _ in pairs)})[pair] AS column_a",
        f"array({literals(columns[j] for _, j in pairs)})[pair] AS column_b",
        *agg_exprs,
    )


def _product_column_names(i: int, j: int) -> dict[str, str]:
    return {
        "aa": f"_product_{i}_{i}",
        "ab": f"_product_{i}_{j}",
        "bb": f"_product_{j}_{j}",
    }


def _moments_by_missing_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and centred cross-product sums per missing-value pattern.

    Non-finite values are treated as missing.
    """
    indices = range(len(columns))
    finite_exprs = {
        f"_{i}": f"if({is_finite(name)}, double({name}), NULL)"
        for i, name in enumerate(quote_identifiers(columns))
    }
    null_bitmask = " + ".join(f"if(_{i} IS NULL, {1 << i}L, 0L)" for i in indices)
    values_df = with_columns(project(df, [], **finite_exprs), _pattern=null_bitmask)
    column_stats = [
        named_struct(mean=f"avg(_{i})", low=f"min(_{i})", high=f"max(_{i})")
        for i in indices
    ]
    pattern_stats = materialize(
        aggregate(
            values_df, ["_pattern"], _rows="count(*)", _columns=array_of(column_stats)
        )
    )
    means = project(
        pattern_stats,
        ["_pattern"],
        **{f"_mean{i}": f"_columns[{i}].mean" for i in indices},
    )
    centred_df = project(
        join_group_lookup(values_df, means, ["_pattern"], "inner"),
        ["_pattern"],
        **{f"_{i}": f"coalesce(_{i} - _mean{i}, 0D)" for i in indices},
    )
    product_exprs = {
        f"_product_{i}_{j}": f"sum(_{i} * _{j})"
        for i, j in combinations_with_replacement(indices, 2)
    }
    return pattern_stats.join(
        aggregate(centred_df, ["_pattern"], **product_exprs), "_pattern"
    )
