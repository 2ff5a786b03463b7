"""Missing-value imputation using group medians and modes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.sql import all_not_null, quote_identifier
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.frequencies import group_mode
from cohortstats.operators.skew import join_group_lookup
from cohortstats.operators.statistics import group_median
from cohortstats.sources.workspace import materialize


def impute_by_group(
    df: DataFrame, key: str, medians: Sequence[str] = (), modes: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with the group's exact median or mode, and add ``filled_count``.

    Falls back to the global statistic if the key is null or the group has no non-null values.
    Median-imputed columns become doubles. Only rows with missing values go through the join.
    """
    fill_aliases = {column: f"_fill_{i}" for i, column in enumerate([*medians, *modes])}
    input_df = materialize(df)
    # The null key represents the global group, so every row also contributes to it.
    exploded_df = with_columns(
        input_df,
        **{key: f"explode(array_distinct(array({quote_identifier(key)}, NULL)))"},
    )
    fill_value_dfs = [
        (group_median if column in medians else group_mode)(
            exploded_df, [key], column
        ).toDF(key, alias)
        for column, alias in fill_aliases.items()
    ]
    agg_exprs = {alias: f"max({alias})" for alias in fill_aliases.values()}
    lookup_df = materialize(aggregate(union_all(fill_value_dfs), [key], **agg_exprs))
    global_fill_values = (
        lookup_df.filter(f"{quote_identifier(key)} IS NULL")
        .selectExpr("struct(*)")
        .scalar()
    )

    is_complete = all_not_null(fill_aliases)
    incomplete_df = join_group_lookup(
        input_df.filter(f"NOT ({is_complete})"), lookup_df, [key]
    ).withColumn("_overall", global_fill_values)
    imputed_exprs = {
        c: f"coalesce({quote_identifier(c)}, {alias}, _overall.{alias})"
        for c, alias in fill_aliases.items()
    }
    filled_count_expr = " + ".join(
        f"int({quote_identifier(c)} IS NULL AND {imputed_exprs[c]} IS NOT NULL)"
        for c in fill_aliases
    )
    output_exprs = {
        column: imputed_exprs.get(column, quote_identifier(column))
        for column in df.columns
    }
    imputed_df = project(
        incomplete_df, [], **output_exprs, filled_count=filled_count_expr
    )
    return imputed_df.unionByName(
        with_columns(input_df.filter(is_complete), filled_count="0")
    )
