"""Type inference for DataFrames whose columns were read as strings."""

from pyspark.sql import DataFrame

from cohortstats.functions.csv_fields import matches_fully
from cohortstats.functions.sql import literals, quote_identifier
from cohortstats.operators.frames import aggregate, project

# Null markers commonly found in exports, and the regex for a numeric value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_WIDENING_TYPES = ("bigint", "decimal(38,0)", "double", "string")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Replace null tokens with null and cast numeric columns to their inferred types.

    A single pass finds the widest type each column needs. Values are not trimmed, so padded
    numbers are treated as strings. All-null columns also remain strings.
    """
    type_index_exprs = {
        f"_{i}": f"max({_type_index(quote_identifier(name))})"
        for i, name in enumerate(df.columns)
    }
    (type_indices,) = aggregate(df, [], **type_index_exprs).collect()
    casts = {}
    for name, index in zip(df.columns, type_indices):
        data_type = "string" if index is None else _WIDENING_TYPES[index]
        casts[name] = (
            f"if({_is_missing(quote_identifier(name))}, NULL, try_cast({quote_identifier(name)} AS {data_type}))"
        )
    return project(df, [], **casts)


def _is_missing(expr: str) -> str:
    return f"{expr} IN ({literals(NULL_TOKENS)})"


def _type_index(expr: str) -> str:
    """Build SQL for a value's type index in ``_WIDENING_TYPES``, checking common cases first."""
    return f"""
        CASE WHEN {expr} IS NULL THEN NULL
             WHEN contains({expr}, '.') THEN if({matches_fully(expr, NUMBER)}, 2, 3)
             WHEN {matches_fully(expr, "[+-]?[0-9]{1,18}+")} THEN 0
             WHEN {_is_missing(expr)} THEN NULL
             WHEN NOT {matches_fully(expr, NUMBER)} THEN 3
             WHEN {matches_fully(expr, "[+-]?0*+[0-9]{0,38}+")} THEN 1
             ELSE 2 END
    """
