"""DataFrame helpers shared by all operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from cohortstats.functions.sql import (
    all_of,
    array_of,
    quote_columns,
    literals,
    quote_identifier,
    quote_identifiers,
)


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}") for name, expr in exprs.items()
    ]


def aggregate(df: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Compute the named aggregates grouped by ``keys``, or globally if ``keys`` is empty."""
    return df.groupBy(*quote_columns(keys)).agg(*to_aliased_columns(**exprs))


def project(df: DataFrame, keep: Sequence[str], /, **exprs: str) -> DataFrame:
    """Select the columns in ``keep``, followed by the named expressions."""
    aliased_exprs = [
        f"{expr} AS {quote_identifier(name)}" for name, expr in exprs.items()
    ]
    return df.selectExpr(*quote_identifiers(keep), *aliased_exprs)


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def unpivot_numeric_columns(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], variable_column: str
) -> DataFrame:
    """Unpivot ``columns`` into ``variable_column`` and ``_value``, converting NaN to null."""
    value_exprs = {
        f"_{i}": f"nanvl(double({quote_identifier(column)}), NULL)"
        for i, column in enumerate(columns)
    }
    value_columns = to_aliased_columns(
        **{
            column: quote_identifier(alias)
            for column, alias in zip(columns, value_exprs)
        }
    )
    return project(df, keep, **value_exprs).unpivot(
        quote_columns(keep), value_columns, variable_column, "_value"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = all_of(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of scalar literals, such as fitted parameters."""
    structs = array_of(f"struct({literals(row)})" for row in rows)
    return spark.sql(f"SELECT inline(CAST({structs} AS array<struct<{schema}>>))")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in its casing and order. Types are validated, never cast."""
    expected_schema = StructType.fromDDL(schema)
    for field in expected_schema:
        actual_type = find_field(df, field.name).dataType.simpleString()
        if actual_type != field.dataType.simpleString():
            raise ValueError(
                f"column {field.name!r} holds {actual_type}, not its declared type"
            )
    return project(
        df, [], **{name: quote_identifier(name) for name in expected_schema.names}
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, but there are more")
    return rows


def find_field(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by name, case-insensitively, preferring an exact match."""
    for field in sorted(df.schema, key=lambda candidate: candidate.name != name):
        if field.name.lower() == name.lower():
            return field
    raise ValueError(f"there is no column {name!r} among {', '.join(df.columns)}")


def find_numeric_field(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by name and validate that it is numeric."""
    field = find_field(df, name)
    if not isinstance(field.dataType, NumericType):
        raise ValueError(
            f"column {name!r} holds {field.dataType.simpleString()}, not numbers"
        )
    return field
