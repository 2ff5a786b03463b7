"""Percentages, weighted moments, and checks for missing or non-finite values."""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField

from cohortstats.functions.sql import all_of, combine_balanced, quote_identifier


def percentage(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if the total is 0."""
    return f"try_divide({part}, {total}) * 100"


def weighted_mean(value: str, weight: str) -> str:
    """Return an aggregate expression for the mean, using ``weight`` as a frequency weight."""
    return f"try_divide(sum({weight} * {value}), sum({weight}))"


def weighted_covariance(x: str, y: str, weight: str) -> str:
    """Return an aggregate expression for weighted population covariance (variance if ``x == y``).

    Spark has no weighted covariance, so this is derived from its numerically stable ``covar_pop``.
    The textbook formula E[XY] - E[X]E[Y] loses precision for values far from zero.
    """
    covariance_term = f"covar_pop({weight} * {x}, {y})"
    correction_term = f"{weighted_mean(x, weight)} * covar_pop({weight}, {y})"
    return f"try_divide(count({weight}) * ({covariance_term} - {correction_term}), sum({weight}))"


def is_finite(value: str) -> str:
    """Return true if the value is neither NaN nor infinite, or null for null input."""
    return f"abs(double({value})) < double('inf')"


def all_finite(columns: Iterable[str]) -> str:
    """Return true if every given column contains a finite number."""
    return all_of(is_finite(quote_identifier(column)) for column in columns)


def present(field: StructField) -> str:
    """Return the column with NaN replaced by null, so that all missing values are null."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"nanvl({column}, NULL)"
    return column


def missing_count(fields: Iterable[StructField]) -> str:
    """Count the null or NaN values in a row across the given fields."""
    return combine_balanced(
        "+", [f"int({present(field)} IS NULL)" for field in fields], empty="0"
    )
