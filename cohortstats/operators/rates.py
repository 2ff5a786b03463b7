"""Percentage of rows in each group that exactly match a target value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortstats.functions.numbers import percentage
from cohortstats.functions.sql import literal, quote_identifier
from cohortstats.operators.frames import aggregate


@dataclass(frozen=True)
class Target:
    """A column value to match exactly, and the label that prefixes its output columns."""

    column: str
    value: float
    label: str

    @property
    def condition(self) -> str:
        """SQL predicate for rows that match the target."""
        return f"{quote_identifier(self.column)} = {literal(self.value)}"

    @property
    def formulas(self) -> dict[str, str]:
        """Aggregate expressions for ``total_count``, ``<label>_count`` and ``<label>_percentage``."""
        return self.figures("count(*)", f"count_if({self.condition})")

    def figures(self, total_count_expr: str, match_count_expr: str) -> dict[str, str]:
        """Build the same columns as ``formulas`` from custom total and match count expressions."""
        return {
            "total_count": total_count_expr,
            f"{self.label}_count": match_count_expr,
            f"{self.label}_percentage": percentage(match_count_expr, total_count_expr),
        }


def target_rate(df: DataFrame, keys: Sequence[str], target: Target) -> DataFrame:
    """Compute the row count, match count and match percentage per group in one aggregation.

    Groups with no matches report 0.
    """
    return aggregate(df, keys, **target.formulas)
