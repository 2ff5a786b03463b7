"""Row filtering and validation using inclusive lower and upper bounds on numeric columns."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from cohortstats.functions.sql import all_of, literal, quote_identifier
from cohortstats.operators.frames import with_columns, find_numeric_field

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_BIGINT_LIMIT = 2**63


@dataclass(frozen=True)
class Threshold:
    """An inclusive bound: ``column <= bound`` if ``is_max``, else ``column >= bound``.

    Null fails every threshold. NaN is greater than any number, so it satisfies only lower bounds.
    """

    column: str
    bound: float
    is_max: bool

    def __post_init__(self):
        if not math.isfinite(self.bound):
            raise ValueError(f"the bound of {self.column} must be a finite number")

    @classmethod
    def parse(cls, text: str | None) -> "Threshold":
        """Parse ``column,number,flag``. Only ``true`` (case-insensitive) sets ``is_max``."""
        parts = (text or "").split(",")
        if len(parts) != 3:
            raise ValueError(f"{text!r} is not of the form column,number,flag")
        column, number = (part.strip(" ") for part in parts[:2])
        if not column:
            raise ValueError(f"{text!r} names no column")
        if not DECIMAL_PATTERN.fullmatch(number):
            raise ValueError(f"{number!r} is not a decimal number")
        return cls(column, float(number), is_max=parts[2].lower() == "true")

    def condition(self, df: DataFrame) -> str:
        """Build the SQL comparison in the column's native type to allow predicate pushdown."""
        field = find_numeric_field(df, self.column)
        name = quote_identifier(field.name)
        bound = literal(float(self.bound))
        if isinstance(field.dataType, IntegralType) and abs(self.bound) < _BIGINT_LIMIT:
            bound = literal(
                math.floor(self.bound) if self.is_max else math.ceil(self.bound)
            )
        elif isinstance(field.dataType, FloatType):
            bound = f"float({bound})"
        if self.is_max:
            return f"({name} <= {bound})"
        if isinstance(field.dataType, (FloatType, DoubleType)):
            # Parquet excludes NaN from a row group's max statistic. Without the isnan check, the
            # scan would skip row groups whose max is below the bound even if they contain NaN.
            return f"({name} >= {bound} OR isnan({name}))"
        return f"({name} >= {bound})"


def at_least(column: str, bound: float) -> Threshold:
    """Create an inclusive lower bound."""
    return Threshold(column, bound, is_max=False)


def at_most(column: str, bound: float) -> Threshold:
    """Create an inclusive upper bound."""
    return Threshold(column, bound, is_max=True)


def build_threshold_predicate(df: DataFrame, thresholds: Iterable[Threshold]) -> str:
    """Build a SQL predicate that is true when a row satisfies every threshold."""
    return all_of(threshold.condition(df) for threshold in thresholds)


def threshold_filter(df: DataFrame, thresholds: Iterable[Threshold]) -> DataFrame:
    """Return rows that satisfy every threshold (all rows if none are given). Supports streaming."""
    return df.filter(build_threshold_predicate(df, thresholds))


@dataclass(frozen=True)
class ValidRange:
    """The inclusive range of valid values for a column. Null is valid unless ``required``."""

    column: str
    low: float
    high: float
    required: bool = False


def split_by_validity(
    df: DataFrame, ranges: Sequence[ValidRange]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid). Invalid rows get a comma-separated ``failed_columns``."""
    checks, concat_args = [], [literal(",")]
    for rule in ranges:
        bounds = [at_least(rule.column, rule.low), at_most(rule.column, rule.high)]
        checks.append(
            f"coalesce({build_threshold_predicate(df, bounds)}, {not rule.required})"
        )
        concat_args.append(f"if({checks[-1]}, NULL, {literal(rule.column)})")
    invalid_df = df.filter(f"NOT ({all_of(checks)})")
    failed_columns = f"concat_ws({', '.join(concat_args)})"
    return df.filter(all_of(checks)), with_columns(
        invalid_df, failed_columns=failed_columns
    )
