"""Helpers for safely building Spark SQL identifiers, literals and window clauses."""

import math
from collections.abc import Iterable, Sequence

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Number of flags that fit in a bigint bitmask, excluding the sign bit.
BITS_PER_WORD = 63

# Escape $ because Spark substitutes ${name} variables before parsing, even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote_column(name: str) -> str:
    """Quote a column name for the DataFrame API; CSV headers may have dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote each column name for the DataFrame API."""
    return [quote_column(name) for name in names]


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return (
        f"IDENTIFIER({literal(quote_column(name))})"
        if "${" in name
        else quote_column(name)
    )


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def literal(value: str | int | float | bool | None) -> str:
    """Format a Python scalar as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def combine_balanced(operator: str, terms: Sequence[str], empty: str) -> str:
    """Combine terms with an associative operator as a balanced tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else empty
    middle = len(terms) // 2
    subtrees = (
        combine_balanced(operator, half, empty)
        for half in (terms[:middle], terms[middle:])
    )
    return "(" + f" {operator} ".join(subtrees) + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND, or return true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def all_not_null(columns: Iterable[str]) -> str:
    """Return true if all given columns are non-null. Unlike ``dropna``, this keeps NaN."""
    return all_of(f"{quote_identifier(column)} IS NOT NULL" for column in columns)


def named_struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def array_of(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause partitioned by ``keys``, with optional ordering and window frame."""
    partition_clause = (
        f"PARTITION BY {', '.join(quote_identifiers(keys))}" if keys else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
