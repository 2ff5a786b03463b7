"""Learn validation rules from historical data and enforce them on new batches.

A rule is a row with a ``column_name`` and a ``rule_type``:

- ``present``: the value is neither null nor NaN.
- ``range``: a non-missing number is between ``min_value`` and ``max_value``, inclusive.
- ``labels``: a non-null string is one of ``allowed_labels``.

Historical data also contains violations, so each rule has a ``max_violation_rate`` that a valid
batch may reach: the historical rate plus a margin.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from cohortstats.functions.numbers import is_finite, present
from cohortstats.functions.sql import literal, literals, quote_identifier
from cohortstats.operators.distribution import SummarySpec, summarize
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.profiling import IS_MISSING, cell_frequencies
from cohortstats.sources.workspace import materialize

# Minimum share of a column's values for an integer code or label to count as frequent.
MIN_FREQUENT_SHARE = 0.002
# A string column is categorical, rather than free text, if its frequent values cover this share.
LABEL_COVERAGE = 0.95
# Outlier cutoff, in interquartile ranges beyond the quartiles (Tukey's outer fences).
FENCE_WIDTH = 3
# A batch may reach this multiple of the historical violation rate, plus three standard errors.
RATE_HEADROOM = 1.5

RULE_COLUMNS = ("column_name", "rule_type", "min_value", "max_value", "allowed_labels")


def suggest_rules(df: DataFrame, unbounded: Sequence[str] = ()) -> DataFrame:
    """Infer rules for every column, with ``past_violation_rate`` and ``max_violation_rate``.

    Columns in ``unbounded``, such as increasing IDs, get no range or label rule. The table is
    scanned once; everything else is computed from its value frequencies.
    """
    fields = [field for field in df.schema if field.name not in unbounded]
    numeric_fields = [
        field for field in fields if isinstance(field.dataType, NumericType)
    ]
    string_fields = [
        field for field in fields if isinstance(field.dataType, StringType)
    ]
    frequencies_df = materialize(
        _count_column_values(
            df, [field.name for field in (*numeric_fields, *string_fields)]
        )
    )
    totals_df = aggregate(
        frequencies_df, ["column_name"], _present=f"sum(if({IS_MISSING}, 0, row_count))"
    )
    rules_df = union_all(
        [
            project(totals_df, ["column_name"], rule_type="'present'"),
            _learn_range_rules(frequencies_df, numeric_fields),
            _learn_category_rules(frequencies_df, totals_df, string_fields),
        ]
    )
    # Add one violation so that a rule with no historical violations still gets a margin.
    standard_error = "try_divide(sqrt(violation_count + 1), checked_count)"
    return project(
        _count_violations(frequencies_df, materialize(rules_df)),
        [*RULE_COLUMNS, "checked_count"],
        past_violation_rate="violation_rate",
        max_violation_rate=f"least({literal(RATE_HEADROOM)} * violation_rate + 3 * {standard_error}, 1)",
    )


def enforce_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Validate a batch in one scan, returning violation counts and a ``passed`` flag per rule.

    A rule fails if its column is missing from the batch.
    """
    value_rules = (
        rules_df.filter("rule_type != 'present'").select("column_name").collect()
    )
    frequencies_df = _count_column_values(
        df, [rule.column_name for rule in value_rules]
    )
    results_df = _count_violations(
        frequencies_df, project(rules_df, [*RULE_COLUMNS, "max_violation_rate"])
    )
    within_limit = "coalesce(violation_rate <= max_violation_rate, true)"
    return with_columns(
        results_df, passed=f"{_column_name_in(df.schema.fields)} AND {within_limit}"
    )


def _count_column_values(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Count each value in ``value_cols``; for other columns, count only missing and non-missing."""
    projected_df = project(
        df,
        [],
        **{
            f.name: (
                quote_identifier(f.name)
                if f.name in value_cols
                else f"if({present(f)} IS NULL, NULL, 0)"
            )
            for f in df.schema
        },
    )
    column_name = f"element_at(array({literals(df.columns)}), column_no)"
    return with_columns(
        cell_frequencies(projected_df, projected_df.schema.fields),
        column_name=column_name,
    )


def _column_name_in(fields: Sequence[StructField]) -> str:
    return (
        f"column_name IN ({literals(field.name for field in fields)})"
        if fields
        else "false"
    )


def _learn_range_rules(
    frequencies_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Learn each column's min and max, excluding outliers and rare integer codes in either tail."""
    numeric_df = frequencies_df.filter(
        f"{_column_name_in(fields)} AND {is_finite('number')}"
    )
    tail_pct = 100 * MIN_FREQUENT_SHARE
    spec = SummarySpec(
        "number", (tail_pct, 5, 25, 75, 95, 100 - tail_pct), frequency="row_count"
    )
    lower_tail, p5, q1, q3, p95, upper_tail = (f"percentiles[{i}]" for i in range(6))
    is_integral = _column_name_in(
        [field for field in fields if isinstance(field.dataType, IntegralType)]
    )
    iqr_margin = f"{FENCE_WIDTH} * ({q3} - {q1})"
    bounds_df = project(
        summarize(numeric_df, ["column_name"], spec),
        ["column_name"],
        _low=f"greatest(least({q1} - {iqr_margin}, {p5}), if({is_integral}, floor({lower_tail}), NULL))",
        _high=f"least(greatest({q3} + {iqr_margin}, {p95}), if({is_integral}, ceil({upper_tail}), NULL))",
    )
    # Safe to broadcast: one row per column.
    inliers_df = numeric_df.join(F.broadcast(bounds_df), "column_name").filter(
        "number BETWEEN _low AND _high"
    )
    range_exprs = {"min_value": "min(number)", "max_value": "max(number)"}
    return aggregate(inliers_df, ["column_name"], rule_type="'range'", **range_exprs)


def _learn_category_rules(
    frequencies_df: DataFrame, totals_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Learn the allowed labels: the most common spelling of each frequent, non-blank value.

    A column has at most 1 / MIN_FREQUENT_SHARE allowed labels.
    """
    strings_df = frequencies_df.filter(
        f"{_column_name_in(fields)} AND text IS NOT NULL"
    )
    # Safe to broadcast: one row per column.
    joined_df = strings_df.join(F.broadcast(totals_df), "column_name")
    frequent_df = joined_df.filter(
        f"row_count > 1 AND row_count >= {literal(MIN_FREQUENT_SHARE)} * _present"
    )
    labels_df = aggregate(
        with_columns(frequent_df, _folded="lower(trim(text))"),
        ["column_name", "_folded"],
        _label="min((-row_count, text)).text",
        _share="sum(row_count) / max(_present)",
    )
    rules_df = aggregate(
        labels_df,
        ["column_name"],
        rule_type="'labels'",
        allowed_labels="sort_array(collect_list(_label) FILTER (WHERE _folded != ''))",
        _coverage="sum(_share)",
    )
    return rules_df.filter(f"_coverage >= {literal(LABEL_COVERAGE)}").drop("_coverage")


def _count_violations(frequencies_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``checked_count``, ``violation_count`` and ``violation_rate`` to each rule."""
    is_applicable = f"rule_type = 'present' OR NOT ({IS_MISSING})"
    is_valid = f"""
        CASE rule_type
             WHEN 'present' THEN NOT ({IS_MISSING})
             WHEN 'range' THEN number BETWEEN min_value AND max_value
             WHEN 'labels' THEN array_contains(allowed_labels, text) END
    """
    # Safe to broadcast: at most three rules per column.
    checked_df = frequencies_df.join(
        F.broadcast(project(rules_df, RULE_COLUMNS)), "column_name"
    ).filter(is_applicable)
    rule_keys = ["column_name", "rule_type"]
    counts_df = aggregate(
        checked_df,
        rule_keys,
        _checked="sum(row_count)",
        _broken=f"sum(if({is_valid}, 0, row_count))",
    )
    return project(
        rules_df.join(counts_df, rule_keys, "left"),
        rules_df.columns,
        checked_count="coalesce(_checked, 0)",
        violation_count="coalesce(_broken, 0)",
        violation_rate="try_divide(_broken, _checked)",
    )
