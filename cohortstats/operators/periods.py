"""Period-over-period comparisons, such as between consecutive school terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import all_not_null, quote_column, over, quote_identifier
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    project,
    unpivot_numeric_columns,
)
from cohortstats.operators.ranking import top_row_per_group, with_cumulative_offsets
from cohortstats.operators.skew import join_group_lookup, apply_grouped_aggregations
from cohortstats.operators.statistics import compare_samples
from cohortstats.sources.workspace import materialize


def index_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Return the distinct periods with a zero-based ascending index in ``_place``."""
    periods = materialize(
        project(df, [period_col]).filter(all_not_null([period_col])).distinct()
    )
    return materialize(
        with_cumulative_offsets(
            periods, [F.col(quote_column(period_col))], "1L", "_place"
        )
    )


def distribution_drift(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's distribution in every period with the previous period.

    Returns the counts, means and ``max_share_gap`` from ``compare_samples``. Ignores null and NaN.
    """
    quoted_period = quote_identifier(period_col)
    previous_col = f"previous_{period_col}"
    values = unpivot_numeric_columns(
        df.filter(f"{quoted_period} IS NOT NULL"), [period_col], columns, "column_name"
    )
    counts = materialize(
        aggregate(values, [period_col, "column_name", "_value"], _rows="count(_value)")
    )
    periods = index_periods(counts, period_col)

    # Emit each period's counts twice: for its own comparison and as the next period's baseline.
    paired_counts = project(
        with_columns(
            join_group_lookup(counts, periods, [period_col]),
            _ahead="explode(array(0, 1))",
        ),
        ["column_name", "_value"],
        _place="_place + _ahead",
        _now="if(_ahead = 0, _rows, 0L)",
        _before="if(_ahead = 1, _rows, 0L)",
    )
    drift = compare_samples(
        paired_counts, ["_place", "column_name"], "_value", "_now", "_before"
    )
    period_pairs = periods.join(
        project(periods, [], _place="_place + 1", **{previous_col: quoted_period}),
        "_place",
    )
    return project(
        drift.join(period_pairs, "_place"),
        [period_col, "column_name", previous_col],
        value_count="first_count",
        previous_count="second_count",
        avg_value="first_avg",
        previous_avg="second_avg",
        max_share_gap="max_share_gap",
    )


def pair_consecutive_periods(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    record_id_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Pair each entity's record with the one from its next recorded period.

    Returns ``<column>_before`` and ``<column>_after``. Rows with a null in any specified column
    are dropped, and the rest are deduplicated per entity and period, keeping the highest
    ``record_id_col``. Deduplication runs first, so the window holds one row per period regardless
    of how many rows an entity has.
    """
    required_cols = [entity_col, period_col, record_id_col, *columns]
    window = over([entity_col], quote_identifier(period_col))
    pair_exprs = {"_next": f"lead({quote_identifier(period_col)}) {window}"}
    for column in columns:
        pair_exprs[f"{column}_before"] = quote_identifier(column)
        pair_exprs[f"{column}_after"] = f"lead({quote_identifier(column)}) {window}"

    def deduplicate_and_pair(subset_df: DataFrame) -> DataFrame:
        deduplicated_df = top_row_per_group(
            subset_df, [entity_col, period_col], [quote_identifier(record_id_col)]
        )
        return project(deduplicated_df, [entity_col, period_col], **pair_exprs)

    pairs = apply_grouped_aggregations(
        project(df, required_cols).filter(all_not_null(required_cols)),
        [entity_col],
        deduplicate_and_pair,
    )
    return pairs.filter("_next IS NOT NULL").drop("_next")
