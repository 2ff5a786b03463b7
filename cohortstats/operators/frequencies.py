"""Per-group frequency tables, modes, value lists and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.numbers import percentage
from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    quote_column,
    over,
    quote_identifier,
)
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.ranking import with_group_row_number
from cohortstats.operators.skew import HotGroups, find_hot_groups, with_group_aggregates


def value_frequencies(
    df: DataFrame, keys: Sequence[str], column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count rows per group and value. Null counts as a value."""
    return aggregate(df, [*keys, column], **{count_column: "count(*)"})


def frequency_rank(
    df: DataFrame, keys: Sequence[str], column: str, count_column: str = "row_count"
) -> DataFrame:
    """Return ``value_frequencies`` with a 1-based ``frequency_rank``, most frequent first.

    Ties are broken by ascending value, nulls last.
    """
    sort_order = [
        F.desc(quote_column(count_column)),
        F.asc_nulls_last(quote_column(column)),
    ]
    counts = value_frequencies(df, keys, column, count_column)
    return with_group_row_number(
        counts, find_hot_groups(df, keys), sort_order, "frequency_rank"
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, count_nulls: bool = False
) -> DataFrame:
    """Return each group's mode as ``mode_<column>``, choosing the smallest value on a tie.

    The column may have any orderable type. With ``count_nulls``, null can be the mode, but
    non-null values take precedence on a tie. Ties are resolved first so that numeric columns need
    only hash aggregation and are never sorted.
    """
    quoted_column = quote_identifier(column)
    frequency_expr = (
        "_count" if count_nulls else f"if({quoted_column} IS NULL, 0L, _count)"
    )
    counts = with_columns(
        value_frequencies(df, keys, column, "_count"), _support=frequency_expr
    )
    candidates = aggregate(counts, [*keys, "_support"], _least=f"min({quoted_column})")
    return aggregate(candidates, keys, **{f"mode_{column}": "max_by(_least, _support)"})


def rows_at_maximum(df: DataFrame, hot_groups: HotGroups, column: str) -> DataFrame:
    """Return the rows where ``column`` equals the group maximum, including all ties."""
    with_max_df = with_group_aggregates(
        df, hot_groups, _maximum=f"max({quote_identifier(column)})"
    )
    return with_max_df.filter(f"{quote_identifier(column)} = _maximum").drop("_maximum")


def group_all_modes(
    df: DataFrame, keys: Sequence[str], column: str, count_nulls: bool = False
) -> DataFrame:
    """Return all modes of each group as ``mode_<column>`` and ``mode_count``."""
    eligible_df = (
        df if count_nulls else df.filter(f"{quote_identifier(column)} IS NOT NULL")
    )
    counts = value_frequencies(eligible_df, keys, column, "mode_count")
    modes = rows_at_maximum(counts, find_hot_groups(eligible_df, keys), "mode_count")
    return modes.withColumnRenamed(column, f"mode_{column}")


def group_lists(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's non-null values as an ascending ``<column>_list``, plus ``row_count``.

    Each list must fit in a single row, so use this only for small groups, such as one student's
    terms. Use ``collect_paginated_lists`` for groups of any size.
    """
    sorted_list_expr = f"sort_array(collect_list({quote_identifier(column)}))"
    return aggregate(
        df, keys, **{f"{column}_list": sorted_list_expr}, row_count="count(*)"
    )


def collect_paginated_lists(
    df: DataFrame, keys: Sequence[str], column: str, page_size: int
) -> DataFrame:
    """Paginate each group's non-null values into ascending lists, with a 1-based ``page_no``."""
    values_df = project(df, [*keys, column]).filter(
        f"{quote_identifier(column)} IS NOT NULL"
    )
    hot_groups = find_hot_groups(values_df, keys)
    numbered_df = with_group_row_number(
        values_df, hot_groups, [F.asc(quote_column(column))], "_number"
    )
    paginated_df = with_columns(
        numbered_df, page_no=f"(_number - 1) div {int(page_size)} + 1"
    )
    return group_lists(paginated_df, [*keys, "page_no"], column).drop("row_count")


def histogram(
    df: DataFrame, keys: Sequence[str], bin_expr: str, bins: range
) -> DataFrame:
    """Compute the row count, percentage and cumulative percentage per group and bin.

    Empty bins are included. ``bin_expr`` is a SQL expression that evaluates to a number in
    ``bins``, or to null to skip the row.
    """
    binned_df = project(df, keys, _bin=f"int({bin_expr})").filter("_bin IS NOT NULL")
    counts = value_frequencies(binned_df, keys, "_bin")
    count_maps = aggregate(
        counts, keys, _counts="map_from_entries(collect_list((_bin, row_count)))"
    )
    all_bins_df = with_columns(
        count_maps, bin_no=f"explode(sequence({bins[0]}, {bins[-1]}, {bins.step}))"
    )
    bin_counts = project(
        all_bins_df,
        [*keys, "bin_no"],
        row_count="coalesce(try_element_at(_counts, bin_no), 0)",
    )
    group_total = f"sum(row_count) {over(keys, 'bin_no', UNBOUNDED_FRAME)}"
    return with_columns(
        bin_counts,
        row_percentage=percentage("row_count", group_total),
        cumulative_percentage=percentage(
            f"sum(row_count) {over(keys, 'bin_no')}", group_total
        ),
    )
