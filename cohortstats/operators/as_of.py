"""As-of join: match each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import (
    CUMULATIVE_FRAME,
    all_not_null,
    quote_column,
    over,
    quote_identifier,
    named_struct,
)
from cohortstats.operators.frames import with_columns, project, union_all
from cohortstats.operators.ranking import with_cumulative_offsets
from cohortstats.operators.skew import HotGroups, join_group_lookup, find_hot_groups
from cohortstats.sources.workspace import materialize


def find_hot_keys(
    left_df: DataFrame, events_df: DataFrame, keys: Sequence[str]
) -> HotGroups:
    """Find hot join keys in the union of both tables, ignoring keys that contain a null."""
    keys_df = union_all([project(df, keys) for df in (left_df, events_df)])
    return find_hot_groups(keys_df.filter(all_not_null(keys)), keys)


def as_of_join(
    left_df: DataFrame,
    events_df: DataFrame,
    hot_groups: HotGroups,
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Left-join each row to the latest event at or before ``time_col``, on ``hot_groups.keys``.

    Event columns are null for unmatched rows, and null keys or timestamps never match.
    ``events_df`` must be unique by key and timestamp, and share no non-key columns with
    ``left_df``. The join never fans out: each row is paired with at most one event.
    """
    valid_events_df = events_df.filter(all_not_null([*hot_groups.keys, event_time_col]))
    (hot_left_df, other_left_df), (hot_events_df, other_events_df) = hot_groups.split(
        left_df
    ), hot_groups.split(valid_events_df)
    joined_dfs = [
        _as_of_join_by_window(
            other_left_df, other_events_df, hot_groups.keys, time_col, event_time_col
        )
    ]
    if hot_groups:
        joined_dfs.append(
            _as_of_join_by_range_partition(
                materialize(hot_left_df),
                materialize(hot_events_df),
                hot_groups.keys,
                time_col,
                event_time_col,
            )
        )
    return union_all(joined_dfs)


def _as_of_join_by_window(
    left_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Union both sides and forward-fill the latest event over a per-key window.

    Rows with a null key are salted by partition ID so they stay distributed across tasks.
    """
    event_struct = named_struct(
        **{
            name: quote_identifier(name)
            for name in events_df.columns
            if name not in keys
        }
    )
    salt = f"if({all_not_null(keys)}, -1, spark_partition_id())"
    salted_left_df = with_columns(left_df, _time=quote_identifier(time_col), _lane=salt)
    event_structs_df = project(
        events_df,
        keys,
        _time=quote_identifier(event_time_col),
        _lane="-1",
        _event=event_struct,
    )
    window = over([*keys, "_lane"], "_time, _event IS NULL", CUMULATIVE_FRAME)
    filled_df = with_columns(
        union_all([salted_left_df, event_structs_df]),
        _latest=f"last(_event, true) {window}",
    )
    joined_df = project(
        filled_df.filter("_event IS NULL"), [*left_df.columns, "_latest"]
    )
    return joined_df.select("*", "_latest.*").drop("_latest")


def _as_of_join_by_range_partition(
    left_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Range-partition the distinct keys and timestamps, then join on the running event count."""

    def select_timestamps(df: DataFrame, column: str, is_event: int) -> DataFrame:
        return project(
            df, keys, _time=quote_identifier(column), _is_event=str(is_event)
        )

    timeline_df = (
        select_timestamps(left_df, time_col, 0)
        .distinct()
        .unionByName(select_timestamps(events_df, event_time_col, 1))
    )
    sort_order = [
        *(F.col(quote_column(key)) for key in keys),
        F.col("_time"),
        F.desc("_is_event"),
    ]
    offsets_df = with_cumulative_offsets(
        timeline_df, sort_order, "_is_event", "_before"
    )
    indexed_df = materialize(with_columns(offsets_df, _event="_before + _is_event"))

    join_keys = [*keys, "_event"]
    left_times_df = project(
        indexed_df.filter("_is_event = 0"), join_keys, **{time_col: "_time"}
    )
    event_times_df = project(
        indexed_df.filter("_is_event = 1"), join_keys, **{event_time_col: "_time"}
    )
    matches_df = join_group_lookup(
        left_times_df,
        event_times_df.join(events_df, [*keys, event_time_col]),
        join_keys,
        "inner",
    )
    return join_group_lookup(
        left_df, materialize(matches_df.drop("_event")), [*keys, time_col]
    )
