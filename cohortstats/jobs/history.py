"""Record version history (SCD Type 2) for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.conventions import CORRECTED_COLUMNS
from cohortstats.operators.corrections import (
    IS_CURRENT,
    RECORD_ID,
    init_correction_metadata,
)
from cohortstats.operators.frames import project, union_all
from cohortstats.operators.ranking import with_group_row_number, top_row_per_group
from cohortstats.operators.skew import join_group_lookup, find_hot_groups
from cohortstats.sources.deltas import KeyedTable
from cohortstats.sources.workspace import scratch_scope, materialize

_KEY_COLUMNS = (RECORD_ID, "valid_from")
_ENTRY_COLUMNS = (*_KEY_COLUMNS, "correction_id", "withdrawn", *CORRECTED_COLUMNS)


class RecordHistory:
    """A persistent history table that supports out-of-order corrections.

    An update rewrites only the affected records. Withdrawals are stored as tombstones: they are
    not versions themselves, but they close the preceding version, which may arrive later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _KEY_COLUMNS)

    def start(self, records_df: DataFrame) -> None:
        """Write the deduplicated records as version 1, unless the history is already initialized."""
        if self._table.latest_version() is None:
            originals_df = init_correction_metadata(
                records_df.select(RECORD_ID, *CORRECTED_COLUMNS).distinct()
            )
            initial_df = project(
                _to_history_entries(originals_df),
                _ENTRY_COLUMNS,
                version_no="1L",
                valid_to="valid_from",
            )
            self._table.publish(initial_df)

    def update(self, corrections_df: DataFrame) -> None:
        """Idempotently upsert a batch of corrections into the history.

        For corrections with the same record and timestamp, the highest ``correction_id`` is kept.
        """
        with scratch_scope():
            affected_ids_df = materialize(corrections_df.select(RECORD_ID).distinct())
            existing_df = self._table.read(
                lambda df: join_group_lookup(
                    df, affected_ids_df, [RECORD_ID], "left_semi"
                )
            )
            combined_df = project(existing_df, _ENTRY_COLUMNS).unionByName(
                _to_history_entries(corrections_df)
            )
            self._table.publish(
                _add_version_columns(
                    materialize(
                        top_row_per_group(combined_df, _KEY_COLUMNS, ["correction_id"])
                    )
                )
            )

    def versions(self) -> DataFrame:
        """Return all versions, numbered from 1, with validity interval ``[valid_from, valid_to)``.

        A null bound means the interval is unbounded on that side.
        """
        columns = (RECORD_ID, "version_no", "valid_from", "valid_to", "correction_id")
        return (
            self._table.read().filter(IS_CURRENT).select(*columns, *CORRECTED_COLUMNS)
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each record that was valid at ``timestamp``."""
        timestamp_expr = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        return self.versions().filter(
            f"(valid_from > {timestamp_expr} OR valid_to <= {timestamp_expr}) IS NOT TRUE"
        )


def _to_history_entries(corrections_df: DataFrame) -> DataFrame:
    return project(
        corrections_df.withColumnRenamed("corrected_at", "valid_from"), _ENTRY_COLUMNS
    )


def _add_version_columns(entries_df: DataFrame) -> DataFrame:
    """Add ``valid_to`` and ``version_no``, splitting hot record IDs across tasks to limit skew."""
    hot_groups = find_hot_groups(entries_df, [RECORD_ID])
    order_by = [F.asc_nulls_first("valid_from")]
    numbered_df = materialize(
        with_group_row_number(entries_df, hot_groups, order_by, "_entry")
    )
    next_entries_df = project(
        numbered_df, [RECORD_ID], _entry="_entry - 1", valid_to="valid_from"
    )
    intervals_df = numbered_df.filter(IS_CURRENT).join(
        next_entries_df, [RECORD_ID, "_entry"], "left"
    )
    versions_df = with_group_row_number(
        intervals_df, hot_groups, order_by, "version_no"
    )
    return union_all([versions_df, numbered_df.filter(f"NOT ({IS_CURRENT})")]).drop(
        "_entry"
    )
