"""Streaming reports that update incrementally as records arrive.

Unless a job documents otherwise, read its output with ``VersionedTable(...).read()``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortstats.conventions import PERFECT_GPA, STANDARD_GROUPS
from cohortstats.functions.numbers import missing_count
from cohortstats.jobs.incremental import IncrementalStats
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.mean_split import level_totals, mean_split_from_totals
from cohortstats.operators.skew import HotGroups
from cohortstats.operators.statistics import moment_exprs
from cohortstats.streaming.runtime import (
    StreamConfig,
    deduplicate_stream,
    publish_changed_rows,
    publish_each_batch,
    validate_output_not_ahead,
    start,
)

LATE_AFTER_HOURS = 168


def start_school_stats(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain each school's row count and its GPA mean, dispersion, minimum and maximum.

    Each batch writes only the schools it updates. Read the result with ``KeyedTable(...).read()``.
    """
    totals = aggregate(
        records, ["school_id"], row_count="count(*)", **moment_exprs("gpa")
    )
    return publish_changed_rows(totals, ["school_id"], output, progress)


def start_group_stats(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain all seven GPA statistics for the standard groups, including exact median and mode.

    Read the result with ``IncrementalStats(...).report()``.
    """
    stats = IncrementalStats(
        records.sparkSession, output, STANDARD_GROUPS, "gpa", keep_reports=3
    )

    def refresh_stats(batch: DataFrame, batch_id: int) -> None:
        validate_output_not_ahead(
            output, max(stats.applied_batches, default=None), batch_id
        )
        stats.refresh(batch_id, batch)

    return start(
        records.sparkSession, records.writeStream.foreachBatch(refresh_stats), progress
    )


def start_weekly_rate(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the perfect-GPA rate per event-time week and going-out level.

    A late record updates the week of its ``recorded_at`` and is counted in ``late_count``.
    """
    records_with_week = with_columns(
        records.filter("recorded_at IS NOT NULL"),
        week_start="date_sub(date(recorded_at), weekday(date(recorded_at)))",
    )
    late_count_expr = (
        f"count_if(received_at > recorded_at + INTERVAL {LATE_AFTER_HOURS} HOURS)"
    )
    totals = aggregate(
        records_with_week,
        ["week_start", "goout"],
        **PERFECT_GPA.formulas,
        late_count=late_count_expr,
    )
    return publish_each_batch(totals, output, progress)


def start_age_split(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain a per-term GPA comparison of records above and below the term's mean age.

    The state holds only a few aggregates per term and age. When the mean changes, entire age
    groups are reclassified without rescanning any records.
    """

    def split_by_mean_age(age_totals: DataFrame) -> DataFrame:
        split_stats = mean_split_from_totals(
            age_totals, HotGroups(keys=("term",)), "gpa"
        )
        return split_stats.drop("level_rows").withColumnRenamed("split_mean", "avg_age")

    totals = level_totals(records, ["term"], "age", "gpa")
    return publish_each_batch(totals, output, progress, split_by_mean_age)


def start_quality_monitor(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain row, duplicate and missing-value counts and the GPA range per arrival date.

    Duplicates of a record share its ``received_at``, so a day's duplicate count is its row count
    minus the number of ids first seen that day.
    """
    row_metrics = project(
        records,
        [],
        received_on="date(received_at)",
        _gaps=missing_count(records.schema),
        _gpa="nanvl(gpa, NULL)",
    )
    record_ids = project(records, ["record_id"], received_on="date(received_at)")
    totals = aggregate(
        union_all([row_metrics, deduplicate_stream(record_ids, "record_id")]),
        ["received_on"],
        row_count="count(_gaps)",
        duplicate_count="count(_gaps) - count(record_id)",
        missing_cells="sum(_gaps)",
        min_gpa="min(_gpa)",
        max_gpa="max(_gpa)",
    )
    return publish_each_batch(totals, output, progress, large_state=True)
