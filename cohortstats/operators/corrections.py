"""Apply a feed of corrections to records.

A correction either supplies all new values for a ``record_id`` or withdraws the record. Conflicts
are resolved by the latest ``corrected_at``, then the highest ``correction_id``, so merging is
idempotent and independent of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.operators.distribution import SummarySpec, summarize
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.ranking import top_row_per_group
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

RECORD_ID = "record_id"
PRECEDENCE = ("corrected_at", "correction_id")
CORRECTION_METADATA_COLUMNS = ("correction_id", "corrected_at", "withdrawn")
IS_CURRENT = "withdrawn IS NOT TRUE"


def winning_corrections(corrections: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the latest correction for each record, with the given value columns."""
    feed_df = project(corrections, [RECORD_ID, *values, *CORRECTION_METADATA_COLUMNS])
    return top_row_per_group(feed_df, [RECORD_ID], PRECEDENCE)


def init_correction_metadata(records_df: DataFrame) -> DataFrame:
    """Add the initial metadata columns for ``merge_corrections``. Expects one row per record ID."""
    return with_columns(
        records_df,
        correction_id="bigint(NULL)",
        corrected_at="CAST(NULL AS timestamp_ntz)",
        withdrawn="false",
    )


def merge_corrections(
    target_df: DataFrame, corrections: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Upsert corrections into ``target_df``, updating ``values`` and inserting new records.

    Withdrawn records are kept as tombstones and each row stores its correction metadata, so a
    late-arriving older correction has no effect. Other columns are unchanged.
    """
    candidates_df = union_all(
        [target_df.filter("correction_id IS NOT NULL"), corrections]
    )
    latest_df = winning_corrections(candidates_df, values)
    passthrough_cols = [
        column for column in target_df.columns if column not in latest_df.columns
    ]
    if passthrough_cols:
        latest_df = latest_df.join(
            project(target_df, [RECORD_ID, *passthrough_cols]), RECORD_ID, "left"
        )
    corrected_ids_df = corrections.select(RECORD_ID).distinct()
    unchanged_df = target_df.filter("correction_id IS NULL").join(
        corrected_ids_df, RECORD_ID, "left_anti"
    )
    return unchanged_df.unionByName(latest_df)


def correction_impact(
    records_df: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str],
    measure: str,
    target: float,
) -> DataFrame:
    """Compute metrics before and after the corrections for each group with a corrected record.

    Duplicate records are counted once. Returns ``count``, ``target`` (records with the target
    value), ``avg`` and the exact ``median``, each suffixed with ``_before`` and ``_after``. Records
    are filtered to the affected groups first, so the aggregation cost scales with those groups.
    """
    values = [*keys, measure]
    latest_df = materialize(winning_corrections(corrections, values))
    corrected_ids_df = project(latest_df, [RECORD_ID], _named="true")
    upserts_df = project(
        latest_df.filter(IS_CURRENT), values, _old="false", _new="true"
    )
    superseded_df = join_group_lookup(
        project(records_df, [RECORD_ID, *keys]),
        corrected_ids_df,
        [RECORD_ID],
        "left_semi",
    )
    affected_keys_df = materialize(
        project(union_all([superseded_df, upserts_df]), keys).distinct()
    )
    group_records_df = join_group_lookup(
        project(records_df, [RECORD_ID, *values]), affected_keys_df, keys, "left_semi"
    ).distinct()
    before_df = group_records_df.join(corrected_ids_df, RECORD_ID, "left")
    versions_df = project(
        before_df, values, _old="true", _new="_named IS NULL"
    ).unionByName(upserts_df)
    snapshots_df = with_columns(
        materialize(versions_df),
        _after="explode(if(_old AND _new, array(false, true), array(_new)))",
    )
    stats_df = summarize(
        snapshots_df, [*keys, "_after"], SummarySpec(measure, target=target)
    )
    metric_templates = {
        "count": "coalesce(max(row_count) {only}, 0)",
        "target": "coalesce(max(target_count) {only}, 0)",
        "avg": "max(`avg`) {only}",
        "median": "max(percentiles[0]) {only}",
    }
    snapshot_filters = {
        "before": "FILTER (WHERE NOT _after)",
        "after": "FILTER (WHERE _after)",
    }
    return aggregate(
        stats_df,
        keys,
        **{
            f"{name}_{suffix}": template.format(only=filter_clause)
            for name, template in metric_templates.items()
            for suffix, filter_clause in snapshot_filters.items()
        },
    )
