"""Incrementally update the going-out report from a stream of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortstats.conventions import PERFECT_GPA
from cohortstats.functions.numbers import is_finite, percentage
from cohortstats.functions.sql import literals
from cohortstats.operators.corrections import (
    IS_CURRENT,
    PRECEDENCE,
    RECORD_ID,
    init_correction_metadata,
)
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.sources.deltas import DeltaLog
from cohortstats.sources.filesystem import join_path
from cohortstats.sources.parquet_files import overwrite_parquet
from cohortstats.sources.versions import VersionedTable
from cohortstats.sources.workspace import scratch_scope, materialize
from cohortstats.streaming.runtime import StreamConfig, start

REPORT_COLUMNS = (
    "goout",
    "total_count",
    "perfect_gpa_count",
    "perfect_gpa_percentage",
    "avg_gpa",
)

NUM_BUCKETS = 16_384

# Per-record state. The precedence fields come first, so max() selects the current state.
_STATE_STRUCT = f"struct({', '.join(PRECEDENCE)}, withdrawn, goout, gpa)"

# Each record's contribution to its level's totals. Infinity and NaN cannot be retracted from a sum,
# and very large values would cause precision loss, so these are all aggregated separately.
_IS_SMALL_MAGNITUDE = "abs(gpa) <= 1e6"
_IS_LARGE_MAGNITUDE = f"NOT {_IS_SMALL_MAGNITUDE} AND {is_finite('gpa')}"
_CONTRIBUTIONS = {
    "total_count": "1L",
    "perfect_gpa_count": f"if({PERFECT_GPA.condition}, 1L, 0L)",
    "gpa_count": "if(gpa IS NULL, 0L, 1L)",
    "plain_sum": f"if({_IS_SMALL_MAGNITUDE}, gpa, 0D)",
    "huge_count": f"if({_IS_LARGE_MAGNITUDE}, 1L, 0L)",
    "huge_sum": f"if({_IS_LARGE_MAGNITUDE}, gpa, 0D)",
    "upward_count": "if(gpa IN (double('inf'), double('nan')), 1L, 0L)",
    "downward_count": "if(gpa IN (double('-inf'), double('nan')), 1L, 0L)",
}
_GPA_SUM = """
    plain_sum + huge_sum
    + if(upward_count > 0, double('inf'), 0D) + if(downward_count > 0, double('-inf'), 0D)
"""


class CorrectedRate:
    """Maintain record count, perfect-GPA rate and mean GPA per going-out level under corrections.

    ``seed/`` holds the initial state of each record, and ``ledger/`` holds later state changes.
    Both are sorted by a hash bucket of ``record_id``, so Parquet scans can skip buckets that a
    batch does not touch. Each batch retracts its records' previous contributions and adds the new
    ones. ``report/`` holds the totals after each batch. A batch replayed after a restart starts
    from the same prior state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._seed = join_path(folder, "seed")
        self._ledger = DeltaLog(spark, join_path(folder, "ledger"), _latest_by_bucket)
        self._totals = VersionedTable(spark, join_path(folder, "report"))

    def seed(self, records: DataFrame) -> None:
        """Initialize the report from ``records``, deduplicated by id, unless it already exists."""
        if self._totals.latest_version() is None:
            initial_states = _reduce_to_record_states(
                init_correction_metadata(records.select(RECORD_ID, "goout", "gpa"))
            )
            states = overwrite_parquet(_latest_by_bucket(initial_states), self._seed)
            self._publish([_signed_contributions(states, "state", 1)], 0)

    def start(self, corrections: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Apply a stream of corrections, publishing the report after each batch."""
        return start(
            self._spark, corrections.writeStream.foreachBatch(self.apply), config
        )

    def apply(self, corrections: DataFrame, batch_id: int) -> None:
        """Apply one batch. Batch ids start at 0, and replaying the latest batch is a no-op."""
        version = batch_id + 1
        latest_version = self._totals.latest_version()
        if latest_version == version:
            return
        if latest_version != version - 1:
            raise RuntimeError(
                f"batch {batch_id} does not follow report version {latest_version}"
            )
        with scratch_scope():
            changes = materialize(
                self._changes(
                    materialize(_reduce_to_record_states(corrections)),
                    earlier_batches=batch_id,
                )
            )
            self._ledger.add(changes.drop("former"), version)
            additions = _signed_contributions(changes, "state", 1)
            retractions = _signed_contributions(changes, "former", -1)
            self._publish(
                [self._totals.read(latest_version), additions, retractions], version
            )

    def report(self) -> DataFrame:
        """Return the latest report, with one row per going-out level that still has records."""
        return self._totals.read().select(*REPORT_COLUMNS)

    def _changes(self, incoming_states: DataFrame, earlier_batches: int) -> DataFrame:
        """Return the new (``state``) and previous (``former``) state of each changed record."""
        history = self._spark.read.schema(incoming_states.schema).parquet(self._seed)
        if earlier_batches:
            history = history.unionByName(self._ledger.read(earlier_batches))
        (buckets,) = aggregate(
            incoming_states, [], buckets="collect_set(bucket)"
        ).first()
        pruned_history = history.filter(f"bucket IN ({literals(buckets or [None])})")
        existing_states = pruned_history.join(
            incoming_states.select(RECORD_ID).distinct(), RECORD_ID, "left_semi"
        )
        merged_states = aggregate(
            union_all([with_columns(existing_states, former="state"), incoming_states]),
            ["bucket", RECORD_ID],
            state="max(state)",
            former="max(former)",
        )
        return merged_states.filter("NOT state.correction_id <=> former.correction_id")

    def _publish(self, contributions: list[DataFrame], version: int) -> None:
        sum_exprs = {name: f"sum({name})" for name in _CONTRIBUTIONS}
        sum_exprs["huge_sum"] = "if(sum(huge_count) > 0, sum(huge_sum), 0D)"
        totals = aggregate(union_all(contributions), ["goout"], **sum_exprs).filter(
            "total_count > 0"
        )
        report = with_columns(
            totals,
            perfect_gpa_percentage=percentage("perfect_gpa_count", "total_count"),
            avg_gpa=f"try_divide({_GPA_SUM}, gpa_count)",
        )
        self._totals.publish(report, version)


def _reduce_to_record_states(df: DataFrame) -> DataFrame:
    """Return each record's latest state and ``bucket``, pre-aggregating before the shuffle."""
    latest_states = aggregate(df, [RECORD_ID], state=f"max({_STATE_STRUCT})")
    return with_columns(
        latest_states, bucket=f"int(pmod(xxhash64({RECORD_ID}), {NUM_BUCKETS}))"
    )


def _latest_by_bucket(states: DataFrame) -> DataFrame:
    partitioned_states = states.repartitionByRange("bucket", RECORD_ID)
    latest_states = aggregate(
        partitioned_states, ["bucket", RECORD_ID], state="max(state)"
    )
    return latest_states.sortWithinPartitions("bucket")


def _signed_contributions(states: DataFrame, state_col: str, sign: int) -> DataFrame:
    active_states = (
        states.filter(f"{state_col} IS NOT NULL")
        .select(f"{state_col}.*")
        .filter(IS_CURRENT)
    )
    return project(
        active_states,
        ["goout"],
        **{name: f"{sign} * {expr}" for name, expr in _CONTRIBUTIONS.items()},
    )
