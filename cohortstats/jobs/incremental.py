"""Exact grouped statistics, updated incrementally without rescanning earlier batches."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortstats.functions.numbers import is_finite, weighted_covariance, weighted_mean
from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    quote_columns,
    literals,
    over,
    quote_identifier,
)
from cohortstats.operators.distribution import SummarySpec, summarize_runs, summarize
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
    union_all,
)
from cohortstats.operators.skew import join_group_lookup
from cohortstats.operators.statistics import statistic_columns
from cohortstats.sources.deltas import DeltaLog
from cohortstats.sources.filesystem import Location, OwnFolder, join_path
from cohortstats.sources.parquet_files import overwrite_parquet
from cohortstats.sources.workspace import scratch_scope, materialize

APPLIED_MARKER = "_APPLIED"

# Buckets must be consistent across batches, so they depend only on the value, using a log scale
# with this many buckets per power of two. Null, each infinity and NaN get dedicated buckets.
BUCKETS_PER_DOUBLING = 512
_BUCKET_EXPR = f"""
    CASE WHEN _value IS NULL THEN -2000000 WHEN isnan(_value) THEN 2000000 WHEN _value = 0 THEN 0
         WHEN NOT {is_finite("_value")} THEN int(sign(_value)) * 1999999
         ELSE int(sign(_value) * floor((log2(abs(double(_value))) + 1075) * {BUCKETS_PER_DOUBLING}))
    END
"""


class IncrementalStats:
    """Maintain seven summary statistics of one measure per group across all applied batches.

    Each batch appends its value counts to ``counts/``, sorted by bucket (``_slice``), and updates
    one row of ``totals/`` per group and bucket. The totals provide the moments and identify the few
    buckets that may contain a median or mode. Only those buckets are read from earlier counts.

    A batch is committed once its marker exists in ``applied/<batch>``; partial output from an
    interrupted refresh is overwritten. ``keep_reports`` limits how many of the reports written by
    this instance are retained. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        measure: str,
        keep_reports: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._by_slice = [*keys, "_slice"]
        self._measure = measure
        self._keep_reports = keep_reports
        self._own_reports: list[OwnFolder] = []
        self._counts = DeltaLog(
            spark, join_path(folder, "counts"), self._summed_by_slice
        )

    @cached_property
    def applied_batches(self) -> set[int]:
        """Committed batch numbers, listed from storage once and then updated by the writer."""
        return self._list_applied()

    def refresh(self, batch_no: int, batch_df: DataFrame) -> bool:
        """Apply a batch and write its report. Return False if ``batch_no`` was already applied."""
        if batch_no in self.applied_batches:
            return False
        version = len(self.applied_batches) + 1
        with scratch_scope():
            values_df = project(
                batch_df, self._keys, _value=quote_identifier(self._measure)
            )
            counts_df = aggregate(values_df, [*self._keys, "_value"], _rows="count(*)")
            bucketed_df = materialize(with_columns(counts_df, _slice=_BUCKET_EXPR))
            self._counts.add(bucketed_df, version)
            totals_df = overwrite_parquet(
                self._merged_totals(bucketed_df, version), self._totals(version)
            )
            self._write_report(
                batch_no, self._statistics(totals_df, self._counts.read(version))
            )
        Location(
            self._spark,
            join_path(self._folder, "applied", str(batch_no), APPLIED_MARKER),
        ).write_text("")
        self.applied_batches.add(batch_no)
        while self._keep_reports and len(self._own_reports) > self._keep_reports:
            self._own_reports.pop(0).remove()
        return True

    def report(self, batch_no: int | None = None) -> DataFrame:
        """Return the report as of ``batch_no``, defaulting to the highest applied batch number."""
        applied_batches = self._list_applied()
        batch_no = max(applied_batches, default=None) if batch_no is None else batch_no
        if batch_no not in applied_batches:
            raise FileNotFoundError(f"{self._folder} holds no report for such a batch")
        return self._spark.read.parquet(self._report(batch_no))

    def _summed_by_slice(self, counts_df: DataFrame) -> DataFrame:
        range_keys = ["_slice", "_value", *self._keys]
        partitioned_df = counts_df.repartitionByRange(*quote_columns(range_keys))
        return aggregate(
            partitioned_df, range_keys, _rows="sum(_rows)"
        ).sortWithinPartitions("_slice")

    def _merged_totals(self, counts_df: DataFrame, version: int) -> DataFrame:
        """Merge counts into per-bucket totals; ``_sure`` and ``_most`` bound the mode's frequency."""
        single_value_stats = {
            "_low": "_value",
            "_high": "_value",
            "_mean": "double(_value)",
            "_variance": "0D",
        }
        partials_df = project(
            counts_df,
            [*self._by_slice, "_rows"],
            **single_value_stats,
            _sure="_rows",
            _most="0L",
        )
        if version > 1:
            previous_df = self._spark.read.schema(partials_df.schema).parquet(
                self._totals(version - 1)
            )
            partials_df = partials_df.unionByName(previous_df)
        variance_of_means = (
            f"greatest({weighted_covariance('_mean', '_mean', '_rows')}, 0D)"
        )
        return aggregate(
            partials_df,
            self._by_slice,
            _rows="sum(_rows)",
            _low="min(_low)",
            _high="max(_high)",
            _mean=weighted_mean("_mean", "_rows"),
            _variance=f"{weighted_mean('_variance', '_rows')} + {variance_of_means}",
            _sure="if(min(_low) = max(_high), sum(_rows), max(_sure))",
            _most="max(_most) + max(if(_most = 0, _rows, 0))",
        )

    def _deciding_slices(self, totals_df: DataFrame) -> DataFrame:
        """Return median and mode candidate buckets, with adjacent non-candidates merged together."""
        keys = self._keys
        group_window = over(self._keys, "_slice", UNBOUNDED_FRAME)
        running_count = f"sum(_rows) {over(keys, '_slice', CUMULATIVE_FRAME)}"
        total_count = f"sum(_rows) {group_window}"
        contains_median = f"2 * ({running_count} - _rows) <= {total_count} AND {total_count} <= 2 * {running_count}"
        is_candidate = f"{contains_median} OR _most >= max(_sure) {group_window}"
        flagged_df = with_columns(
            totals_df.filter("_low IS NOT NULL"), _needed=is_candidate
        )
        segments_df = with_columns(
            flagged_df, _stretch=f"count_if(_needed) {over(keys, '_slice')}"
        )
        merged_df = aggregate(
            segments_df,
            [*keys, "_stretch", "_needed"],
            _slice="min(_slice)",
            _rows="sum(_rows)",
            _low="min(_low)",
            _sure="max(_sure)",
            _open="any(_needed AND _low < _high)",
        )
        return merged_df.drop("_stretch", "_needed")

    def _statistics(self, totals_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        keys = self._keys
        buckets_df = materialize(self._deciding_slices(totals_df))
        candidates_df = project(buckets_df.filter("_open"), self._by_slice)
        (bucket_ids,) = aggregate(
            candidates_df, [], numbers="collect_set(_slice)"
        ).first()
        pruned_df = counts_df.filter(f"_slice IN ({literals(bucket_ids or [None])})")
        candidate_counts_df = join_group_lookup(
            pruned_df, candidates_df, self._by_slice, "left_semi"
        )
        exact_counts_df = materialize(
            aggregate(
                candidate_counts_df,
                [*keys, "_value"],
                _rows="sum(_rows)",
                _sure="sum(_rows)",
            )
        )

        # Collapsing each remaining bucket to one representative value does not affect the median.
        collapsed_df = project(
            buckets_df.filter("NOT _open"), [*keys, "_rows", "_sure"], _value="_low"
        )
        values_df = union_all([exact_counts_df, collapsed_df])
        medians_df = summarize(
            values_df, keys, SummarySpec("_value", frequency="_rows")
        )
        modes_df = aggregate(values_df, keys, mode="min((-_sure, _value))._value")
        stats_df = summarize_runs(
            with_columns(totals_df, _hits="0L"), keys, SummarySpec("_value")
        ).drop("percentiles")
        for metric_df in (project(medians_df, [*keys, "percentiles"]), modes_df):
            stats_df = null_safe_join(stats_df, metric_df, keys, "left")
        return project(
            stats_df, [*keys, "row_count"], **statistic_columns(self._measure)
        )

    def _write_report(self, batch_no: int, report_df: DataFrame) -> None:
        location = Location(self._spark, self._report(batch_no))
        if not location.exists():
            self._own_reports.append(location.make_folder())
        report_df.write.parquet(self._report(batch_no), mode="overwrite")

    def _list_applied(self) -> set[int]:
        markers = Location(
            self._spark, join_path(self._folder, "applied", "*", APPLIED_MARKER)
        )
        return {int(name) for name in markers.parents_of_matches()}

    def _totals(self, version: int) -> str:
        """Return one of two alternating totals paths, so a refresh never overwrites its input."""
        return join_path(self._folder, "totals", "odd" if version % 2 else "even")

    def _report(self, batch_no: int) -> str:
        return join_path(self._folder, "report", str(batch_no))
