"""Data skew handling: detect groups too large for one task and distribute them across many.

Plain aggregations do not need this, because Spark partially aggregates before the shuffle. Joins
and windows do, because they send all rows with the same key to one partition. A fixed-size sample
determines the partitioning. It never affects results, and every row is still processed.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import (
    quote_columns,
    literals,
    over,
    quote_identifier,
    quote_identifiers,
    named_struct,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    find_field,
    null_safe_join,
    project,
)

# The input is modeled as equal-sized logical splits: a few per task, or more if a split would
# otherwise exceed ROWS_PER_SPLIT. A group sampled at least SAMPLES_PER_SPLIT times spans about one
# split or more and is considered hot, so there are never more than MAX_SPLITS hot groups.
SPLITS_PER_TASK = 4
ROWS_PER_SPLIT = 10_000_000
MIN_SPLITS = 64
MAX_SPLITS = 65_536
SAMPLES_PER_SPLIT = 32
SAMPLE_SEED = 7

# Row counts are estimated from file sizes to avoid a scan. A bad estimate only affects the sample.
STORED_ROW_BYTES = 64

# Target rows per task when repartitioning non-hot groups, regardless of table size.
SHUFFLE_ROWS_PER_TASK = 500_000

# The default matches Spark's default for spark.sql.autoBroadcastJoinThreshold.
BROADCAST_THRESHOLD_KEY = "spark.cohortstats.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

# Spark reports roughly Long.MaxValue when the size of a source is unknown.
_UNKNOWN_BYTES = 2**62


@dataclass(frozen=True)
class Slices:
    """Contiguous value ranges of a numeric column, each holding about one split of rows.

    ``ties`` are values frequent enough to fill a split. Each gets a dedicated slice, as do
    null (the lowest slice) and NaN (the highest).
    """

    cuts: tuple[float, ...] = ()
    ties: tuple[float, ...] = ()

    @classmethod
    def from_sample(cls, values: Iterable[float | None]) -> "Slices":
        finite_values = sorted(
            v + 0.0 for v in values if v is not None and math.isfinite(v)
        )
        ties = [
            v
            for v, frequency in Counter(finite_values).items()
            if frequency >= SAMPLES_PER_SPLIT
        ]
        tie_upper_bounds = [math.nextafter(tie, math.inf) + 0.0 for tie in ties]
        boundaries = {*finite_values[::SAMPLES_PER_SPLIT], *ties, *tie_upper_bounds} - {
            math.inf
        }
        return cls(tuple(sorted(boundaries)), tuple(ties))

    @property
    def count(self) -> int:
        return len(self.cuts) + 3

    def assign(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``_slice``, a bucket index that is non-decreasing in ``column``."""
        boundaries = [-math.inf, *(self.cuts or [0.0]), math.inf]
        bucketizer = Bucketizer(
            splits=boundaries,
            inputCol="_number",
            outputCol="_slice",
            handleInvalid="keep",
        )
        # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
        bucketed_df = bucketizer.transform(
            with_columns(df, _number=f"double({quote_identifier(column)}) + 0D")
        )
        return with_columns(bucketed_df, _slice="coalesce(int(_slice), -1)").drop(
            "_number"
        )

    def is_tie(self, column: str) -> str:
        """Return a SQL predicate for rows where ``column`` falls in a single-value slice."""
        value_expr = f"double({quote_identifier(column)}) + 0D"
        return f"coalesce({value_expr} IN ({literals([math.nan, *self.ties])}), true)"


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of a table, identified by key hash. Falsy if there are none.

    ``table_rows`` is the table's total row count, estimated from the sample.
    """

    keys: tuple[str, ...]
    shares: Mapping[int, float] = field(default_factory=dict)
    slices: Slices = Slices()
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def condition(self) -> str:
        """SQL predicate for rows that belong to a hot group."""
        return (
            f"({_key_hash(self.keys)} IN ({literals(self.shares)}))"
            if self
            else "false"
        )

    @property
    def lane_count(self) -> str:
        """SQL expression for a group's salt count: its split count rounded up to a power of four."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, num_splits in self.shares.items():
            hashes_by_salt_count[4 ** math.ceil(math.log(num_splits, 4))].append(
                key_hash
            )
        when_clauses = " ".join(
            f"WHEN {_key_hash(self.keys)} IN ({literals(hashes)}) THEN {salt_count}"
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return f"CASE {when_clauses} ELSE 1 END"

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of hot groups and all remaining rows."""
        return df.filter(self.condition), df.filter(f"NOT {self.condition}")

    def gather_others(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-hot groups, repartitioned by the group keys.

        Subsequent aggregations and windows within those groups need no further shuffle. Each step
        holds the whole partition in memory at many times its shuffle size, so the partition count
        scales with the row count and is set explicitly to prevent AQE coalescing.
        """
        non_hot_df = self.split(df)[1]
        num_partitions = max(
            get_shuffle_parallelism(df),
            math.ceil(self.table_rows / SHUFFLE_ROWS_PER_TASK),
        )
        return (
            non_hot_df.repartition(num_partitions, *quote_columns(self.keys))
            if self.keys
            else non_hot_df
        )


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the number of partitions to use for a large shuffle in this session."""
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", shuffle_partitions
    )
    return max(int(initial_partitions), spark.sparkContext.defaultParallelism)


def get_source_size_bytes(df: DataFrame) -> int | None:
    """Return the total source file size of ``df``, or None if unknown. Does not trigger a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total source file size of ``df`` is below the broadcast threshold."""
    size_bytes = get_source_size_bytes(df)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return size_bytes is not None and size_bytes < threshold


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], sliced_by: str | None = None
) -> HotGroups:
    """Detect groups of about one split or more, and optionally compute ``sliced_by`` value ranges.

    Sampling scans the key columns, so pass a materialized table rather than the result of an
    expensive plan, and reuse the result in later steps with the same keys.
    """
    estimated_rows = (get_source_size_bytes(df) or 0) // STORED_ROW_BYTES
    num_splits = max(
        SPLITS_PER_TASK * get_shuffle_parallelism(df),
        estimated_rows // ROWS_PER_SPLIT,
        MIN_SPLITS,
    )
    sample_size = SAMPLES_PER_SPLIT * min(num_splits, MAX_SPLITS)
    value_expr = f"double({quote_identifier(sliced_by) if sliced_by else 'NULL'})"
    candidates = project(
        df, [], key=_key_hash(keys), value=value_expr, draw=f"rand({SAMPLE_SEED})"
    )
    sample = _bottom_k_sample(candidates, sample_size, estimated_rows)
    key_counts = Counter(sample["key"])
    splits_by_key = {
        key: n / SAMPLES_PER_SPLIT
        for key, n in key_counts.items()
        if n >= SAMPLES_PER_SPLIT
    }
    hot_values = (
        value
        for key, value in zip(sample["key"], sample["value"])
        if key in splits_by_key
    )
    return HotGroups(
        tuple(keys),
        splits_by_key,
        Slices.from_sample(hot_values),
        _estimate_row_count(sample["draw"]),
    )


def apply_grouped_aggregations(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``keys``.

    Non-hot groups run the whole chain after a single shuffle. Hot groups shuffle once per step,
    so Spark can partially aggregate their rows and distribute them by the finer-grained keys.
    """
    hot = find_hot_groups(df, keys)
    non_hot_result = transform(hot.gather_others(df))
    return (
        non_hot_result.unionByName(transform(df.filter(hot.condition)))
        if hot
        else non_hot_result
    )


def join_group_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per group, using null-safe key equality.

    The lookup may grow with the data, so it is broadcast only if its source files are small.
    Otherwise each hot group is salted and its lookup row is replicated for every salt value.
    The salt is derived from the input partition ID, so it is deterministic across task retries.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    hot = find_hot_groups(df, keys) if hot is None else hot
    if not hot:
        return null_safe_join(df, lookup_df, keys, how)
    # Equal join keys produce the same hash only if their data types match.
    key_casts = {
        key: f"CAST({quote_identifier(key)} AS {find_field(df, key).dataType.simpleString()})"
        for key in keys
    }
    salted_df = with_columns(df, _lane=f"pmod(spark_partition_id(), {hot.lane_count})")
    all_salts_expr = f"explode(sequence(0, {hot.lane_count} - 1))"
    replicated_df = with_columns(
        with_columns(lookup_df, **key_casts), _lane=all_salts_expr
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_lane"], how).drop("_lane")


def with_group_aggregates(
    df: DataFrame, hot: HotGroups, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to every row. Each must be a single call, such as ``max(x)``."""
    if not hot.keys:
        global_totals = aggregate(df, [], _totals=named_struct(**aggregates)).scalar()
        return (
            df.withColumn("_totals", global_totals)
            .select("*", "_totals.*")
            .drop("_totals")
        )
    if hot:
        return join_group_lookup(
            df, aggregate(df, hot.keys, **aggregates), hot.keys, hot=hot
        )
    return with_columns(
        df, **{name: f"{expr} {over(hot.keys)}" for name, expr in aggregates.items()}
    )


def _bottom_k_sample(df: DataFrame, k: int, estimated_rows: int) -> dict[str, list]:
    """Collect up to ``k`` rows with the lowest ``draw``. Resample if the estimate was far too high."""
    sample = (
        df.filter(f"draw * {estimated_rows} < {k}").orderBy("draw").limit(k).toArrow()
    )
    if estimated_rows > k > 4 * len(sample):
        return _bottom_k_sample(df, k, estimated_rows * len(sample) // (2 * k))
    return sample.to_pydict()


def _estimate_row_count(smallest_draws: Sequence[float]) -> int:
    """Estimate the row count n, given that the k-th smallest of n uniform draws is about k / n."""
    return (
        round((len(smallest_draws) - 1) / max(smallest_draws))
        if any(smallest_draws)
        else 0
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(quote_identifiers(keys))})" if keys else "0L"
