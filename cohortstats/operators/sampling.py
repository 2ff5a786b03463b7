"""Stratified random sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    over,
    quote_identifiers,
)
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

BUCKETS_PER_DRAW = 16


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, or all rows of a smaller group.

    Duplicate rows are returned once, with the number of sampled copies in ``draw_count``;
    ``group_size`` is the group's exact row count.

    Uses systematic sampling: each group's rows are ordered by a content hash and selected at even
    intervals from a random offset. Every row is equally likely to be selected, and the sample is
    independent of input partitioning and row order. Row counts per hash bucket identify the
    buckets that contain sampled rows, so only those buckets are sorted.
    """
    bucket_keys = [*keys, "_bucket"]
    hashed_df = with_columns(df, _hash=_seeded_hash(df.columns, seed))
    bucketed_df = with_columns(
        hashed_df, _bucket=f"pmod(_hash, {BUCKETS_PER_DRAW * sample_size})"
    )

    def build_draw_count_expr(offset: str, count: str) -> str:
        """Build SQL for how many of the ``count`` rows after the first ``offset`` are sampled."""
        num_draws = f"least({sample_size}, group_size)"
        start = f"pmod({_seeded_hash(keys, seed)}, group_size)"
        return (
            f"(({offset} + {count}) * {num_draws} + {start}) div group_size"
            f" - ({offset} * {num_draws} + {start}) div group_size"
        )

    buckets = with_columns(
        aggregate(bucketed_df, bucket_keys, _size="count(*)"),
        _before=f"sum(_size) {over(keys, '_bucket', CUMULATIVE_FRAME)} - _size",
        group_size=f"sum(_size) {over(keys, '_bucket', UNBOUNDED_FRAME)}",
    )
    sampled_buckets = materialize(
        buckets.filter(f"{build_draw_count_expr('_before', '_size')} > 0")
    )
    candidates = aggregate(
        join_group_lookup(bucketed_df, sampled_buckets, bucket_keys, "inner"),
        [*bucketed_df.columns, "_before", "group_size"],
        _copies="count(*)",
    )
    cumulative_window = over(
        bucket_keys,
        ", ".join(["_hash", *quote_identifiers(df.columns)]),
        CUMULATIVE_FRAME,
    )
    draw_counts = project(
        with_columns(
            candidates, _earlier=f"_before + sum(_copies) {cumulative_window} - _copies"
        ),
        [*df.columns, "group_size"],
        draw_count=build_draw_count_expr("_earlier", "_copies"),
    )
    return draw_counts.filter("draw_count > 0")


def _seeded_hash(columns: Sequence[str], seed: int) -> str:
    return f"xxhash64({', '.join([str(int(seed)), *quote_identifiers(columns)])})"
