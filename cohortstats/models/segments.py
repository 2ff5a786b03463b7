"""Segment rows with k-means clustering on features scaled to unit standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal, quote_identifier
from cohortstats.operators.frames import (
    aggregate,
    collect_at_most,
    with_columns,
    project,
)

MAX_ITERATIONS = 500

# The grid used to initialize centroids is sized to stay within this many cells.
MAX_GRID_CELLS = 200_000


@dataclass(frozen=True)
class Segmentation:
    """A k-means model: centroids in the original feature units and a scale factor per feature."""

    features: tuple[str, ...]
    scales: tuple[float, ...]
    centres: tuple[Sequence[float], ...]

    @property
    def distances(self) -> str:
        """SQL array expression for a row's squared distance to each centroid."""
        return array_of(self._distance(centroid) for centroid in self.centres)

    def assign(self, df: DataFrame, output_col: str = "segment_no") -> DataFrame:
        """Add the 1-based index of each row's nearest centroid."""
        nearest = "int(array_position(_distances, array_min(_distances)))"
        return with_columns(
            with_columns(df, _distances=self.distances), **{output_col: nearest}
        ).drop("_distances")

    def _distance(self, centroid: Sequence[float]) -> str:
        diffs = [
            f"({quote_identifier(name)} - {literal(coord)})"
            for name, coord in zip(self.features, centroid)
        ]
        return " + ".join(
            f"{d} * {d} * {literal(s * s)}" for d, s in zip(diffs, self.scales)
        )


def fit_segments(
    df: DataFrame,
    features: Sequence[str],
    count: int,
    start_from: str,
    tolerance: float = 0.02,
) -> Segmentation:
    """Run k-means until the fraction of rows that would be reassigned is at most ``tolerance``.

    ``df`` must be materialized and contain finite values. The ``start_from`` column defines up to
    ``count`` initial clusters. Each iteration of Lloyd's algorithm lowers the sum of squared
    distances, so the result is no worse than the initial clustering. An iteration is one
    aggregation over all rows; a warm start on a coarse grid keeps the iteration count low. All
    ``count`` segments are used if there are that many distinct points.
    """
    model = _initialize_centroids(df, features, count, start_from)
    if not model.centres:
        return replace(model, centres=([0.0] * len(features),))
    if len(model.centres) < count:
        count = len(project(df, features).distinct().take(count))
    prev_model = None
    for _ in range(MAX_ITERATIONS):
        while len(model.centres) < count:
            model = replace(
                model, centres=(*model.centres, _find_farthest_point(df, model))
            )
            prev_model = None
        assigned_df = (
            prev_model.assign(df, "_from")
            if prev_model
            else with_columns(df, _from="0")
        )
        transitions, sizes, sums = _totals(
            model.assign(assigned_df, "_to"), ["_from", "_to"], features
        )
        if (
            prev_model
            and sizes[transitions[:, 0] != transitions[:, 1]].sum()
            <= tolerance * sizes.sum()
        ):
            return prev_model
        prev_model = model
        model = replace(model, centres=_means(transitions[:, 1], sizes, sums))
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} passes")


def _initialize_centroids(
    df: DataFrame, features: Sequence[str], count: int, start_from: str
) -> Segmentation:
    """Scale the features and run k-means on grid cells, seeded with the ``start_from`` groups."""
    values = _cast_to_double(features)
    (stats,) = aggregate(
        df,
        [],
        size="count(*)",
        means=array_of(f"avg({v})" for v in values),
        scales=array_of(
            f"if(min({v}) < max({v}), 1 / stddev_pop({v}), 0D)" for v in values
        ),
    ).collect()
    model = Segmentation(tuple(features), tuple(stats.scales), centres=())
    if not stats.size:
        return model

    # Reserve two overflow bins per feature for values beyond three standard deviations.
    num_bins = int((MAX_GRID_CELLS / count) ** (1 / len(features))) - 2
    grid = {"_group": f"xxhash64({quote_identifier(start_from)})"}
    for i, (value, mean, scale) in enumerate(zip(values, stats.means, stats.scales)):
        z_score = f"({value} - {literal(mean)}) * {literal(scale)}"
        grid[f"_bin_{i}"] = (
            f"width_bucket({z_score}, -3, 3, {num_bins})" if num_bins > 0 else "0L"
        )
    cells, sizes, sums = _totals(with_columns(df, **grid), list(grid), features)
    segments = cells[:, 0]
    if len(np.unique(segments)) > count:
        raise ValueError(f"{start_from} has more than {count} values")
    for _ in range(MAX_ITERATIONS):
        diffs = (sums / sizes[:, None])[:, None] - np.array(
            _means(segments, sizes, sums)
        )
        prev_segments = segments
        segments = ((diffs * model.scales) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(prev_segments, segments):
            break
    return replace(model, centres=_means(segments, sizes, sums))


def _totals(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> list[np.ndarray]:
    """Collect each group's keys, row count and feature sums as three arrays sorted by key."""
    sums = array_of(f"sum({value})" for value in _cast_to_double(features))
    totals_df = aggregate(df, keys, size="count(*)", sums=sums)
    rows = sorted(collect_at_most(totals_df, MAX_GRID_CELLS, "cells"))
    return [
        np.array(column) for column in zip(*((r[:-2], r.size, r.sums) for r in rows))
    ]


def _means(
    segments: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> tuple[list[float], ...]:
    """Compute the centroid of each non-empty segment, in segment order."""
    masks = (segments == segment for segment in np.unique(segments))
    return tuple(
        (sums[mask].sum(axis=0) / sizes[mask].sum()).tolist() for mask in masks
    )


def _find_farthest_point(df: DataFrame, model: Segmentation) -> list[float]:
    point = array_of(_cast_to_double(model.features))
    farthest = f"max(struct(array_min({model.distances}), {point} AS point)).point"
    return aggregate(df, [], point=farthest).collect()[0].point


def _cast_to_double(features: Sequence[str]) -> list[str]:
    return [f"double({quote_identifier(feature)})" for feature in features]
