"""Compare exact statistics against brute force, with and without slicing skewed groups."""

import random
from collections import defaultdict
from statistics import fmean, multimode, pstdev, pvariance
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortstats.operators.distribution import SummarySpec, summarize
from cohortstats.operators.frequencies import group_all_modes, group_mode
from cohortstats.operators.outliers import sigma_clipped_stats
from cohortstats.operators.statistics import group_stats
from tests.support import assert_same_rows, create_dataframe

PERCENTILES = (0, 0.5, 33, 50, 99, 100)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def brute_force_summary(rows, target):
    for key, all_values in group_by_key(rows).items():
        values = [value for value in all_values if value is not None]
        counts = (key, len(all_values), len(values), values.count(target))
        if not values:
            yield (*counts, *[None] * 5, [None] * len(PERCENTILES), None)
            continue
        moments = (fmean(values), pstdev(values), pvariance(values))
        percentiles = np.percentile(values, PERCENTILES).tolist()
        mode = min(multimode(values))
        yield (*counts, *moments, max(values), min(values), percentiles, mode)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**16),
    sizes=st.lists(st.integers(1, 700), min_size=2, max_size=5),
    digits=st.sampled_from([0, 2, 12]),
)
def test_sliced_summary_matches_brute_force(spark_at_scale, seed, sizes, digits):
    rng = random.Random(seed)
    rows = [
        (key or None, rng.choice([None, *[round(rng.gauss(key, 2), digits)] * 9]))
        for key, size in enumerate(sizes)
        for _ in range(size)
    ]
    df = create_dataframe(spark_at_scale, rows, "k int, v double").repartition(3)
    result = summarize(df, ["k"], SummarySpec("v", PERCENTILES, mode=True, target=1.0))
    assert_same_rows(result, brute_force_summary(rows, 1.0))


def test_median_interpolates_across_distant_slices(any_spark):
    rows = [("a", float(v)) for v in [*range(64), *range(10_000, 10_064)]]
    (stats,) = group_stats(
        create_dataframe(any_spark, rows, "k string, v double"), ["k"], "v"
    ).collect()
    assert (stats.median_v, stats.mode_v) == ((63 + 10_000) / 2, 0.0)


def test_variance_is_numerically_stable(any_spark):
    values = [1e9 + step / 8 for step in range(500)]
    rows = [("wide", value) for value in values] + [("constant", 0.1)] * 99
    stats = group_stats(
        create_dataframe(any_spark, rows, "k string, v double"), ["k"], "v"
    ).collect()
    variances = {row.k: row.var_v for row in stats}
    assert variances == {"wide": pytest.approx(pvariance(values)), "constant": 0.0}


@pytest.mark.parametrize("count", [0, 201])
def test_global_aggregation_returns_one_row(any_spark, count):
    df = create_dataframe(any_spark, [(value,) for value in range(count)], "v int")
    result = summarize(df, [], SummarySpec("v")).selectExpr(
        "row_count", "percentiles[0]"
    )
    assert_same_rows(result, [(count, 100.0 if count else None)])


def test_supports_decimals_and_special_characters_in_column_names(any_spark):
    rows = [("x", Decimal(value) / 4) for value in range(81)]
    df = create_dataframe(any_spark, rows, "k string, v decimal(6,2)").toDF(
        "a `key`", "G.P.A."
    )
    (stats,) = group_stats(df, ["a `key`"], "G.P.A.").collect()
    assert (stats["a `key`"], stats["median_G.P.A."], stats["max_G.P.A."]) == (
        "x",
        10.0,
        20,
    )


def test_mode_counts_nulls_only_if_enabled_and_prefers_non_null_on_ties(spark):
    rows = [("wins", None), ("wins", None), ("wins", 2.0), ("tie", None), ("tie", 3.0)]
    df = create_dataframe(spark, [*rows, ("no", None)], "k string, v double")
    for count_nulls, expected_mode in [(False, 2.0), (True, None)]:
        expected = [("wins", expected_mode), ("tie", 3.0), ("no", None)]
        assert_same_rows(group_mode(df, ["k"], "v", count_nulls), expected)
        assert_same_rows(
            group_stats(df, ["k"], "v", count_nulls).select("k", "mode_v"), expected
        )


def test_all_values_are_modes_in_skewed_group_of_distinct_values(any_spark):
    df = create_dataframe(
        any_spark, [(None, value) for value in range(300)], "k int, v int"
    )
    assert_same_rows(
        group_all_modes(df, ["k"], "v"), [(None, value, 1) for value in range(300)]
    )


def test_rejects_non_numeric_measures_and_out_of_range_percentiles(spark):
    with pytest.raises(ValueError, match="not numbers"):
        group_stats(create_dataframe(spark, [], "k int, v string"), ["k"], "v")
    with pytest.raises(ValueError, match="0 to 100"):
        SummarySpec("v", percents=[101])


def test_multi_pass_sigma_clipping_matches_brute_force(any_spark):
    rng = random.Random(1)
    rows = [(1, rng.gauss(3, 0.4)) for _ in range(400)] + [
        (1, 10.0**n) for n in (2, 5, 9, 14)
    ]
    rows += [(None, 0.1)] * 50 + [(None, 5.0), (2, 1.0)]
    expected = []
    for key, values in group_by_key(rows).items():
        retained, passes = values, 0
        while True:
            mean, stddev = fmean(retained), pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        expected.append(
            (
                key,
                len(values),
                len(retained),
                passes,
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        )
    assert max(row[3] for row in expected) >= 4
    result = sigma_clipped_stats(
        create_dataframe(any_spark, rows, "k int, v double"), ["k"], "v"
    )
    assert_same_rows(result, expected)
