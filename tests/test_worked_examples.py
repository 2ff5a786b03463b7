"""Tests for operators against hand-computed results, covering ties, nulls and boundary values."""

import math

import pytest

from cohortstats.functions.arrays import array_median, array_mode
from cohortstats.operators import duplicates, factors, frequencies, periods, statistics
from cohortstats.operators.as_of import as_of_join, find_hot_keys
from cohortstats.operators.cohorts import compute_threshold_funnel
from cohortstats.operators.corrections import correction_impact
from cohortstats.operators.distribution import SummarySpec
from cohortstats.operators.mean_split import recursive_split
from cohortstats.operators.outliers import find_mad_outliers
from cohortstats.operators.profiling import text_domains
from cohortstats.operators.rates import Target
from cohortstats.operators.thresholds import at_least, at_most
from tests.support import assert_same_rows, create_dataframe

TOP_TARGET = Target("v", 4.0, "top")
KEY_VALUE_SCHEMA = "k string, v double"


def test_factor_effects_skip_rows_with_null_level_or_value(spark):
    rows = [("a", 4.0), ("a", 4.0), ("b", 0.0), ("b", 2.0), (None, 1.0), ("b", None)]
    effects_df = factors.factor_effects(
        create_dataframe(spark, rows, KEY_VALUE_SCHEMA), ["k"], TOP_TARGET
    )
    assert_same_rows(effects_df, [("k", 4, 2, 0.5, 2.25 / 2.75, 4.0)])


def test_rates_by_factor_keep_null_level_and_count_null_values(spark):
    rows = [("a", 4.0), ("a", None), (None, 4.0000001), (None, 3.0)]
    rates_df = factors.target_rate_by_factor(
        create_dataframe(spark, rows, KEY_VALUE_SCHEMA), ["k"], TOP_TARGET
    )
    assert_same_rows(
        rates_df, [("k", "a", 2, 1, 50.0, 2.0), ("k", None, 2, 0, 0.0, 0.0)]
    )


def test_drift_compares_with_previous_observed_period(spark):
    rows = [
        (1, 1.0),
        (1, 2.0),
        (5, 2.0),
        (5, 2.0),
        (5, math.nan),
        (9, None),
        (None, 7.0),
    ]
    drift_df = periods.distribution_drift(
        create_dataframe(spark, rows, "t int, v double"), "t", ["v"]
    )
    assert_same_rows(
        drift_df, [(5, "v", 1, 2, 2, 2.0, 1.5, 0.5), (9, "v", 5, 0, 2, None, 2.0, None)]
    )


def test_drift_supports_large_number_of_periods(spark):
    df = spark.range(10_001).selectExpr("2 * id AS t", "double(id DIV 2) AS v")
    drift_df = periods.distribution_drift(df, "t", ["v"]).select(
        "t", "previous_t", "max_share_gap"
    )
    assert_same_rows(
        drift_df, [(2 * i, 2 * i - 2, 1.0 - i % 2) for i in range(1, 10_001)]
    )


def test_compare_samples_aggregates_ties_and_applies_weights(spark):
    rows = [("x", 1.0, 3, 0), ("x", 1.0, 0, 1), ("x", 3.0, 1, 1), ("y", 1.0, 2, 0)]
    df = create_dataframe(spark, rows, "k string, v double, a long, b long")
    comparison_df = statistics.compare_samples(df, ["k"], "v", "a", "b")
    assert_same_rows(
        comparison_df, [("x", 4, 2, 1.5, 2.0, 0.25), ("y", 2, 0, 1.0, None, None)]
    )


def test_period_pairs_skip_nulls_and_use_highest_id_per_period(spark):
    rows = [
        (1, 1, 1, 1.0),
        (1, 1, 2, 2.0),
        (1, 2, 3, None),
        (1, 4, 4, 3.0),
        (2, 1, 5, 9.0),
    ]
    df = create_dataframe(spark, rows, "who int, t int, id int, v double")
    assert_same_rows(
        periods.pair_consecutive_periods(df, "who", "t", "id", ["v"]),
        [(1, 1, 2.0, 3.0)],
    )


def test_rollup_counts_distinct_per_level_and_separates_null_keys_from_totals(spark):
    rows = [
        ("n", 1, 1.0),
        ("n", 1, 2.0),
        (None, 1, 6.0),
        (None, None, None),
        (None, 2, 8.0),
    ]
    df = create_dataframe(spark, rows, "k string, who int, v double")
    rollup_df = statistics.rollup_stats(
        df, {"key": ["k"], "all": []}, SummarySpec("v"), "who"
    )
    assert_same_rows(
        rollup_df.selectExpr(
            "level_name", "k", "row_count", "distinct_count", "percentiles[0]"
        ),
        [("key", "n", 2, 1, 1.5), ("key", None, 3, 2, 7.0), ("all", None, 5, 2, 4.0)],
    )


def test_overall_mode_can_differ_from_all_group_modes(spark):
    rows = [("a", 1.0), ("a", 3.0), (None, 2.0), (None, 3.0)]
    stats_df = statistics.all_groupings_stats(
        create_dataframe(spark, rows, KEY_VALUE_SCHEMA), ["k"], "v"
    )
    assert_same_rows(
        stats_df.select("grouped_by", "k", "median_v", "mode_v"),
        [("k", "a", 2.0, 1.0), ("k", None, 2.5, 2.0), ("all", None, 2.5, 3.0)],
    )


def test_missing_values_are_skipped_per_measure(spark):
    df = create_dataframe(
        spark,
        [(0, 1, math.nan), (0, 3, None), (0, None, None)],
        "k int, a int, b double",
    )
    stats_df = statistics.multi_measure_stats(df, ["k"], ["a", "b"])
    expected = [
        (0, "a", 2, 2.0, 1.0, 1.0, 3.0, 1.0, 2.0, 1.0),
        (0, "b", 0, *[None] * 7),
    ]
    assert_same_rows(stats_df, expected)


def test_correction_impact_includes_old_and_new_groups(spark):
    records = [
        (1, "a", 4.0),
        (1, "a", 4.0),
        (2, "a", 1.0),
        (3, "a", 2.0),
        (4, "untouched", 2.0),
    ]
    corrections = [
        (1, "c", 0.0, 1, 9, False),
        (1, "b", 3.0, 2, 9, None),
        (3, "d", 4.0, 3, 1, True),
    ]
    metadata_schema = "correction_id int, corrected_at int, withdrawn boolean"
    impact_df = correction_impact(
        create_dataframe(spark, records, f"record_id int, {KEY_VALUE_SCHEMA}"),
        create_dataframe(
            spark, corrections, f"record_id int, {KEY_VALUE_SCHEMA}, {metadata_schema}"
        ),
        ["k"],
        "v",
        4.0,
    )
    expected = [
        ("a", 3, 1, 1, 0, 7 / 3, 1.0, 2.0, 1.0),
        ("b", 0, 1, 0, 0, None, 3.0, None, 3.0),
    ]
    assert_same_rows(impact_df, expected)


def test_outliers_exceed_three_scaled_mads_in_groups_with_nonzero_mad(spark):
    dispersed_rows = [
        ("a", v) for v in (-4.4, -1.0, -0.5, 0.0, 0.5, 1.0, 4.5, 4.5, math.inf, None)
    ]
    rows = [(0, *row) for row in dispersed_rows] + [
        (n, "flat", 1.0 if n else 99.0) for n in range(5)
    ]
    outliers_df = find_mad_outliers(
        create_dataframe(spark, rows, f"id int, {KEY_VALUE_SCHEMA}"), ["k"], "v"
    )
    assert_same_rows(outliers_df, [(0, "a", 4.5, 0.0, 1.0)])


def test_histogram_includes_empty_bins_and_skips_nulls(spark):
    df = create_dataframe(
        spark, [("a", v) for v in (0.0, 0.99, 0.5, 2.0, None)], KEY_VALUE_SCHEMA
    )
    bins_df = frequencies.histogram(df, ["k"], "floor(v)", range(3))
    expected = [
        ("a", 0, 3, 75.0, 75.0),
        ("a", 1, 0, 0.0, 75.0),
        ("a", 2, 1, 25.0, 100.0),
    ]
    assert_same_rows(bins_df, expected)


def test_rows_equal_to_mean_are_excluded_from_both_bands(spark):
    rows = [(1.0, 10.0), (3.0, None), (5.0, 20.0), (11.0, 30.0), (None, 99.0)]
    bands_df = recursive_split(
        create_dataframe(spark, rows, "x double, v double"), "x", "v", depth=2
    )
    expected = [("r", 4, 5.0, 20.0), ("ra", 1, 11.0, 30.0), ("rb", 2, 2.0, 10.0)]
    assert_same_rows(
        bands_df, [*expected, ("rba", 1, 3.0, None), ("rbb", 1, 1.0, 10.0)]
    )


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(spark):
    labels = [("ab",), ("ab",), (" AB",), ("cd",), ("Cd",), ("alone",), (None,)]
    variants_df = duplicates.find_spelling_variants(
        text_domains(create_dataframe(spark, labels, "k string"))
    )
    expected = [("ab", "ab"), (" AB", "ab"), ("cd", "Cd"), ("Cd", "Cd")]
    assert_same_rows(variants_df.select("spelling", "usual_spelling"), expected)


def test_exact_duplicates_and_null_keys_are_not_conflicts(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (2, "a", None), (3, "b", 1.0), (3, "b", 1.0)]
    df = create_dataframe(
        spark, [*rows, (4, None, 1.0), (5, None, 2.0)], f"id int, {KEY_VALUE_SCHEMA}"
    )
    conflicts_df = duplicates.find_conflicting_keys(df, ["k"], "id", "v")
    assert_same_rows(conflicts_df, [("a", 2, 3, 2, 1.0, 1.0)])


def test_duplicate_detection_compares_full_rows_on_hash_collision(spark):
    rows = [(1.0, None), (None, 1.0), (math.nan, 0.0), (math.nan, -0.0)]
    duplicates_df = duplicates.find_duplicate_rows(
        create_dataframe(spark, rows, "a double, b double")
    )
    assert_same_rows(duplicates_df, [(math.nan, 0.0)])


def test_funnel_uses_inclusive_bounds_and_counts_nulls_separately(spark):
    rows = [(0, 3, 0.8), (0, 3, None), (0, 4, 0.9), (0, 2, 0.1), (0, None, 0.2)]
    df = create_dataframe(spark, rows, "k int, x int, v double")
    funnel_df = compute_threshold_funnel(
        df, ["k"], [at_least("x", 3), at_most("v", 0.8)], "v"
    )
    assert_same_rows(
        funnel_df, [(0, 1, 5, 1, 1, 3, 3, 0.85), (0, 2, 3, 1, 1, 1, 3, 0.8)]
    )


def test_frequency_rank_breaks_ties_by_ascending_value_with_nulls_last(spark):
    df = create_dataframe(
        spark, [("a", v) for v in (None, 2.0, 1.0, 9.0, 9.0)], KEY_VALUE_SCHEMA
    )
    expected = [("a", 9.0, 2, 1), ("a", 1.0, 1, 2), ("a", 2.0, 1, 3), ("a", None, 1, 4)]
    assert_same_rows(frequencies.frequency_rank(df, ["k"], "v"), expected)


def test_pagination_splits_ties_and_excludes_nulls(spark):
    df = create_dataframe(
        spark,
        [("a", 2.0), ("a", 1.0), ("a", 2.0), ("a", None), ("b", None)],
        KEY_VALUE_SCHEMA,
    )
    pages_df = frequencies.collect_paginated_lists(df, ["k"], "v", page_size=2)
    assert_same_rows(pages_df, [("a", 1, [1.0, 2.0]), ("a", 2, [2.0])])


@pytest.mark.parametrize(
    ("values", "median", "mode"),
    [
        ([3.0, None, 1.0, 3.0, 1.0], 2.0, (1.0, 2)),
        ([math.nan, 5.0, 2.0], 5.0, (2.0, 1)),
        ([None], None, (None, 0)),
        (None, None, (None, 0)),
    ],
)
def test_array_median_and_mode(spark, values, median, mode):
    df = create_dataframe(spark, [(values,)], "a array<double>")
    assert_same_rows(
        df.selectExpr(array_median("a"), array_mode("a")), [(median, mode)]
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_as_of_join_matches_latest_event_per_key_at_or_before_row_time(
    any_spark, copies
):
    events = [("a", 2, "x"), ("a", 5, None), ("b", None, "y"), (None, 1, "z")]
    expected = [
        ("a", 1, None, None),
        ("a", 2, 2, "x"),
        ("a", 9, 5, None),
        ("b", 9, None, None),
    ]
    expected += [
        (None, 9, None, None),
        ("a", None, None, None),
        *[("a", 4, 2, "x")] * copies,
    ]
    left_df = create_dataframe(
        any_spark, [row[:2] for row in expected], "k string, t int"
    )
    events_df = create_dataframe(any_spark, events, "k string, at int, answer string")
    hot_keys = find_hot_keys(left_df, events_df, ["k"])
    assert bool(hot_keys) == (copies > 1)
    assert_same_rows(as_of_join(left_df, events_df, hot_keys, "t", "at"), expected)
