"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from cohortstats.operators.cohorts import evaluate_threshold_sets
from cohortstats.operators.statistics import group_stats
from cohortstats.operators.thresholds import at_least
from cohortstats.plans import discover_analyses
from cohortstats.sources.tables import load_records


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, sample_tables, explained):
    return lambda name: explained(discover_analyses()[name](spark, sample_tables))


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_threshold_filters_are_pushed_down_without_shuffle(plan_of):
    plan = plan_of("threshold_range_filter")
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "GreaterThanOrEqual(goout,3)" in pushed_filters
        and "LessThanOrEqual(age,17)" in pushed_filters
    )
    assert "LessThanOrEqual(attendancerate,0.8)" in pushed_filters
    assert count_plan_nodes(plan, "Exchange") == 0


def test_hot_group_stats_prune_unused_columns(plan_of):
    plan = plan_of("school_gpa_stats")
    schemas = {s for s in re.findall("ReadSchema: (.*)", plan) if "gpa" in s}
    assert schemas == {"struct<school_id:bigint,gpa:double>"}
    assert not re.search(
        "Python|ObjectHashAggregate|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("class_list_median", 0),
        ("class_list_mode", 0),
        ("school_perfect_gpa_rate", 1),
        ("threshold_funnel", 1),
        ("top_record_per_school_term", 1),
        ("approx_column_cardinalities", 2),
        ("wide_column_profile", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)


def test_group_stats_scans_input_three_times(spark, sample_tables):
    records_df = load_records(spark, sample_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    group_stats(
        records_df.mapInArrow(count_rows, records_df.schema), ["school_id"], "gpa"
    ).collect()
    assert rows_read.value == 3 * records_df.count()


def test_threshold_sets_are_evaluated_in_single_scan(spark, sample_tables, explained):
    threshold_sets = {age: [at_least("age", age)] for age in range(100)}
    plan = explained(
        evaluate_threshold_sets(
            load_records(spark, sample_tables), threshold_sets, "gpa", 4.0
        )
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 2)


def test_full_rows_are_shuffled_only_for_duplicate_candidates(plan_of):
    nodes = re.split(r"^\(\d+\) ", plan_of("duplicate_rows"), flags=re.MULTILINE)[1:]
    join_index = next(
        i for i, node in enumerate(nodes) if node.startswith("BroadcastHashJoin")
    )
    pre_join_shuffles = [
        node for node in nodes[:join_index] if node.startswith("Exchange")
    ]
    assert pre_join_shuffles and not any(
        "remarks" in node for node in pre_join_shuffles
    )
    assert nodes[join_index + 1].startswith("Filter")


def test_window_group_limit_applies_before_and_after_shuffle(plan_of):
    assert (
        count_plan_nodes(plan_of("top_schools_by_perfect_rate"), "WindowGroupLimit")
        == 2
    )


def test_numeric_mode_avoids_sort(plan_of):
    assert "Sort" not in plan_of("group_mode")
