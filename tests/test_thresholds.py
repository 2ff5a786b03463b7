"""Tests for threshold parsing and filtering."""

import math

import pyarrow.parquet as pq
import pytest

from cohortstats.operators.cohorts import (
    parse_saved_thresholds,
    sensitivity_grid,
    evaluate_threshold_sets,
    evaluate_saved_threshold_sets,
)
from cohortstats.operators.thresholds import (
    Threshold,
    at_least,
    at_most,
    threshold_filter,
)
from tests.support import create_arrow_table, assert_same_rows, create_dataframe


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("GoOut,3,false", at_least("GoOut", 3)),
        (" Rate , +.8e0 ,TRUE", at_most("Rate", 0.8)),
        ("Age,1, true", at_least("Age", 1)),
        ("Age,-1.,", at_least("Age", -1)),
    ],
)
def test_parse(text, expected):
    assert Threshold.parse(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "a,1",
        "a,0,8,true",
        ",1,true",
        "a,high,true",
        "a,nan,true",
        "a,1e999,true",
    ],
)
def test_parse_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        Threshold.parse(text)


@pytest.mark.parametrize(
    ("thresholds", "ids"),
    [
        ([], [1, 2, 3, 4]),
        ([at_most("rate", 0.8)], [1]),
        ([at_most("narrow", 0.8)], [1]),
        ([at_least("RATE", 0.8)], [1, 2, 3]),
        ([at_least("go out", 2.5), at_most("go out", 3.5)], [2]),
        ([at_most("go out", 1e300), at_least("go out", -1e300)], [1, 2, 3]),
    ],
)
def test_filter(spark, thresholds, ids):
    rows = [
        (1, 2, 0.8, 0.8),
        (2, 3, 0.81, 0.81),
        (3, 4, math.nan, math.nan),
        (4, None, None, None),
    ]
    df = create_dataframe(
        spark, rows, "id int, `go out` int, rate double, narrow float"
    )
    assert sorted(row.id for row in threshold_filter(df, thresholds).collect()) == ids


def test_nan_passes_lower_bound_in_row_group_of_smaller_values(spark, tmp_path):
    pq.write_table(
        create_arrow_table([(0.5,), (math.nan,)], "v double"), tmp_path / "low.parquet"
    )
    filtered_df = threshold_filter(
        spark.read.parquet(str(tmp_path)), [at_least("v", 1.5)]
    )
    assert_same_rows(filtered_df, [(math.nan,)])


def parse_threshold_sets(df, arguments):
    arguments_df = create_dataframe(
        df.sparkSession, arguments, "rule_set string, arg_no int, arg_text string"
    )
    return parse_saved_thresholds(arguments_df, df)


def test_each_invalid_argument_is_reported_and_invalidates_only_its_set(spark):
    df = create_dataframe(spark, [(1.0, "x"), (2.0, "x")], "gpa double, race string")
    arguments = [
        ("a", 1, "gpa,1,true"),
        ("b", 1, "gpa,1,"),
        ("b", 2, "race,1,"),
        ("b", 3, "x,1,"),
    ]
    parsed_df = parse_threshold_sets(df, arguments)
    invalid_df = parsed_df.filter("problem IS NOT NULL").select("rule_set", "arg_no")
    assert_same_rows(invalid_df, [("b", 2), ("b", 3)])
    cohorts_df = evaluate_saved_threshold_sets(df, parsed_df, "gpa", 4.0)
    assert_same_rows(
        cohorts_df, [("a", True, 1, 0, 1.0), ("b", False, None, None, None)]
    )


def test_set_names_are_preserved_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr("cohortstats.operators.cohorts.SETS_PER_SCAN", 2)
    names = ["a${x}b", "ab", "${system:java.version}", "it's", "back\\"]
    df = spark.range(5).toDF("x")
    parsed_df = parse_threshold_sets(
        df, [(name, 1, f"x,{n},true") for n, name in enumerate(names)]
    )
    cohorts_df = evaluate_saved_threshold_sets(df, parsed_df, "x", 4.0).select(
        "rule_set", "match_count"
    )
    assert_same_rows(cohorts_df, zip(names, range(1, 6)))


def test_evaluates_more_than_64_threshold_sets(spark):
    df = create_dataframe(
        spark, [(x, 4.0) for x in [*range(200), None]], "x int, v double"
    )
    threshold_sets = {n: [at_least("x", n), at_most("x", 150)] for n in range(125)} | {
        -1: []
    }
    expected = [(n, 151 - n, 151 - n, 4.0) for n in range(125)] + [(-1, 201, 201, 4.0)]
    assert_same_rows(evaluate_threshold_sets(df, threshold_sets, "v", 4.0), expected)


def test_empty_table_returns_cohorts_with_zero_counts(any_spark):
    df = create_dataframe(any_spark, [], "x int, v double")
    assert_same_rows(
        evaluate_threshold_sets(df, {7: [at_least("x", 1)]}, "v", 4.0),
        [(7, 0, 0, None)],
    )
    assert_same_rows(evaluate_threshold_sets(df, {}, "v", 4.0), [])
    grid_df = sensitivity_grid(
        df, {"low": {1: at_least("x", 1), 2: at_least("x", 2)}}, "v", 4.0
    )
    assert_same_rows(grid_df, [(1, 0, 0, None, None), (2, 0, 0, None, None)])
