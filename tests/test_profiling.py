"""Tests for profiling, type inference and correlations on edge cases absent from the student tables."""

import math

from cohortstats.operators.factors import correlations
from cohortstats.operators.imputation import impute_by_group
from cohortstats.operators.profiling import (
    column_profile,
    missing_patterns,
    table_summary,
    text_domains,
)
from cohortstats.operators.text_types import with_inferred_types
from cohortstats.operators.uploads import infer_file_schemas, parse_with_schema
from cohortstats.sources.tables import SCHEMAS
from tests.awkward_tables import line_rows
from tests.support import assert_same_rows, create_dataframe


def test_profiles_empty_table(spark):
    df = create_dataframe(spark, [], "a int, b double")
    assert_same_rows(table_summary(df), [(0, 2, 0, 0, 0)])
    profile_df = column_profile(df).select(
        "column_name", "row_count", "null_count", "distinct_count"
    )
    assert_same_rows(profile_df, [("a", 0, 0, 0), ("b", 0, 0, 0)])
    assert text_domains(df).isEmpty()


def test_table_summary_treats_nan_as_null(spark):
    df = create_dataframe(
        spark, [(1, None), (1, math.nan), (1, 0.0), (1, -0.0)], "a int, b double"
    )
    assert_same_rows(table_summary(df), [(4, 2, 2, 2, 2)])


def test_distinct_counts_are_exact_for_every_type(spark):
    df = spark.range(2).selectExpr(
        "9007199254740992 + id AS beyond_double",
        "CAST(1 AS decimal(30,25)) + int(id) * 0.0000000000000000000000001 AS fine",
        "timestamp_seconds(1699173000 + 3600 * id) AS same_wall_clock",
        "array(if(id = 0, NULL, 'null')) AS nested",
        "unhex(if(id = 0, 'FE', 'FF')) AS bytes",
    )
    assert {row.distinct_count for row in column_profile(df).collect()} == {2}


def test_missing_patterns_supports_more_than_64_columns(spark):
    df = spark.range(4).selectExpr(
        *(f"if(id = 0 AND {i} IN (0, 62, 63, 69), NULL, 1) AS c{i}" for i in range(70))
    )
    assert_same_rows(
        missing_patterns(df), [("", 0, 3, 75.0), ("c0,c62,c63,c69", 4, 1, 25.0)]
    )


def test_infers_narrowest_type_for_string_columns(spark):
    columns = {
        "whole": (["+1", "01", "None"], "bigint"),
        "long": (["1", "9" * 30, "NA"], "decimal(38,0)"),
        "real": (["1", "1e3", ".5"], "double"),
        "padded": (["1", " 2", "3"], "string"),
        "nothing": (["n/a", None, "NaN"], "string"),
    }
    rows = zip(*(values for values, _ in columns.values()))
    typed_df = with_inferred_types(
        create_dataframe(spark, rows, ", ".join(f"`{c}` string" for c in columns))
    )
    assert typed_df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert [row.whole for row in typed_df.collect()] == [1, 1, None]


def test_uploaded_lines_are_validated_independently(spark):
    # Synthetic CSV lines, some intentionally malformed.
    csv_lines = [
        "G.P.A.,Go Out,gpa",
        '" 3.5 ",+2,x',
        '"3,2,x',
        "3,NA,",
        '3"",2,',
        "3,two,",
        "3,2",
    ]
    lines_df = create_dataframe(
        spark, line_rows([csv_lines, ["age", "1"]]), SCHEMAS["upload_lines"]
    )
    parsed_df = parse_with_schema(
        lines_df, "gpa double, goout int, age int", required=["gpa"]
    )
    assert [
        tuple(row)[3:] for row in parsed_df.orderBy("file_id", "line_no").collect()
    ] == [
        ("ok", 3.5, 2, None),
        ("shape", None, None, None),
        ("ok", 3.0, None, None),
        ("shape", None, None, None),
        ("number", None, None, None),
        ("shape", None, None, None),
        ("header", None, None, None),
    ]
    assert_same_rows(
        infer_file_schemas(lines_df),
        [
            (0, 1, "G.P.A.", "double", 3, 0),
            (0, 2, "Go Out", "string", 2, 1),
            (0, 3, "gpa", "string", 1, 2),
            (1, 1, "age", "int", 1, 0),
        ],
    )


def test_correlation_is_unaffected_by_outlier_in_excluded_row(spark):
    rows = [(float(n), 2.0 * n, 0.1) for n in range(9)] + [
        (1e18, None, 0.1),
        (3.0, 6.0, None),
    ]
    result_df = correlations(
        create_dataframe(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    expected = [("a", "b", 10, 1.0), ("a", "c", 10, None), ("b", "c", 9, None)]
    assert_same_rows(result_df.drop("covariance"), expected)


def test_imputation_falls_back_to_global_value_then_null(spark):
    rows = [
        (1, 1.0, None),
        (1, 2.0, None),
        (1, None, None),
        (2, None, None),
        (None, 9.0, None),
    ]
    df = create_dataframe(
        spark, [*rows, (None, None, None)], "k int, v double, t string"
    )
    imputed_df = impute_by_group(df, "k", medians=["v"], modes=["t"]).filter(
        "filled_count > 0"
    )
    assert_same_rows(
        imputed_df, [(1, 1.5, None, 1), (2, 2.0, None, 1), (None, 2.0, None, 1)]
    )
