"""Compare each analysis that has a SQL equivalent against the DuckDB result for that query."""

import pytest

from cohortstats.plans import discover_analyses, load_equivalent_sql
from tests.support import assert_same_rows, run_queries_concurrently, run_sql

SQL = load_equivalent_sql()
ANALYSES_WITH_SQL = {
    name: analysis for name, analysis in discover_analyses().items() if name in SQL
}


@pytest.fixture(scope="module")
def sample_results(spark, sample_tables):
    return run_queries_concurrently(spark, sample_tables, ANALYSES_WITH_SQL)


@pytest.fixture(scope="module")
def awkward_results(spark_at_scale, awkward_tables):
    return run_queries_concurrently(spark_at_scale, awkward_tables, ANALYSES_WITH_SQL)


def assert_matches_sql(future, data_dir, name):
    columns, rows = future.result()
    expected_columns, expected_rows = run_sql(data_dir, SQL[name])
    assert columns == expected_columns
    assert expected_rows, "the tables give this analysis nothing to do"
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_sample_tables(name, sample_results, sample_tables):
    assert_matches_sql(sample_results[name], sample_tables, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_edge_cases_with_skew_handling(
    name, awkward_results, awkward_tables
):
    assert_matches_sql(awkward_results[name], awkward_tables, name)
