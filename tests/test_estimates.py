"""Check that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortstats.operators import sketches
from cohortstats.operators.sampling import sample_per_group
from cohortstats.plans import estimates
from tests.support import assert_same_rows, create_dataframe


@pytest.fixture
def records(any_tables):
    return pq.read_table(f"{any_tables}/student_records.parquet").to_pylist()


def ordered(value):
    """Return a sort key that treats NaN as equal to itself and greater than any number."""
    return (1, 0.0) if math.isnan(value) else (0, value)


def group_gpas_by(records, *keys):
    groups = defaultdict(list)
    for record in records:
        if record["gpa"] is not None:
            groups[tuple(record[key] for key in keys)].append(record["gpa"])
    return groups


def test_quartiles_are_within_rank_error(spark, any_tables, records):
    groups = group_gpas_by(records, "romantic", "race")
    rows = estimates.approx_gpa_quartiles(spark, any_tables).collect()
    assert Counter(row[:3] for row in rows) == {
        (*g, p): 1 for g in groups for p in (25, 50, 75)
    }
    for row in rows:
        values, estimate = [ordered(v) for v in groups[row[:2]]], ordered(row.gpa_value)
        quantile, size = row.pct / 100, len(values)
        assert row.value_count == size and estimate in values
        assert (
            sum(value < estimate for value in values) <= (quantile + 0.001) * size + 1
        )
        assert (
            sum(value <= estimate for value in values) >= (quantile - 0.001) * size - 1
        )


def test_cardinalities_are_within_five_percent(spark, any_tables, records):
    rows = estimates.approx_column_cardinalities(spark, any_tables).collect()
    assert [row.column_name for row in rows] == list(records[0])
    for name, null_count, estimate in rows:
        values = [
            None if record[name] != record[name] else record[name] for record in records
        ]
        assert null_count == values.count(None)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=1)


def test_duplicate_rows_do_not_change_cardinality(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "id % 1500 AS a", "id % 1700 AS b"
    )
    with_duplicates = sketches.approx_cardinalities(df.union(df).repartition(7))
    assert_same_rows(sketches.approx_cardinalities(df), with_duplicates.collect())


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, any_tables, records
):
    rows = estimates.approx_frequent_gpa_values(spark, any_tables).collect()
    for (goout,), values in group_gpas_by(records, "goout").items():
        counts, size = Counter(map(ordered, values)), len(values)
        frequent = {ordered(row.gpa): row for row in rows if row.goout == goout}
        assert {
            value for value, count in counts.items() if count >= 0.01 * size
        } <= set(frequent)
        for value, row in frequent.items():
            assert row.value_count == size and counts[value] >= 0.005 * size
            assert abs(row.count_estimate - counts[value]) <= 0.005 * size


def test_sketches_stay_within_error_bounds_after_multi_level_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_BUNDLE", 3)
    df = spark.range(300_000, numPartitions=7).selectExpr(
        "id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS v",
    )
    (frequent,) = sketches.approx_frequent_values(df, [], "v").collect()
    assert (frequent.v, frequent.count_estimate) == (-1, pytest.approx(3000, abs=750))
    percentiles = sketches.approx_percentiles(df, [], "id", [1, 43, 99]).collect()
    assert [row.id_value for row in percentiles] == pytest.approx(
        [3000, 129_000, 297_000], abs=300
    )
    (cardinality,) = sketches.approx_cardinalities(df.select("id")).collect()
    assert cardinality.distinct_estimate == pytest.approx(300_000, rel=0.05)


def test_distinct_students_per_term_range_are_within_five_percent(
    spark, any_tables, records
):
    valid_records = [
        r for r in records if r["student_id"] is not None and r["term"] is not None
    ]
    terms = {record["term"] for record in valid_records}
    students = defaultdict(list)
    for record in valid_records:
        for first, last in (
            (a, b) for a in terms for b in terms if a <= record["term"] <= b
        ):
            students[first, last, record["goout"]].append(record["student_id"])
    rows = estimates.approx_students_by_term_range(spark, any_tables).collect()
    assert Counter(row[:3] for row in rows) == dict.fromkeys(students, 1)
    for row in rows:
        assert row.row_count == len(students[row[:3]])
        assert row.student_estimate == pytest.approx(
            len(set(students[row[:3]])), rel=0.05, abs=2
        )


def test_preview_is_exact_for_small_groups_and_approximate_for_large(
    any_spark, any_tables, records
):
    groups = group_gpas_by(
        [r for r in records if r["gpa"] is not None and 0 <= r["gpa"] <= 4], "goout"
    )
    rows = estimates.sampled_gpa_preview(any_spark, any_tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row[:1]]
        assert (row.value_count, row.sample_count) == (
            len(values),
            min(len(values), 1000),
        )
        if len(values) <= 1000:
            assert row[3:] == pytest.approx((np.mean(values), np.median(values)))
        else:
            assert abs(row.avg_estimate - np.mean(values)) <= 0.16 * np.std(values)
            assert (
                np.percentile(values, 42)
                <= row.median_estimate
                <= np.percentile(values, 58)
            )


def test_sampling_ignores_row_order_and_draws_duplicates_proportionally(spark):
    rows = [(None, -1)] * 3000 + [(None, value) for value in range(6000)]
    sample = sample_per_group(
        create_dataframe(spark, rows, "k int, v int"), ["k"], 300
    ).collect()
    reordered_df = create_dataframe(spark, rows[::-1], "k int, v int").repartition(5)
    assert_same_rows(sample_per_group(reordered_df, ["k"], 300), sample)
    draw_counts = {row.v: row.draw_count for row in sample}
    assert draw_counts.pop(-1) == 100 and list(draw_counts.values()) == [1] * 200
    assert np.mean(list(draw_counts)) == pytest.approx(3000, abs=400)
