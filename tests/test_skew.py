"""Tests for skew handling: a hot key or duplicate row making up a third of a table must span tasks."""

import math
import re

import pytest
from pyspark.sql import functions as F

from cohortstats.operators.duplicates import find_conflicting_keys, find_duplicate_rows
from cohortstats.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    with_cumulative_offsets,
    with_running_totals,
)
from cohortstats.operators.skew import (
    BROADCAST_THRESHOLD_KEY,
    Slices,
    join_group_lookup,
    find_hot_groups,
    apply_grouped_aggregations,
)
from cohortstats.sources.tables import load_records
from cohortstats.sources.workspace import materialize
from tests.support import assert_same_rows, create_dataframe

ROWS = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "0")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_skewed_df(session, hot_value="double(id)"):
    """Create a skewed DataFrame in which every third row has a null key."""
    return session.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id % 2000) AS k",
        f"if(id % 3 = 0, {hot_value}, double(id)) AS v",
    )


def largest_partition_share(df):
    partition_ids_df = df.selectExpr("spark_partition_id() AS part", "hash(*) AS used")
    counts = [
        row[1]
        for row in partition_ids_df.groupBy("part")
        .agg(F.count("*"), F.max("used"))
        .collect()
    ]
    return max(counts) / sum(counts)


def test_only_skewed_group_is_detected_as_hot(cluster):
    df = create_skewed_df(cluster)
    hot_df, non_hot_df = find_hot_groups(df, ["k"]).split(df)
    assert (hot_df.count(), non_hot_df.count()) == (ROWS / 3, 2 * ROWS / 3)


def test_detects_hot_groups_in_small_files(spark, sample_tables):
    assert find_hot_groups(load_records(spark, sample_tables), ["race"])


def test_detects_hot_key_in_very_wide_rows(spark):
    filler_expr = "transform(sequence(1, 400), i -> xxhash64(id, i)) AS filler"
    wide_df = materialize(
        spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS k", filler_expr)
    )
    assert len(find_hot_groups(wide_df, ["k"]).shares) == 1


def test_unskewed_groups_are_colocated_instead_of_split(spark):
    uniform_df = spark.range(ROWS).selectExpr("id % 2000 AS k")
    hot_groups = find_hot_groups(uniform_df, ["k"])
    assert not hot_groups and hot_groups.gather_others(uniform_df).count() == ROWS


@pytest.mark.parametrize("rows", [20_000_000, 200_000_000])
def test_conflict_detection_scales_partition_count_with_table_size(spark, capsys, rows):
    df = spark.range(rows).selectExpr("id", "id div 2 AS k", "double(id) AS v")
    find_conflicting_keys(df, ["k"], "id", "v").explain()
    plan = capsys.readouterr().out
    num_partitions, shuffle_origin = re.search(
        r"hashpartitioning\(k#\w+, (\d+)\), (\w+)", plan
    ).groups()
    assert 400_000 < rows / int(num_partitions) < 600_000
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_grouped_aggregations_stay_correct_and_balanced_with_hot_group(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    counts_df = apply_grouped_aggregations(
        df, ["k"], lambda input_df: input_df.groupBy("k").count()
    )
    assert_same_rows(
        counts_df.groupBy("k").sum("count"), df.groupBy("k").count().collect()
    )
    assert largest_partition_share(counts_df) < 0.25


def test_cumulative_offsets_sum_preceding_rows_and_distribute_hot_key(cluster):
    df = create_skewed_df(cluster).selectExpr("*", "bigint(v) % 5 AS size")
    offsets_df = with_cumulative_offsets(df, [F.asc("k"), F.asc("v")], "size", "offset")
    total = 0
    for row in offsets_df.orderBy("k", "v").collect():
        assert row.offset == total
        total += row.size
    assert largest_partition_share(offsets_df) < 0.15


def test_join_distributes_hot_key_when_join_key_types_differ(cluster):
    df = create_skewed_df(cluster).fillna(-1, ["k"])
    lookup_df = cluster.range(-1, 2000).selectExpr("int(id) AS k", "id * 2 AS twice")
    joined_df = join_group_lookup(df, lookup_df, ["k"])
    assert joined_df.filter("twice = 2 * k").count() == joined_df.count() == ROWS
    assert largest_partition_share(joined_df) < 0.15
    assert largest_partition_share(df.join(lookup_df, "k")) > 0.33


@pytest.mark.parametrize(
    "hot_value", ["double(id)", "5D", "double(NULL)", "double('nan')"]
)
def test_running_totals_distribute_hot_groups_and_ties(cluster, hot_value):
    df = create_skewed_df(cluster, hot_value)
    totals_df = with_running_totals(df, ["k"], "v", n="1L")
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY k ORDER BY v)",
        "count(*) OVER (PARTITION BY k)",
    )
    assert totals_df.count() == ROWS and totals_df.exceptAll(expected_df).isEmpty()
    assert largest_partition_share(totals_df) < 0.15


def test_global_row_number_distributes_duplicate_rows(cluster):
    numbered_df = with_global_row_number(
        create_skewed_df(cluster, "5D"), [F.asc("k"), F.desc("v")], "place"
    )
    rows = numbered_df.collect()
    assert [row.place for row in rows] == list(range(1, ROWS + 1))
    assert rows == sorted(rows, key=lambda row: (row.k is not None, row.k or 0, -row.v))
    assert largest_partition_share(numbered_df) < 0.15


def test_aqe_does_not_coalesce_duplicate_rows_into_one_partition(spark_at_scale):
    df = spark_at_scale.range(900_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS v"
    )
    assert (
        largest_partition_share(with_global_row_number(df, [F.asc("v")], "place"))
        < 0.25
    )


def test_group_row_number_distributes_hot_group(cluster):
    df = create_skewed_df(cluster)
    numbered_df = with_group_row_number(
        df, find_hot_groups(df, ["k"]), [F.desc("v")], "place"
    )
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY k ORDER BY v DESC))"
    )
    assert numbered_df.count() == ROWS and numbered_df.exceptAll(expected_df).isEmpty()
    assert largest_partition_share(numbered_df) < 0.15


def test_find_duplicate_rows_distributes_duplicates_of_single_row(cluster):
    duplicates_df = find_duplicate_rows(
        cluster.range(3_000_001).selectExpr("id div 10000000 AS k")
    )
    assert duplicates_df.count() == 3_000_000
    assert largest_partition_share(duplicates_df) < 0.25


def test_slices_preserve_sort_order_and_isolate_ties(spark):
    slices = Slices.from_sample(
        [-0.0] * 40 + [math.inf, math.nan, None, *range(1, 100)]
    )
    sorted_values = [
        None,
        -math.inf,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        50.0,
        math.inf,
        math.nan,
    ]
    sliced_df = slices.assign(
        create_dataframe(spark, [(v,) for v in sorted_values], "v double"), "v"
    )
    slice_ids = [row["_slice"] for row in sliced_df.collect()]
    assert slice_ids == sorted(slice_ids)
    assert slice_ids[2] < slice_ids[3] == slice_ids[4] < slice_ids[5]
    assert slice_ids[0] < slice_ids[1] and slice_ids[-2] < slice_ids[-1]
