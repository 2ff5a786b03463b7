"""Analyses of cohorts defined by threshold filters."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import PERFECT_GPA, STANDARD_GROUPS, STANDARD_THRESHOLDS
from cohortstats.functions.numbers import percentage
from cohortstats.operators.cohorts import (
    compute_threshold_funnel,
    parse_saved_thresholds,
    sensitivity_grid,
    evaluate_saved_threshold_sets,
)
from cohortstats.operators.distribution import SummarySpec, summarize
from cohortstats.operators.frames import with_columns, project
from cohortstats.operators.statistics import statistic_columns
from cohortstats.operators.thresholds import (
    at_least,
    at_most,
    build_threshold_predicate,
    threshold_filter,
)
from cohortstats.sources.tables import load_records, load_table

log = logging.getLogger(__name__)

SWEEP_COLUMNS = (
    "age",
    "romantic",
    "goout",
    "attendancerate",
    "gpa",
    "free_time",
    "test_score",
)


def threshold_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records for ages 15 to 17 that meet the standard thresholds and study 1.5+ hours."""
    thresholds = [
        at_least("age", 15),
        at_most("age", 17),
        *STANDARD_THRESHOLDS,
        at_least("study_hours", 1.5),
    ]
    return threshold_filter(load_records(spark, data_dir), thresholds)


def threshold_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GPA statistics inside and outside the standard cohort, per standard group."""
    records = load_records(spark, data_dir)
    flagged = with_columns(
        records,
        in_cohort=f"({build_threshold_predicate(records, STANDARD_THRESHOLDS)}) IS TRUE",
    )
    keys = [*STANDARD_GROUPS, "in_cohort"]
    return project(
        summarize(
            flagged, keys, SummarySpec("gpa", mode=True, target=PERFECT_GPA.value)
        ),
        keys,
        total_count="row_count",
        perfect_gpa_percentage=percentage("target_count", "row_count"),
        **statistic_columns("gpa", ["avg", "std", "median", "mode"]),
    )


def threshold_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each standard threshold drops per term, and how many are due to nulls."""
    return compute_threshold_funnel(
        load_records(spark, data_dir), ["term"], STANDARD_THRESHOLDS, "gpa"
    )


def threshold_sets_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved threshold sets and compute cohort statistics for each valid set."""
    records = load_records(spark, data_dir).select(*SWEEP_COLUMNS)
    parsed = parse_saved_thresholds(
        load_table(spark, data_dir, "threshold_args"), records
    )
    for row in parsed.filter("problem IS NOT NULL").toLocalIterator():
        log.warning(
            "set %s, number %d: %r %s",
            row.rule_set,
            row.arg_no,
            row.arg_text,
            row.problem,
        )
    cohort_stats = evaluate_saved_threshold_sets(
        records, parsed, "gpa", PERFECT_GPA.value
    )
    return cohort_stats.withColumnRenamed("target_count", "perfect_gpa_count")


def threshold_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and GPA for 55 combinations of the two standard thresholds."""
    axes = {
        "min_goout": {level: at_least("goout", level) for level in range(1, 6)},
        "max_attendance_percent": {
            percent: at_most("attendancerate", percent / 100)
            for percent in range(50, 101, 5)
        },
    }
    grid = sensitivity_grid(
        load_records(spark, data_dir), axes, "gpa", PERFECT_GPA.value
    )
    return grid.withColumnRenamed("target_count", "perfect_gpa_count")
