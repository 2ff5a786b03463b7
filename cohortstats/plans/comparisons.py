"""Factors associated with GPA: perfect-GPA rates, mean splits, correlations and effect tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.conventions import (
    MEAN_TOLERANCE,
    MEASURES,
    PERFECT_GPA,
    VALID_ATTENDANCE,
    VALID_GPA,
)
from cohortstats.functions.sql import all_not_null
from cohortstats.operators import factors, mean_split
from cohortstats.operators.frames import (
    aggregate,
    create_literal_df,
    project,
    unpivot_numeric_columns,
    union_all,
)
from cohortstats.operators.periods import pair_consecutive_periods
from cohortstats.operators.ranking import top_row_per_group, top_n_per_group
from cohortstats.operators.rates import target_rate
from cohortstats.operators.skew import HotGroups, apply_grouped_aggregations
from cohortstats.sources.tables import SURVEY_QUESTIONS, load_records, load_table

LEADERBOARD_SIZE = 10
MIN_LEADERBOARD_RECORDS = 30


def school_perfect_gpa_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perfect-GPA rate per school and going-out level."""
    return target_rate(
        load_records(spark, data_dir), ["school_id", "goout"], PERFECT_GPA
    )


def top_schools_by_perfect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's top ten schools by perfect-GPA rate, excluding those with few records."""
    rates = target_rate(load_records(spark, data_dir), ["school_id"], PERFECT_GPA)
    schools = load_table(spark, data_dir, "schools")
    eligible_schools = rates.filter(f"total_count >= {MIN_LEADERBOARD_RECORDS}").join(
        schools, "school_id"
    )
    perfect_rate = F.expr("perfect_gpa_count / total_count")
    order_by = [perfect_rate.desc(), F.desc("total_count"), F.asc("school_id")]
    return top_n_per_group(
        eligible_schools, ["region_name"], order_by, LEADERBOARD_SIZE, "region_rank"
    ).select(
        "region_name", "region_rank", "school_id", "school_name", *PERFECT_GPA.formulas
    )


def perfect_gpa_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perfect-GPA rate and lift for each level of each categorical column."""
    columns = [
        "age",
        "race",
        "romantic",
        "goout",
        "free_time",
        "has_job",
        "parent_education",
    ]
    return factors.target_rate_by_factor(
        load_records(spark, data_dir), columns, PERFECT_GPA
    )


def factor_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's explained GPA variance and chi-square statistic for perfect GPAs."""
    columns = ["race", "romantic", "goout", "has_job", "parent_education", "school_id"]
    records = load_records(spark, data_dir).filter(VALID_GPA)
    return factors.factor_effects(records, columns, PERFECT_GPA)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of the numeric columns."""
    return factors.correlations(load_records(spark, data_dir), MEASURES)


def records_above_below_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records labelled as above or below the overall mean age."""
    records = load_records(spark, data_dir).select("record_id", "age", "gpa")
    return mean_split.label_by_mean_side(records, "age").withColumnRenamed(
        "split_mean", "avg_age"
    )


def mean_split_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean GPA of records above and below each numeric column's mean."""
    columns = [
        "age",
        "goout",
        "attendancerate",
        "study_hours",
        "free_time",
        "test_score",
    ]
    records = load_records(spark, data_dir)
    return mean_split.mean_split_by_columns(records, columns, "gpa", MEAN_TOLERANCE)


def mean_split_within_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GPA of students above and below their school's mean age."""
    split_stats = mean_split.mean_split(
        load_records(spark, data_dir), "age", "gpa", ["school_id"]
    )
    return split_stats.withColumnRenamed("split_mean", "avg_age")


def recursive_mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GPA per attendance bucket, splitting recursively at the mean to depth four."""
    records = load_records(spark, data_dir).filter(VALID_ATTENDANCE)
    return mean_split.recursive_split(
        records, "attendancerate", "gpa", 4, MEAN_TOLERANCE
    )


def survey_answer_mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GPA of students whose latest answer is above or below each question's mean."""
    order_by = ["submitted_at", "response_id"]
    responses = load_table(spark, data_dir, "student_surveys").filter(
        "student_id IS NOT NULL"
    )
    responses = project(responses, ["student_id", *order_by, *SURVEY_QUESTIONS])
    records = load_records(spark, data_dir).select("student_id", "record_id", "gpa")
    student_gpas = apply_grouped_aggregations(
        records.filter(all_not_null(["student_id", "gpa"])),
        ["student_id"],
        lambda df: aggregate(df.distinct(), ["student_id"], gpa="avg(gpa)"),
    )
    latest_responses = top_row_per_group(responses, ["student_id"], order_by).join(
        student_gpas, "student_id"
    )

    answers = unpivot_numeric_columns(
        latest_responses, ["gpa"], SURVEY_QUESTIONS, "question"
    )
    answers = answers.filter("_value BETWEEN 1 AND 5")
    level_totals = union_all(
        [
            mean_split.level_totals(answers, ["question"], "_value", "gpa"),
            create_literal_df(
                spark, [[name] for name in SURVEY_QUESTIONS], "question string"
            ),
        ]
    )
    # Each question has only five answer levels, so no skew handling is needed.
    return project(
        mean_split.mean_split_from_totals(
            level_totals, HotGroups(keys=("question",)), "gpa"
        ),
        ["question"],
        student_count="level_rows",
        avg_answer="split_mean",
        avg_gpa_above="avg_gpa_above",
        avg_gpa_below="avg_gpa_below",
    )


def goout_change_and_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GPA across students' consecutive recorded terms, per going-out level transition."""
    records = load_records(spark, data_dir)
    return aggregate(
        pair_consecutive_periods(
            records, "student_id", "term", "record_id", ["goout", "gpa"]
        ),
        ["goout_before", "goout_after"],
        pair_count="count(*)",
        improved_count="count_if(gpa_after > gpa_before)",
        avg_gpa_before="avg(gpa_before)",
        avg_gpa_after="avg(gpa_after)",
    )
