"""GPA models, student segmentation and inferred validation rules."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import (
    MONOTONIC_COLUMNS,
    PERFECT_GPA,
    VALID_ATTENDANCE,
    VALID_GOOUT,
    VALID_GPA,
)
from cohortstats.functions.numbers import all_finite
from cohortstats.functions.sql import all_of, literal, literals
from cohortstats.jobs.stored_models import (
    CAN_BE_SCORED,
    MODEL_FEATURES,
    score_perfect_gpa,
    train_perfect_gpa_model,
)
from cohortstats.models.linear import adjusted_means, fit_linear
from cohortstats.models.logistic import evaluate_predictions
from cohortstats.models.rules import enforce_rules, suggest_rules
from cohortstats.models.segments import fit_segments
from cohortstats.models.tree import learn_cohorts
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    project,
    union_all,
)
from cohortstats.session import run_concurrently
from cohortstats.sources.tables import load_records, load_table, load_unique_records
from cohortstats.sources.workspace import create_scratch_folder, materialize

SCHOOL_EFFECT_PENALTY = 10.0
SEGMENT_COUNT = 5


def school_adjusted_goout_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean GPA by going-out level, adjusted for school effects."""
    is_valid = all_of(["school_id IS NOT NULL", VALID_GOOUT, VALID_GPA])
    records = load_records(spark, data_dir).filter(is_valid)
    return adjusted_means(
        records, "goout", range(1, 6), "school_id", "gpa", SCHOOL_EFFECT_PENALTY
    )


def gpa_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of GPA on six features and return its coefficients."""
    features = [
        "age",
        "romantic",
        "goout",
        "attendancerate",
        "study_hours",
        "test_score",
    ]
    records = load_unique_records(spark, data_dir, *features, "gpa")
    valid_records = records.filter(
        all_of([VALID_GPA, VALID_ATTENDANCE, all_finite(features)])
    )
    model = fit_linear(valid_records, features, "gpa")
    coefficients = {"intercept": model.intercept, **model.weights}
    return create_literal_df(
        spark,
        [
            (name, weight, model.row_count, model.rmse)
            for name, weight in coefficients.items()
        ],
        "feature_name string, coefficient double, record_count bigint, rmse double",
    )


def perfect_gpa_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a perfect-GPA model, holding out the latest term, then score valid records."""
    is_valid = all_of(["term IS NOT NULL", VALID_GPA, CAN_BE_SCORED])
    unique_records = load_unique_records(
        spark, data_dir, "term", "gpa", *MODEL_FEATURES
    )
    records = materialize(unique_records.filter(is_valid))
    labeled = with_columns(
        records,
        held_out=_latest_term_predicate(records),
        is_perfect=PERFECT_GPA.condition,
    )

    model_folder = create_scratch_folder(spark, "model")
    train_perfect_gpa_model(labeled.filter("NOT held_out"), model_folder)
    scored = score_perfect_gpa(labeled, model_folder)
    return scored.select("record_id", "held_out", "is_perfect", "probability")


def perfect_gpa_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the perfect-GPA model on the training terms and on the held-out latest term."""
    scored = perfect_gpa_probability_model(spark, data_dir)
    return evaluate_predictions(scored, ["held_out"], "probability", "is_perfect")


def learned_gpa_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GPA regression tree and return up to eight cohorts as threshold filter bounds."""
    features = ["goout", "attendancerate", "study_hours"]
    records = load_unique_records(spark, data_dir, *features, "gpa")
    valid_records = records.filter(all_of([VALID_GPA, all_finite(features)]))
    return learn_cohorts(valid_records, features, "gpa", depth=3)


def student_habit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into five habit segments and attach each segment's mean GPA."""
    features = ["goout", "free_time", "attendancerate", "study_hours"]
    is_valid = all_of(
        [
            VALID_GOOUT,
            "free_time BETWEEN 1 AND 5",
            VALID_ATTENDANCE,
            "study_hours BETWEEN 0 AND 24",
        ]
    )
    records = materialize(
        load_unique_records(spark, data_dir, *features, "gpa").filter(is_valid)
    )
    segmented = fit_segments(
        records, features, SEGMENT_COUNT, start_from="goout"
    ).assign(records)
    means = dict(aggregate(segmented, ["segment_no"], mean="avg(gpa)").collect())
    mean_literals = literals(means.get(index + 1) for index in range(SEGMENT_COUNT))
    mean_gpa_expr = f"double(element_at(array({mean_literals}), segment_no))"
    return project(
        segmented, ["record_id", "segment_no"], segment_avg_gpa=mean_gpa_expr
    )


def validation_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range, allowed-value and null-rate rules for new records and survey responses."""

    def suggest_for_table(table: str) -> DataFrame:
        rules = suggest_rules(load_table(spark, data_dir, table), MONOTONIC_COLUMNS)
        return rules.selectExpr(f"{literal(table)} AS table_name", "*")

    return union_all(
        run_concurrently(
            spark, suggest_for_table, ["student_records", "student_surveys"]
        )
    )


def validation_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer validation rules from earlier terms and check the latest term for violations."""
    records = load_records(spark, data_dir).filter("term IS NOT NULL")
    is_latest_term = _latest_term_predicate(records)
    rules = materialize(
        suggest_rules(records.filter(f"NOT {is_latest_term}"), MONOTONIC_COLUMNS)
    )
    return enforce_rules(records.filter(is_latest_term), rules)


def _latest_term_predicate(records: DataFrame) -> str:
    (latest,) = aggregate(records, [], term="max(term)").collect()
    return f"term = {literal(latest.term)}"
