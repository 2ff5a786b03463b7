"""Persist models and sketches so that later runs do not need to rescan the records."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import PERFECT_GPA, VALID_ATTENDANCE, VALID_GPA
from cohortstats.functions.numbers import all_finite
from cohortstats.functions.sql import all_of
from cohortstats.models.logistic import LogisticModel, fit_logistic
from cohortstats.operators.frames import with_columns, project
from cohortstats.operators.sketches import members_by_period_range, period_sketches
from cohortstats.sources.filesystem import join_path
from cohortstats.sources.parquet_files import overwrite_parquet
from cohortstats.sources.workspace import materialize

MODEL_FILE = "perfect_gpa.json"
MODEL_FEATURES = ("goout", "attendancerate", "study_hours", "test_score")
CAN_BE_SCORED = all_of([VALID_ATTENDANCE, all_finite(MODEL_FEATURES)])


def train_perfect_gpa_model(records: DataFrame, output: str) -> LogisticModel:
    """Fit and save a logistic model that predicts a perfect GPA, using deduplicated valid records."""
    valid = records.filter(all_of([CAN_BE_SCORED, VALID_GPA]))
    examples = project(
        valid, ["record_id", *MODEL_FEATURES], is_perfect=PERFECT_GPA.condition
    )
    model = fit_logistic(materialize(examples.distinct()), MODEL_FEATURES, "is_perfect")
    model.save(records.sparkSession, join_path(output, MODEL_FILE))
    return model


def score_perfect_gpa(records: DataFrame, model_folder: str) -> DataFrame:
    """Add a ``probability`` column using a saved model; null where any feature is invalid."""
    model = LogisticModel.load(
        records.sparkSession, join_path(model_folder, MODEL_FILE)
    )
    return with_columns(
        model.score(records), probability=f"if({CAN_BE_SCORED}, probability, NULL)"
    )


def store_term_sketches(records: DataFrame, output: str) -> DataFrame:
    """Write a compact sketch of the distinct students for each term and going-out level."""
    return overwrite_parquet(
        period_sketches(records, "term", ["goout"], "student_id"), output
    )


def estimate_students_by_term_range(
    spark: SparkSession, sketch_folder: str
) -> DataFrame:
    """Estimate the distinct student count for every term range using only the stored sketches."""
    estimates = members_by_period_range(
        spark.read.parquet(sketch_folder), "term", ["goout"]
    )
    return estimates.withColumnRenamed("member_estimate", "student_estimate")
