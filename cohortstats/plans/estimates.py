"""Fast approximate analyses with known error bounds, for use before running an exact report."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import STANDARD_GROUPS, VALID_GPA
from cohortstats.jobs.stored_models import (
    store_term_sketches,
    estimate_students_by_term_range,
)
from cohortstats.operators import sketches
from cohortstats.operators.frames import aggregate
from cohortstats.operators.sampling import sample_per_group
from cohortstats.sources.tables import load_records
from cohortstats.sources.workspace import create_scratch_folder

PREVIEW_SAMPLE_SIZE = 1000


def approx_gpa_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GPA quartiles per standard group, with a rank error of at most 0.1%."""
    records = load_records(spark, data_dir)
    return sketches.approx_percentiles(records, STANDARD_GROUPS, "gpa", (25, 50, 75))


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value count and approximate distinct count of each record column."""
    return sketches.approx_cardinalities(load_records(spark, data_dir))


def approx_frequent_gpa_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mode candidates: GPAs with a frequency of at least 1% within a going-out level."""
    return sketches.approx_frequent_values(
        load_records(spark, data_dir), ["goout"], "gpa"
    )


def approx_students_by_term_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per going-out level and term range from stored sketches."""
    sketch_dir = create_scratch_folder(spark, "sketches")
    store_term_sketches(load_records(spark, data_dir), sketch_dir)
    return estimate_students_by_term_range(spark, sketch_dir)


def sampled_gpa_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean and median GPA from a random sample of 1,000 rows per going-out level."""
    records = (
        load_records(spark, data_dir)
        .filter(VALID_GPA)
        .select("goout", "record_id", "gpa")
    )
    return aggregate(
        sample_per_group(records, ["goout"], PREVIEW_SAMPLE_SIZE),
        ["goout"],
        value_count="max(group_size)",
        sample_count="sum(draw_count)",
        avg_estimate="sum(gpa * draw_count) / sum(draw_count)",
        median_estimate="percentile(gpa, 0.5, draw_count)",
    )
