"""Data quality checks: missing values, duplicates, spelling variants and drift."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import MEASURES
from cohortstats.jobs.profile import print_column_types
from cohortstats.operators import duplicates, profiling
from cohortstats.operators.frames import union_all
from cohortstats.operators.periods import distribution_drift
from cohortstats.operators.uploads import infer_file_schemas
from cohortstats.sources.tables import load_records, load_table

# In each of these tables, rows with the same ID are exact duplicates.
ID_COLUMNS_BY_TABLE = {
    "student_records": "record_id",
    "record_corrections": "correction_id",
    "student_surveys": "response_id",
    "schools": "school_id",
}


def tables_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape, missing values and duplicate rows of four tables."""
    summaries = []
    for name, id_column in ID_COLUMNS_BY_TABLE.items():
        summary = profiling.table_summary(
            load_table(spark, data_dir, name), [id_column]
        )
        summaries.append(summary.selectExpr(f"'{name}' AS table_name", "*"))
    return union_all(summaries)


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count and range of every survey column."""
    responses = load_table(spark, data_dir, "student_surveys")
    print_column_types(responses.dtypes)
    return profiling.column_profile(responses).drop("row_count")


def school_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns by school to trace invalid values to their source."""
    profile = profiling.column_profile(
        load_records(spark, data_dir), MEASURES, ["school_id"]
    )
    return profile.drop("column_no", "data_type", "min_time", "max_time")


def categorical_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string survey column with their frequencies."""
    return profiling.text_domains(load_table(spark, data_dir, "student_surveys"))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of survey columns is missing together."""
    return profiling.missing_patterns(load_table(spark, data_dir, "student_surveys"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate records, excluding one occurrence of each."""
    return duplicates.find_duplicate_rows(load_records(spark, data_dir))


def conflicting_student_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple records for a term and flag conflicting GPAs."""
    records = load_records(spark, data_dir)
    return duplicates.find_conflicting_keys(
        records, ["student_id", "term"], "record_id", "gpa"
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or surrounding whitespace, with their canonical form."""
    records = load_records(spark, data_dir).select("race", "parent_education")
    responses = load_table(spark, data_dir, "student_surveys").select(
        "transport", "best_subject"
    )
    domains = union_all(
        [profiling.text_domains(records), profiling.text_domains(responses)]
    )
    return duplicates.find_spelling_variants(domains)


def term_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift relative to the previous term."""
    columns = ["goout", "attendancerate", "gpa", "test_score"]
    return distribution_drift(load_records(spark, data_dir), "term", columns)


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each manually created CSV upload."""
    return infer_file_schemas(load_table(spark, data_dir, "upload_lines"))
