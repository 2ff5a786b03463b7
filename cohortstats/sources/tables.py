"""Schemas and loaders for the student tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.filesystem import join_path

SURVEY_QUESTIONS = tuple(f"q{number:02d}" for number in range(1, 25))

_LINES_DDL = "file_id bigint, line_no bigint, line_text string"
_RECORD_VALUES_DDL = (
    "student_id bigint, school_id bigint, term int, age int, race string, romantic int, "
    "goout int, attendancerate double, gpa double"
)
_ANSWERS_DDL = ", ".join(f"{question} int" for question in SURVEY_QUESTIONS)

SCHEMAS = {
    "student_records": (
        f"record_id bigint, {_RECORD_VALUES_DDL}, study_hours double, free_time int, "
        "test_score double, has_job boolean, parent_education string, remarks string, "
        "recorded_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "record_corrections": (
        f"correction_id bigint, record_id bigint, withdrawn boolean, {_RECORD_VALUES_DDL}, "
        "corrected_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "student_surveys": (
        "response_id bigint, student_id bigint, taken_on date, submitted_at timestamp_ntz, "
        f"{_ANSWERS_DDL}, sleep_hours double, screen_hours double, sport_hours double, "
        "commute_km double, has_internet boolean, has_own_room boolean, in_club boolean, "
        "home_language string, transport string, best_subject string, device string, "
        "feedback string, form_version int, retired_item int"
    ),
    "class_gpa_lists": "class_id bigint, school_id bigint, gpa_list array<double>",
    "schools": (
        "school_id bigint, school_name string, district_id bigint, region_name string, "
        "sector string"
    ),
    "threshold_args": "rule_set string, arg_no bigint, arg_text string",
    "export_lines": _LINES_DDL,
    "upload_lines": _LINES_DDL,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all student term records, including exact duplicates."""
    return load_table(spark, data_dir, "student_records")


def load_unique_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``record_id`` and the given columns, deduplicated to one row per record.

    Rows with the same ID are exact duplicates, so only the selected columns need to be compared.
    """
    return load_records(spark, data_dir).select("record_id", *columns).distinct()
