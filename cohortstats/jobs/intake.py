"""Record ingestion: validation, quarantine and deduplication.

Each job overwrites its outputs, so reruns are idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortstats.conventions import VALID_RANGES
from cohortstats.operators.duplicates import get_latest_records
from cohortstats.operators.thresholds import split_by_validity
from cohortstats.operators.uploads import parse_with_schema
from cohortstats.session import run_concurrently
from cohortstats.sources.filesystem import join_path
from cohortstats.sources.parquet_files import overwrite_parquet
from cohortstats.sources.workspace import materialize

UPLOAD_SCHEMA = (
    "student_id bigint, age int, race string, romantic int, goout int, "
    "attendancerate double, gpa double"
)


class ValidationResult(NamedTuple):
    """The ``accepted`` and ``quarantine`` output tables. Every input row is in exactly one."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_uploads(lines: DataFrame, output: str) -> ValidationResult:
    """Ingest valid records from hand-edited CSV files and quarantine other lines with a status."""
    parsed_df = materialize(parse_with_schema(lines, UPLOAD_SCHEMA, required=["gpa"]))
    return _write_validation_result(
        parsed_df.filter("status = 'ok'").drop("line_text", "status"),
        parsed_df.filter("status != 'ok'").select(
            "file_id", "line_no", "line_text", "status"
        ),
        output,
    )


def validate_records(records: DataFrame, output: str) -> ValidationResult:
    """Write rows that pass the range checks and quarantine the rest, listing the failed columns."""
    return _write_validation_result(*split_by_validity(records, VALID_RANGES), output)


def deduplicate_records(records: DataFrame, output: str) -> DataFrame:
    """Write the latest record for each student and term, preserving all columns."""
    latest_df = get_latest_records(
        records, ["student_id", "term"], "record_id", "recorded_at"
    )
    return overwrite_parquet(latest_df, output)


def _write_validation_result(
    accepted_df: DataFrame, quarantine_df: DataFrame, output: str
) -> ValidationResult:
    tables = {"accepted": accepted_df, "quarantine": quarantine_df}

    def write_table(name: str) -> DataFrame:
        return overwrite_parquet(tables[name], join_path(output, name))

    return ValidationResult(
        *run_concurrently(accepted_df.sparkSession, write_table, tables)
    )
