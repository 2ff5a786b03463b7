"""Record maintenance: ingestion, corrections, imputation and exports."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import CORRECTED_COLUMNS, PERFECT_GPA
from cohortstats.jobs.exports import export_ranked
from cohortstats.jobs.flat_table import build_flat_table
from cohortstats.jobs.intake import (
    deduplicate_records,
    ingest_uploads,
    validate_records,
)
from cohortstats.jobs.links import audit_links
from cohortstats.jobs.record_table import RecordTable
from cohortstats.jobs.release import release_school_figures
from cohortstats.operators.corrections import correction_impact
from cohortstats.operators.frames import aggregate, with_columns, union_all
from cohortstats.operators.imputation import impute_by_group
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.tables import load_records, load_table, load_unique_records
from cohortstats.sources.workspace import create_scratch_folder


def upload_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the manually created CSV uploads and return each line's status and typed values."""
    lines = load_table(spark, data_dir, "upload_lines")
    accepted, quarantine = ingest_uploads(
        lines, create_scratch_folder(spark, "uploads")
    )
    return union_all(
        [quarantine.drop("line_text"), with_columns(accepted, status="'ok'")]
    )


def records_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all records and return the quarantined ones with the columns that failed."""
    validation = validate_records(
        load_records(spark, data_dir), create_scratch_folder(spark, "validated")
    )
    return aggregate(
        validation.quarantine, ["record_id", "failed_columns"], row_count="count(*)"
    )


def records_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records deduplicated by student and term, and return them with dropped-row counts."""
    deduplicated = deduplicate_records(
        load_records(spark, data_dir), create_scratch_folder(spark, "deduplicated")
    )
    return deduplicated.select(
        "record_id", "student_id", "term", "gpa", "recorded_at", "dropped_count"
    )


def fill_missing_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attendance with the school median, and goout and race with the school mode."""
    records = load_unique_records(
        spark, data_dir, "school_id", "race", "goout", "attendancerate", "gpa"
    )
    return impute_by_group(
        records, "school_id", medians=["attendancerate"], modes=["goout", "race"]
    )


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records into a table, upsert the corrections and return the current snapshot."""
    table = RecordTable(spark, create_scratch_folder(spark, "records"))
    table.load(load_records(spark, data_dir).select("record_id", *CORRECTED_COLUMNS))
    table.merge(load_table(spark, data_dir, "record_corrections"))
    return table.current()


def corrections_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affected school's GPA metrics before and after the pending corrections."""
    records = load_records(spark, data_dir)
    corrections = load_table(spark, data_dir, "record_corrections")
    impact = correction_impact(
        records, corrections, ["school_id"], "gpa", PERFECT_GPA.value
    )
    return impact.withColumnsRenamed(
        {"target_before": "perfect_before", "target_after": "perfect_after"}
    )


def flat_analysis_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record joined to its school and latest survey, and return the main columns."""
    flat_table = build_flat_table(spark, data_dir, create_scratch_folder(spark, "flat"))
    record_columns = ("record_id", "student_id", "school_id", "recorded_at", "gpa")
    survey_columns = (
        "response_id",
        "submitted_at",
        "sleep_hours",
        "has_internet",
        "home_language",
    )
    return flat_table.select(*record_columns, "region_name", "sector", *survey_columns)


def small_group_safe_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each school's GPA by group, enforcing a minimum group size of ten students."""
    return release_school_figures(
        load_records(spark, data_dir), create_scratch_folder(spark, "release")
    )


def table_links_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and return the counts for each table relationship."""
    return audit_links(spark, data_dir, create_scratch_folder(spark, "audit"))["links"]


def records_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as gzipped JSON Lines, overwrite that export and read it back."""
    records = load_records(spark, data_dir)
    folder = create_scratch_folder(spark, "export")
    replace_json(records, folder, compressed=True)
    return replace_json(records, folder, compressed=True)


def records_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records with their rank, sorted by going-out level and descending GPA."""
    records = load_records(spark, data_dir).select("record_id", "goout", "gpa")
    return export_ranked(
        records, create_scratch_folder(spark, "export"), compressed=True
    )
