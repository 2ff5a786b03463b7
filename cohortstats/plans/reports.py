"""CSV report jobs that run on the student export archived in the ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import STANDARD_GROUPS, STANDARD_THRESHOLDS
from cohortstats.functions.sql import literal
from cohortstats.jobs.arguments import report_arguments
from cohortstats.jobs.outputs import write_outputs
from cohortstats.jobs.profile import profile_dataset
from cohortstats.jobs.reports import (
    RATE_FOLDER,
    age_report,
    build_report_tables,
    run_student_report,
    split_median_report,
)
from cohortstats.operators.frames import (
    aggregate,
    conform_to_schema,
    null_safe_join,
    union_all,
)
from cohortstats.sources.line_archive import restore_export
from cohortstats.sources.tables import load_records
from cohortstats.sources.workspace import create_scratch_folder

DEFAULT_REPORT_ARGUMENTS = (
    "--threshold=GoOut,3,false",
    "--threshold=AttendanceRate,0.8,true",
    "--group=Romantic",
    "--group=Race",
)


def student_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main report with the default arguments and return its grouped GPA statistics."""
    input_dir = restore_export(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    path_args = [f"--dataset_file={input_dir}", f"--output={output_dir}"]
    args = report_arguments().parse_args([*path_args, *DEFAULT_REPORT_ARGUMENTS])
    return conform_to_schema(
        run_student_report(spark, args)["group"],
        "romantic int, race string, avg_gpa double, std_gpa double, var_gpa double, "
        "max_gpa double, min_gpa double, median_gpa float, mode_gpa double",
    )


def student_report_split_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-output variant of the report and return the group medians."""
    input_dir = restore_export(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    outputs = split_median_report(spark, input_dir, output_dir)
    return conform_to_schema(
        outputs["median"], "romantic int, race string, median_gpa float"
    )


def age_and_goout_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the age report and combine its four outputs into one row per going-out level."""
    outputs = age_report(
        spark, restore_export(spark, data_dir), create_scratch_folder(spark, "report")
    )
    means = outputs["gpa_goout"].withColumnRenamed("avg(GPA)", "avg_gpa")
    overall_means = {
        "avg_age": outputs["average_age"].scalar(),
        "avg_gpa_young": outputs["average_gpa"].select("avg_gpa_young").scalar(),
        "avg_gpa_old": outputs["average_gpa"].select("avg_gpa_old").scalar(),
    }
    return conform_to_schema(
        null_safe_join(means, outputs[RATE_FOLDER], ["GoOut"]).withColumns(
            overall_means
        ),
        "goout int, avg_gpa double, total_count bigint, perfect_gpa_count bigint, "
        "perfect_gpa_percentage double, avg_age double, avg_gpa_young double, avg_gpa_old double",
    )


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the student CSV and return one row per column."""
    outputs = profile_dataset(
        spark, restore_export(spark, data_dir), create_scratch_folder(spark, "profile")
    )
    return conform_to_schema(
        outputs["columns"],
        "column_no int, column_name string, data_type string, null_count bigint, "
        "distinct_count bigint, min_value double, max_value double, row_count bigint, "
        "duplicate_count bigint",
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main report from the typed records and return the row count of each output."""
    tables = build_report_tables(
        load_records(spark, data_dir), STANDARD_THRESHOLDS, STANDARD_GROUPS
    )
    outputs = write_outputs(spark, create_scratch_folder(spark, "report"), tables)
    return union_all(
        [
            aggregate(df, [], folder_name=literal(name), row_count="count(*)")
            for name, df in outputs.items()
        ]
    )
