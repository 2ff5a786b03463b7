"""Basic operations used by the reports, each exposed as a standalone analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.conventions import PERFECT_GPA, STANDARD_GROUPS, STANDARD_THRESHOLDS
from cohortstats.functions import arrays, numbers
from cohortstats.jobs.exports import PREVIEW_ROWS
from cohortstats.operators import frequencies, profiling, rates, statistics, thresholds
from cohortstats.operators import mean_split as splits
from cohortstats.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    null_safe_join,
)
from cohortstats.operators.ranking import top_n_per_group
from cohortstats.operators.skew import join_group_lookup, find_hot_groups
from cohortstats.sources.csv_files import (
    STUDENT_CSV_SCHEMA,
    append_csv,
    read_csv,
    read_student_csv,
)
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.line_archive import restore_export
from cohortstats.sources.tables import load_records, load_table
from cohortstats.sources.workspace import create_scratch_folder

REPORT_COLUMNS = (
    "record_id",
    "age",
    "race",
    "romantic",
    "goout",
    "attendancerate",
    "gpa",
)
VALUES_PER_PAGE = 1000


# File sources and sinks


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student CSV with column names from the header and inferred types."""
    df = read_student_csv(spark, restore_export(spark, data_dir))
    return conform_to_schema(df, STUDENT_CSV_SCHEMA.lower())


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report columns as gzipped JSON Lines and read them back."""
    return replace_json(
        project(spark, data_dir), create_scratch_folder(spark, "json"), compressed=True
    )


def csv_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report columns to a CSV directory and read it back; empty strings become null."""
    records = project(spark, data_dir)
    output_dir = create_scratch_folder(spark, "csv")
    append_csv(records, output_dir)
    return read_csv(spark, output_dir, records.schema, header=False)


# Projections and filters


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the reports."""
    return load_records(spark, data_dir).select(*REPORT_COLUMNS)


def rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns, renaming the multi-word ones to snake_case."""
    column_mapping = {"goout": "going_out", "attendancerate": "attendance_rate"}
    return project(spark, data_dir).withColumnsRenamed(column_mapping)


def filter_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a going-out level of at least 3."""
    return thresholds.threshold_filter(
        project(spark, data_dir), [thresholds.at_least("goout", 3)]
    )


def filter_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an attendance rate of at most 0.8."""
    max_attendance = thresholds.at_most("attendancerate", 0.8)
    return thresholds.threshold_filter(project(spark, data_dir), [max_attendance])


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that satisfy both standard thresholds, keeping all columns."""
    return thresholds.threshold_filter(
        load_records(spark, data_dir), STANDARD_THRESHOLDS
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a GPA of exactly 4.0."""
    return project(spark, data_dir).filter(PERFECT_GPA.condition)


def filter_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records strictly above the mean age."""
    return splits.filter_by_mean_side(project(spark, data_dir), "age", "above")


def filter_below_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records strictly below the mean age."""
    return splits.filter_by_mean_side(project(spark, data_dir), "age", "below")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows by record ID, without truncating values."""
    return load_records(spark, data_dir).orderBy("record_id").limit(PREVIEW_ROWS)


# Steps of the perfect-GPA rate calculation


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per school."""
    return aggregate(
        load_records(spark, data_dir), ["school_id"], total_count="count(*)"
    )


def group_count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count perfect GPAs per school, omitting schools that have none."""
    perfect_records = load_records(spark, data_dir).filter(PERFECT_GPA.condition)
    return aggregate(perfect_records, ["school_id"], perfect_gpa_count="count(*)")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join school totals to perfect-GPA counts; unmatched or null keys get a null count."""
    totals = group_count(spark, data_dir)
    perfect_counts = group_count_where(spark, data_dir)
    return totals.join(perfect_counts, "school_id", "left")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-safe left join school totals to perfect-GPA counts, filling missing counts with 0."""
    totals = group_count(spark, data_dir)
    perfect_counts = group_count_where(spark, data_dir)
    return null_safe_join(totals, perfect_counts, ["school_id"], "left").fillna(
        0, ["perfect_gpa_count"]
    )


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows with a non-null GPA per school."""
    records = load_records(spark, data_dir)
    counts = aggregate(
        records, ["school_id"], total_count="count(*)", graded_count="count(gpa)"
    )
    return with_columns(
        counts, graded_percentage=numbers.percentage("graded_count", "total_count")
    )


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perfect-GPA rate per going-out level, sorted by ascending level."""
    return rates.target_rate(
        load_records(spark, data_dir), ["goout"], PERFECT_GPA
    ).orderBy("goout")


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort schools by row count in ascending order."""
    return group_count(spark, data_dir).orderBy("total_count", "school_id")


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort schools by perfect-GPA count in descending order."""
    perfect_counts = group_count_where(spark, data_dir)
    return perfect_counts.orderBy(F.desc("perfect_gpa_count"), F.desc("school_id"))


# Individual and combined grouped statistics


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age across all records."""
    return statistics.group_moments(load_records(spark, data_dir), [], "age", ["avg"])


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean GPA per going-out level."""
    return statistics.group_moments(
        load_records(spark, data_dir), ["goout"], "gpa", ["avg"]
    )


def group_stddev_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of GPA per standard group."""
    return statistics.group_moments(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa", ["std"]
    )


def group_var_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population variance of GPA per standard group."""
    return statistics.group_moments(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa", ["var"]
    )


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum GPA per standard group."""
    return statistics.group_moments(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa", ["max"]
    )


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum GPA per standard group."""
    return statistics.group_moments(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa", ["min"]
    )


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each standard group's GPAs in ascending order, paginated into lists of 1,000."""
    records = load_records(spark, data_dir)
    return frequencies.collect_paginated_lists(
        records, STANDARD_GROUPS, "gpa", VALUES_PER_PAGE
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median GPA per standard group."""
    return statistics.group_median(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa"
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GPA mode per standard group, breaking ties by the smallest value."""
    return frequencies.group_mode(load_records(spark, data_dir), STANDARD_GROUPS, "gpa")


def group_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all GPA modes per standard group, with their counts."""
    return frequencies.group_all_modes(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa"
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven GPA statistics per standard group."""
    return statistics.group_stats(load_records(spark, data_dir), STANDARD_GROUPS, "gpa")


def left_join_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the GPA mean, median and mode on both grouping keys; null keys never match."""
    keys = list(STANDARD_GROUPS)
    means = statistics.group_moments(
        load_records(spark, data_dir), keys, "gpa", ["avg"]
    )
    with_medians = means.join(group_median(spark, data_dir), keys, "left")
    return with_medians.join(group_mode(spark, data_dir), keys, "left")


def mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, and the record count and mean GPA above and below it."""
    return splits.mean_split(load_records(spark, data_dir), "age", "gpa")


def summary_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary metrics from several tables."""
    averages = aggregate(
        load_records(spark, data_dir), [], avg_age="avg(age)", avg_gpa="avg(gpa)"
    )
    row_counts = {
        name: aggregate(
            load_table(spark, data_dir, table), [], size="count(*)"
        ).scalar()
        for name, table in [
            ("school_count", "schools"),
            ("class_count", "class_gpa_lists"),
        ]
    }
    return averages.withColumns(row_counts)


def array_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with its school and the median of its GPA array."""
    classes = load_table(spark, data_dir, "class_gpa_lists")
    return with_columns(classes, median_gpa=arrays.array_median("gpa_list")).drop(
        "gpa_list"
    )


def array_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with its school and the mode of its GPA array."""
    classes = load_table(spark, data_dir, "class_gpa_lists")
    return with_columns(
        classes, mode_gpa=f"{arrays.array_mode('gpa_list')}.value"
    ).drop("gpa_list")


# Frequency tables


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each GPA, including null, per going-out level."""
    return frequencies.value_frequencies(
        load_records(spark, data_dir), ["goout"], "gpa"
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ages within each school by descending frequency."""
    return frequencies.frequency_rank(
        load_records(spark, data_dir), ["school_id"], "age"
    )


def top1_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent GPA and its count per going-out level."""
    order_by = [F.desc("row_count"), F.asc_nulls_last("gpa")]
    return top_n_per_group(
        value_frequencies(spark, data_dir), ["goout"], order_by, 1, "place"
    ).drop("place")


def inner_join_on_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPAs whose count equals the maximum count for their going-out level."""
    counts = value_frequencies(spark, data_dir)
    max_counts = aggregate(counts, ["goout"], max_count="max(row_count)")
    hot_groups = find_hot_groups(load_records(spark, data_dir), ["goout"])
    return join_group_lookup(counts, max_counts, ["goout"], "inner", hot_groups).filter(
        "row_count = max_count"
    )


# Data profiling


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profiling.table_shape(load_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, missing-value count, distinct count and range."""
    return profiling.column_profile(load_records(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column count, column names and missing-value count per data type."""
    return profiling.type_summary(null_counts(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each report column, counting null as one value."""
    profile = profiling.column_profile(project(spark, data_dir))
    return profile.select("column_name", "distinct_count")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each non-string column."""
    return profiling.column_ranges(load_records(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and in total."""
    return profiling.null_counts(load_records(spark, data_dir))
