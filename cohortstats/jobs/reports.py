"""Report jobs for the student CSV. Each writes a set of JSON Lines folders."""

import argparse
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import PERFECT_GPA, STANDARD_THRESHOLDS
from cohortstats.jobs.outputs import begin_run, write_outputs
from cohortstats.operators.frames import aggregate, with_columns, find_field, project
from cohortstats.operators.mean_split import (
    POOLED_MEAN_EXPR,
    level_totals,
    mean_split_from_totals,
)
from cohortstats.operators.rates import target_rate
from cohortstats.operators.skew import HotGroups
from cohortstats.operators.statistics import group_stats
from cohortstats.operators.thresholds import Threshold, build_threshold_predicate
from cohortstats.sources.csv_files import read_student_csv
from cohortstats.sources.workspace import materialize

GPA, GO_OUT, AGE = "GPA", "GoOut", "Age"
MEDIAN_COLUMN = f"median_{GPA}"
RATE_FOLDER = "GPA_by_GoOut"
BUILT_IN_GROUPS = ("Romantic", "Race")


def student_report(
    spark: SparkSession,
    dataset_file: str,
    output: str,
    thresholds: Sequence[Threshold] = (),
    groups: Sequence[str] = (),
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Write the folders ``threshold``, ``group`` and ``GPA_by_GoOut``.

    The thresholds filter only the ``threshold`` output; the other two cover the whole input.
    Passing a ``schema`` skips the schema inference pass.
    """

    def build_tables(dataset: DataFrame) -> dict[str, DataFrame]:
        return build_report_tables(dataset, thresholds, groups)

    return _run_report(spark, dataset_file, output, build_tables, schema)


def run_student_report(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    """Run the student report with parsed ``report_arguments``."""
    return student_report(
        spark, args.dataset_file, args.output, args.threshold, args.group, args.schema
    )


def split_median_report(
    spark: SparkSession, dataset_file: str, output: str, schema: str | None = None
) -> dict[str, DataFrame]:
    """Run the student report with built-in settings, writing the medians to a fourth folder."""
    return _run_report(spark, dataset_file, output, _build_split_median_tables, schema)


def age_report(
    spark: SparkSession, dataset_file: str, output: str, schema: str | None = None
) -> dict[str, DataFrame]:
    """Write the folders ``average_age``, ``average_gpa``, ``gpa_goout`` and ``GPA_by_GoOut``.

    Two legacy column names are swapped: ``avg_gpa_young`` is the mean GPA above the mean age and
    ``avg_gpa_old`` is the mean GPA below it. They are kept for downstream compatibility.
    """
    return _run_report(spark, dataset_file, output, _build_age_tables, schema)


def build_report_tables(
    dataset: DataFrame, thresholds: Sequence[Threshold], groups: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the three student report tables from any DataFrame with the required columns.

    In the published format the median is a 32-bit float, and a null GPA can be the mode.

    CSV parsing is the most expensive step, so the input is scanned once. Only the columns needed
    for the statistics are materialized, plus the full row where it meets the thresholds.
    """
    group_keys = _resolve_column_names(dataset, groups)
    selected_row_expr = (
        f"if({build_threshold_predicate(dataset, thresholds)}, struct(*), NULL)"
    )
    required_columns = _resolve_column_names(dataset, [*group_keys, GO_OUT, GPA])
    parsed = materialize(
        project(dataset, required_columns, _selected=selected_row_expr)
    )
    stats = group_stats(parsed, group_keys, GPA, count_nulls=True)
    return {
        "threshold": parsed.filter("_selected IS NOT NULL").select("_selected.*"),
        "group": with_columns(stats, **{MEDIAN_COLUMN: f"float({MEDIAN_COLUMN})"}),
        RATE_FOLDER: target_rate(parsed, [GO_OUT], PERFECT_GPA).orderBy(GO_OUT),
    }


def _build_split_median_tables(dataset: DataFrame) -> dict[str, DataFrame]:
    tables = build_report_tables(dataset, STANDARD_THRESHOLDS, BUILT_IN_GROUPS)
    stats = materialize(tables.pop("group"))
    return tables | {
        "group": stats.drop(MEDIAN_COLUMN),
        "median": stats.select(*BUILT_IN_GROUPS, MEDIAN_COLUMN),
    }


def _build_age_tables(dataset: DataFrame) -> dict[str, DataFrame]:
    """Build all age report tables from a single aggregation by age and going-out level."""
    flagged = with_columns(dataset, _perfect=PERFECT_GPA.condition)
    totals = materialize(level_totals(flagged, [GO_OUT, "_perfect"], AGE, GPA))
    age_split = mean_split_from_totals(totals, HotGroups(keys=()), GPA)
    rate_exprs = PERFECT_GPA.figures("sum(_rows)", "sum(if(_perfect, _rows, 0))")
    return {
        "average_age": project(age_split, [], **{f"avg({AGE})": "split_mean"}),
        "average_gpa": project(
            age_split,
            [],
            avg_age="split_mean",
            avg_gpa_young=f"avg_{GPA}_above",
            avg_gpa_old=f"avg_{GPA}_below",
        ),
        "gpa_goout": aggregate(totals, [GO_OUT], **{f"avg({GPA})": POOLED_MEAN_EXPR}),
        RATE_FOLDER: aggregate(totals, [GO_OUT], **rate_exprs).orderBy(GO_OUT),
    }


def _resolve_column_names(dataset: DataFrame, names: Sequence[str]) -> list[str]:
    """Resolve column names to their spelling in the schema and deduplicate them."""
    return list(dict.fromkeys(find_field(dataset, name).name for name in names))


def _run_report(
    spark: SparkSession,
    dataset_file: str,
    output: str,
    build_tables: Callable[[DataFrame], dict[str, DataFrame]],
    schema: str | None,
) -> dict[str, DataFrame]:
    start_time = time.monotonic()
    begin_run(spark, output)
    dataset = read_student_csv(spark, dataset_file, schema)
    dataset.printSchema()
    written = write_outputs(spark, output, build_tables(dataset))
    print(
        f"Wrote {', '.join(written)} to {output} in {time.monotonic() - start_time:.2f} s"
    )
    return written
