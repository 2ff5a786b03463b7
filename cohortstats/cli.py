"""Command-line interface. Run with ``python -m cohortstats <command> ...`` or spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cohortstats.conventions import MONOTONIC_COLUMNS, STANDARD_GROUPS
from cohortstats.jobs import (
    exports,
    flat_table,
    intake,
    links,
    profile,
    release,
    reports,
)
from cohortstats.jobs.arguments import (
    dataset_arguments,
    job_arguments,
    report_arguments,
)
from cohortstats.jobs.history import RecordHistory
from cohortstats.jobs.incremental import IncrementalStats
from cohortstats.jobs.record_table import RecordTable
from cohortstats.jobs.stored_models import (
    score_perfect_gpa,
    store_term_sketches,
    estimate_students_by_term_range,
    train_perfect_gpa_model,
)
from cohortstats.models.rules import enforce_rules, suggest_rules
from cohortstats.plans import discover_analyses
from cohortstats.session import get_or_create_session
from cohortstats.sources.filesystem import Location
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.parquet_files import overwrite_partitions, overwrite_parquet
from cohortstats.streaming import forwarding, running_reports
from cohortstats.streaming.corrected_rate import CorrectedRate
from cohortstats.streaming.runtime import (
    StreamConfig,
    read_csv_stream,
    read_table_stream,
)

INPUT_ARGUMENTS = (
    "dataset_file",
    "input",
    "input_folder",
    "records",
    "rules",
    "model",
    "data_dir",
)

# Jobs with the signature job(spark, dataset_file, output).
CSV_JOBS = {
    "split-median-report": reports.split_median_report,
    "age-report": reports.age_report,
    "profile": profile.profile_dataset,
}

# Jobs with the signature job(df, output), run on a Parquet table.
TABLE_JOBS = {
    "ingest-uploads": intake.ingest_uploads,
    "validate": intake.validate_records,
    "deduplicate": intake.deduplicate_records,
    "release": release.release_school_figures,
    "train-model": train_perfect_gpa_model,
    "sketch-terms": store_term_sketches,
}

# Jobs with the signature job(df, output, compressed), which export a full Parquet table.
EXPORT_JOBS = {"export": replace_json, "export-ranked": exports.export_ranked}

# Jobs with the signature job(spark, data_dir, output), run on a directory of student tables.
FOLDER_JOBS = {
    "flat-table": flat_table.build_flat_table,
    "audit-links": links.audit_links,
}

RECORD_STREAMS = {
    "stream-thresholds": forwarding.start_threshold_feed,
    "stream-school-stats": running_reports.start_school_stats,
    "stream-group-stats": running_reports.start_group_stats,
    "stream-weekly-rate": running_reports.start_weekly_rate,
    "stream-age-split": running_reports.start_age_split,
    "stream-quality": running_reports.start_quality_monitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments are rejected before Spark starts."""
    args = build_parser().parse_args(argv)
    _validate_paths_and_run(get_or_create_session(args.app_name), args)


def run_command(spark: SparkSession, argv: Sequence[str]):
    """Run a CLI command in an existing Spark session and return the job's result."""
    return _validate_paths_and_run(spark, build_parser().parse_args(argv))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``run(spark, args)`` handler."""
    parser = argparse.ArgumentParser(
        prog="cohortstats", description="Student record analytics."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        job: Callable | None = None,
        parent_factory: Callable = job_arguments,
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(job or handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[parent_factory()]
        )
        subparser.set_defaults(run=handler, job=job)
        return subparser

    def add_table_command(
        name: str, handler: Callable, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, job)
        subparser.add_argument("--input", required=True, help="folder or URI to read")
        return subparser

    def add_stream_command(
        name: str, handler: Callable, job: Callable
    ) -> argparse.ArgumentParser:
        subparser = add_table_command(name, handler, job)
        subparser.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
        subparser.add_argument(
            "--interval", help="such as '1 minute'; default: catch up and stop"
        )
        subparser.add_argument(
            "--max_files", default="1000", help="new files per batch"
        )
        return subparser

    add_command(
        "report", reports.run_student_report, reports.student_report, report_arguments
    )
    for name, job in CSV_JOBS.items():
        add_command(name, _run_csv_job, job, dataset_arguments)
    add_command("append", _run_append_job, exports.preview_and_append).add_argument(
        "input_folder"
    )

    for name, job in TABLE_JOBS.items():
        add_table_command(name, _run_table_job, job)
    for name, job in EXPORT_JOBS.items():
        export_parser = add_table_command(name, _run_export_job, job)
        export_parser.add_argument(
            "--gzip", action="store_true", help="write .json.gz files"
        )
    add_table_command("load-records", _load_records)
    add_table_command("merge-corrections", _merge_corrections)
    add_command("compact-records", _compact_records)
    history_parser = add_table_command("update-history", _update_history)
    history_parser.add_argument(
        "--records", required=True, help="Parquet records to start from"
    )
    add_table_command("score", _score_records).add_argument(
        "--model", required=True, help="from train-model"
    )
    add_table_command("term-ranges", _estimate_term_ranges)
    add_table_command("reload-terms", _reload_terms)
    add_table_command("refresh-stats", _refresh_stats).add_argument(
        "--batch_no", type=int, required=True
    )
    add_table_command("suggest-rules", _suggest_rules)
    add_table_command("enforce-rules", _enforce_rules).add_argument(
        "--rules", required=True
    )
    for name, job in FOLDER_JOBS.items():
        add_command(name, _run_folder_job, job).add_argument(
            "--data_dir", required=True
        )

    add_stream_command("stream-csv", _stream_csv, forwarding.start_csv_archive)
    for name, job in RECORD_STREAMS.items():
        add_stream_command(name, _stream_records, job)
    corrected_rate_parser = add_stream_command(
        "stream-corrected-rate", _stream_corrections, CorrectedRate.start
    )
    corrected_rate_parser.add_argument(
        "--records", required=True, help="Parquet records to start from"
    )

    analysis_parser = add_command("analysis", _run_analysis)
    analysis_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    analysis_parser.epilog = "\n".join(
        f"{name}\n    {analysis.__doc__}"
        for name, analysis in discover_analyses().items()
    )
    analysis_parser.add_argument(
        "name", choices=sorted(discover_analyses()), metavar="NAME"
    )
    analysis_parser.add_argument(
        "--data_dir", required=True, help="folder with the student tables"
    )
    return parser


def _validate_paths_and_run(spark: SparkSession, args: argparse.Namespace):
    """Spark empties a folder before it writes it, so no input may lie within the output."""
    output = Location(spark, args.output)
    for name in INPUT_ARGUMENTS:
        if name in args and output.contains(Location(spark, getattr(args, name))):
            raise SystemExit(f"{name} must not lie within the output {args.output}")
    return args.run(spark, args)


def _run_csv_job(spark: SparkSession, args: argparse.Namespace):
    return args.job(spark, args.dataset_file, args.output)


def _run_append_job(spark: SparkSession, args: argparse.Namespace):
    return args.job(spark, args.input_folder, args.output)


def _run_table_job(spark: SparkSession, args: argparse.Namespace):
    return args.job(spark.read.parquet(args.input), args.output)


def _run_export_job(spark: SparkSession, args: argparse.Namespace):
    return args.job(spark.read.parquet(args.input), args.output, args.gzip)


def _run_folder_job(spark: SparkSession, args: argparse.Namespace):
    return args.job(spark, args.data_dir, args.output)


def _load_records(spark: SparkSession, args: argparse.Namespace):
    """Load records into the base table that corrections are merged into."""
    RecordTable(spark, args.output).load(spark.read.parquet(args.input))


def _merge_corrections(spark: SparkSession, args: argparse.Namespace):
    """Merge a feed of corrections into the record table."""
    RecordTable(spark, args.output).merge(spark.read.parquet(args.input))


def _compact_records(spark: SparkSession, args: argparse.Namespace):
    """Compact merged corrections into the record table to speed up reads."""
    RecordTable(spark, args.output).compact()


def _update_history(spark: SparkSession, args: argparse.Namespace):
    """Apply a batch of corrections to the record version history."""
    history = RecordHistory(spark, args.output)
    history.start(spark.read.parquet(args.records))
    history.update(spark.read.parquet(args.input))


def _score_records(spark: SparkSession, args: argparse.Namespace):
    """Write records with their probability of a perfect GPA, as predicted by a saved model."""
    scored_df = score_perfect_gpa(spark.read.parquet(args.input), args.model)
    return overwrite_parquet(scored_df, args.output)


def _estimate_term_ranges(spark: SparkSession, args: argparse.Namespace):
    """Estimate the students of every range of terms from the output of sketch-terms."""
    return replace_json(estimate_students_by_term_range(spark, args.input), args.output)


def _reload_terms(spark: SparkSession, args: argparse.Namespace):
    """Overwrite the term partitions present in the input, leaving other partitions unchanged."""
    return overwrite_partitions(spark.read.parquet(args.input), args.output, "term")


def _refresh_stats(spark: SparkSession, args: argparse.Namespace):
    """Update the grouped GPA report with a batch of records, skipping it if already applied."""
    stats = IncrementalStats(spark, args.output, STANDARD_GROUPS, "gpa")
    return stats.refresh(args.batch_no, spark.read.parquet(args.input))


def _suggest_rules(spark: SparkSession, args: argparse.Namespace):
    """Infer validation rules from historical data."""
    rules_df = suggest_rules(spark.read.parquet(args.input), MONOTONIC_COLUMNS)
    return overwrite_parquet(rules_df, args.output)


def _enforce_rules(spark: SparkSession, args: argparse.Namespace):
    """Validate new rows against inferred rules and exit with an error if any rule fails."""
    results_df = enforce_rules(
        spark.read.parquet(args.input), spark.read.parquet(args.rules)
    )
    failure_count = replace_json(results_df, args.output).filter("NOT passed").count()
    if failure_count:
        raise SystemExit(f"{failure_count} rules did not pass; see {args.output}")


def _stream_csv(spark: SparkSession, args: argparse.Namespace):
    stream_df = read_csv_stream(spark, args.input, maxFilesPerTrigger=args.max_files)
    args.job(
        stream_df, args.output, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


def _stream_records(spark: SparkSession, args: argparse.Namespace):
    records_df = read_table_stream(
        spark, args.input, "student_records", maxFilesPerTrigger=args.max_files
    )
    args.job(
        records_df, args.output, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


def _stream_corrections(spark: SparkSession, args: argparse.Namespace):
    corrected_rate = CorrectedRate(spark, args.output)
    corrected_rate.seed(spark.read.parquet(args.records))
    corrections_df = read_table_stream(
        spark, args.input, "record_corrections", maxFilesPerTrigger=args.max_files
    )
    corrected_rate.start(
        corrections_df, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


def _run_analysis(spark: SparkSession, args: argparse.Namespace):
    """Run a named analysis on the student tables and write its result as JSON Lines."""
    return replace_json(
        discover_analyses()[args.name](spark, args.data_dir), args.output
    )
