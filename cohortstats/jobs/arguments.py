"""Command-line argument parsers for the CSV jobs. Each parser extends the previous one."""

import argparse

from cohortstats.operators.thresholds import Threshold

DEFAULT_APP_NAME = "spark_app"
DEFAULT_OUTPUT = "output"


def job_arguments() -> argparse.ArgumentParser:
    """Build the parser for arguments common to all jobs."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--app_name", default=DEFAULT_APP_NAME, help="the application's name"
    )
    parser.add_argument(
        "--output", default=DEFAULT_OUTPUT, help="folder or URI to write to"
    )
    return parser


def dataset_arguments() -> argparse.ArgumentParser:
    """Build the parser for jobs that read a CSV dataset."""
    parser = job_arguments()
    parser.add_argument("--dataset_file", required=True, help="CSV file, folder or URI")
    return parser


def report_arguments() -> argparse.ArgumentParser:
    """Build the parser for the student report. Malformed thresholds are rejected at parse time."""
    parser = dataset_arguments()
    parser.add_argument(
        "--threshold",
        action="append",
        default=[],
        type=_parse_threshold,
        metavar="COLUMN,NUMBER,FLAG",
        help="an inclusive maximum if the flag is true, else a minimum; repeatable",
    )
    parser.add_argument(
        "--group",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a group key; repeatable",
    )
    parser.add_argument(
        "--schema", help="columns and types as DDL, to skip inferring them"
    )
    return parser


def _parse_threshold(text: str) -> Threshold:
    try:
        return Threshold.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
