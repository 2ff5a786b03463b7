"""Write a job's JSON output directories and track completion in a status file."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortstats.session import run_concurrently
from cohortstats.sources.filesystem import Location, join_path
from cohortstats.sources.json_files import replace_json

STATUS_FILE = "_STATUS"
RUNNING, COMPLETE = "running", "complete"


def begin_run(spark: SparkSession, output: str) -> None:
    """Reset any existing status to running, so a stale status cannot mark this run as complete."""
    status_file = Location(spark, join_path(output, STATUS_FILE))
    if status_file.exists():
        status_file.write_text(json.dumps({"state": RUNNING}))


def write_outputs(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite one directory per table under ``output`` and return the written tables by name.

    The status is set to running before the first write and to complete after the last, so an
    interrupted run never appears complete. The next run overwrites every directory.
    """

    def write_table(name: str) -> DataFrame:
        return replace_json(tables[name], join_path(output, name))

    status_file = Location(spark, join_path(output, STATUS_FILE))
    status_file.write_text(json.dumps({"state": RUNNING}))
    written_tables = dict(zip(tables, run_concurrently(spark, write_table, tables)))
    status_file.write_text(json.dumps({"state": COMPLETE, "folders": list(tables)}))
    return written_tables


def is_complete(spark: SparkSession, output: str) -> bool:
    """Return whether the last run that wrote to ``output`` completed successfully."""
    status_file = Location(spark, join_path(output, STATUS_FILE))
    try:
        return (
            status_file.exists()
            and json.loads(status_file.read_text())["state"] == COMPLETE
        )
    except json.JSONDecodeError:
        return False
