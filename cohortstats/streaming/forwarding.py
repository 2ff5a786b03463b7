"""Streaming jobs that append rows to a file sink.

Spark records each committed batch's files in the sink's metadata log and reads only those files.
Other readers should use that log too, as an interrupted batch can leave uncommitted files behind.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortstats.conventions import STANDARD_THRESHOLDS
from cohortstats.operators.thresholds import Threshold, threshold_filter
from cohortstats.sources.csv_files import CSV_DIALECT, MICROSECOND_FORMATS
from cohortstats.sources.json_files import JSON_DIALECT
from cohortstats.streaming.runtime import StreamConfig, deduplicate_stream, start


def start_csv_archive(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Append every incoming record to a folder of CSV files without headers."""
    options = {**CSV_DIALECT, **MICROSECOND_FORMATS, "header": "false", "path": output}
    writer = records.writeStream.format("csv").options(**options)
    return start(records.sparkSession, writer, progress)


def start_threshold_feed(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    thresholds: Sequence[Threshold] = STANDARD_THRESHOLDS,
) -> StreamingQuery:
    """Append records that meet the thresholds to a JSON Lines folder, deduplicated by id.

    Filtering runs before deduplication, so the state store holds only the ids of matching records.
    """
    matches = deduplicate_stream(threshold_filter(records, thresholds), "record_id")
    writer = matches.writeStream.format("json").options(**JSON_DIALECT, path=output)
    return start(records.sparkSession, writer, progress, large_state=True)
