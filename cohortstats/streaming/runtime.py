"""Shared streaming utilities for sources, checkpointing, state stores and sinks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortstats.session import is_local
from cohortstats.sources.csv_files import CSV_DIALECT, STUDENT_CSV_SCHEMA
from cohortstats.sources.deltas import KeyedTable
from cohortstats.sources.tables import SCHEMAS
from cohortstats.sources.versions import VersionedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Keep unbounded state on disk in RocksDB and upload only the changelog for each batch.
# Row count tracking is disabled because it costs an extra lookup per write.
LARGE_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (in shared storage) and trigger interval for a streaming query.

    Without an ``interval`` such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of the given student table."""
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def read_csv_stream(
    spark: SparkSession, folder: str, schema: str = STUDENT_CSV_SCHEMA, **options: str
) -> DataFrame:
    """Stream CSV files from a folder. Each file must have a header row."""
    return spark.readStream.options(**CSV_DIALECT, **options).csv(
        folder, schema, header=True
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    config: StreamConfig,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query; ``large_state`` selects RocksDB. Existing session settings take precedence."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    default_settings = dict(LARGE_STATE_SETTINGS) if large_state else {}
    if is_local(spark):
        # Streams never coalesce partitions, and the default 200 state stores overload one machine.
        default_settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    temp_settings = {
        key: value
        for key, value in default_settings.items()
        if spark.conf.get(key, None) is None
    }
    # A query copies the session's settings on startup, so they can be restored immediately.
    try:
        for key, value in temp_settings.items():
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", config.checkpoint)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in temp_settings:
            spark.conf.unset(key)


def validate_output_not_ahead(
    output: str, latest_version: int | None, batch_id: int
) -> None:
    """Raise if the output is ahead of the query, as new batches would be mistaken for replays."""
    if latest_version is not None and latest_version > batch_id:
        raise RuntimeError(f"{output} was written by a query with another checkpoint")


def publish_each_batch(
    totals: DataFrame,
    output: str,
    config: StreamConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    large_state: bool = False,
) -> StreamingQuery:
    """Apply ``transform`` to a streaming aggregate and write the result to a ``VersionedTable``.

    The batch id is used as the version, so replaying a batch after a restart is idempotent.
    """
    table = VersionedTable(totals.sparkSession, output)
    publish_batch = _make_batch_publisher(table, output, transform)
    writer = totals.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return start(totals.sparkSession, writer, config, large_state)


def publish_changed_rows(
    totals: DataFrame, keys: Sequence[str], output: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert a streaming aggregate with an unbounded number of groups into a ``KeyedTable``."""
    publish_batch = _make_batch_publisher(
        KeyedTable(totals.sparkSession, output, keys), output, lambda df: df
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(publish_batch)
    return start(totals.sparkSession, writer, config, large_state=True)


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per non-null ``id_col`` value, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step. Each task therefore deduplicates every Arrow
    batch before the shuffle, which keeps a hot key from overloading one state partition.
    """

    def deduplicate_within_batches(batches: Iterator) -> Iterator:
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(ids, return_index=True)[1])

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [id_col]
    )


def _make_batch_publisher(
    table: VersionedTable | KeyedTable,
    output: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        latest_version = table.latest_version()
        validate_output_not_ahead(output, latest_version, batch_id)
        if latest_version == batch_id:
            # Spark commits a batch's state only if the batch is fully evaluated.
            batch.write.format("noop").mode("overwrite").save()
        else:
            table.publish(transform(batch), batch_id)

    return publish_batch
