"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.filesystem import Location, join_path
from cohortstats.sources.workspace import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Target batch size. Intermediate arrays use tens of bytes of memory per byte of text.
PIECE_BYTES = 1024 * 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        zip_file = Location(
            spark, join_path(create_scratch_folder(spark, "code"), zip_name)
        )
        zip_file.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_file.uri)
        _shipped_to.add(sc)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across jobs, so release unused Arrow memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded batches, each holding whole texts of similar length."""
    return map_partitions(
        df, lambda batches: map(func, sort_and_split_batches(batches, "text")), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = PIECE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        lengths = _byte_lengths(batch[column])
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sort_and_split_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Sort each batch by the byte length of ``column``, then apply ``split_batches``."""
    sorted_batches = (
        b.take(np.argsort(_byte_lengths(b[column]), kind="stable")) for b in batches
    )
    return split_batches(sorted_batches, column)


def replace_column(batch: pa.RecordBatch, column: str, /, **columns) -> pa.RecordBatch:
    """Return the batch with ``column`` dropped and ``columns`` appended."""
    other_columns = {name: batch[name] for name in batch.schema.names if name != column}
    return pa.record_batch(other_columns | columns)


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
