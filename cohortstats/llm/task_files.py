"""Task-side file I/O for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the
rows of one attempt per task to the folder's manifest, and readers use only the manifest. A failed
or retried task can therefore leave orphan files, but never corrupts or duplicates the dataset.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cohortstats.operators.skew import get_shuffle_parallelism
from cohortstats.sources.filesystem import Location, join_path
from cohortstats.sources.parquet_files import overwrite_parquet

MANIFEST = "manifest"

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so tasks and the driver agree on paths without a scheme."""
    return Location(spark, folder).uri


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its name and output stream."""
    filesystem, path = _get_file_system(folder)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(
        join_path(path, name), None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading. Local files are memory-mapped to avoid a copy."""
    filesystem, path = _get_file_system(uri)
    return filesystem.open_input_file(path)


def publish_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder's manifest with ``files`` and return the stored manifest."""
    return overwrite_parquet(files, join_path(folder, MANIFEST))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's file manifest."""
    return spark.read.parquet(join_path(folder, MANIFEST))


def repartition_files(files: DataFrame, column: str) -> DataFrame:
    """Repartition a file list across all tasks, as Spark would coalesce such small partitions."""
    return files.repartition(get_shuffle_parallelism(files), column)


def _get_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        path = "/" + uri.removeprefix("file:").lstrip("/") if scheme else uri
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + uri.removeprefix(scheme)
    )
