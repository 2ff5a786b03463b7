"""Store intermediate results in shared storage so they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortstats.session import is_local
from cohortstats.sources.filesystem import Location, OwnFolder, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = _unique_path(f"file:{tempfile.gettempdir()}", "cohortstats")
    Location(spark, folder).make_folder().remove_at_exit()
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when its scope or the application ends."""
    folder = _unique_path(get_shared_folder(spark), prefix)
    owned_folder = Location(spark, folder).make_folder()
    owned_folder.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.append(owned_folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit, so long-running jobs do not leak storage."""
    owned_folders: list[OwnFolder] = []
    token = _scope.set(owned_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in owned_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back to avoid recomputation."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def _unique_path(parent: str, prefix: str) -> str:
    return join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
