"""Helpers for creating the Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so jobs can use otherwise idle cores.

    Exceptions are raised only after all actions finish, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
