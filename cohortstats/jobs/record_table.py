"""A persistent table of current records, updated by merging corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import CORRECTED_COLUMNS
from cohortstats.operators.corrections import (
    IS_CURRENT,
    merge_corrections,
    init_correction_metadata,
    winning_corrections,
)
from cohortstats.sources.deltas import DeltaLog
from cohortstats.sources.filesystem import join_path
from cohortstats.sources.versions import VersionedTable


class RecordTable:
    """A merge-on-read table with one row per record: a base snapshot plus a log of corrections.

    A merge writes only its own corrections, which are applied at read time. An interrupted merge
    leaves the table consistent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._bases = VersionedTable(spark, folder)

    def load(self, records: DataFrame) -> None:
        """Replace the table's contents. Rows with the same id must be exact duplicates."""
        self._bases.publish(init_correction_metadata(records.distinct()))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert and withdraw records. Merging is idempotent."""
        self._changes(self._base_version()).add(corrections)

    def compact(self) -> None:
        """Write a new base snapshot with all corrections applied. Use when they slow down reads."""
        self._bases.publish(self._merged())

    def current(self) -> DataFrame:
        """Return the records that are not withdrawn, each with its applied ``correction_id``."""
        return self._merged().filter(IS_CURRENT).drop("corrected_at", "withdrawn")

    def _merged(self) -> DataFrame:
        version = self._base_version()
        base = self._bases.read(version)
        delta_log = self._changes(version)
        if not delta_log.count():
            return base
        return merge_corrections(base, delta_log.read(), CORRECTED_COLUMNS)

    def _base_version(self) -> int:
        version = self._bases.latest_version()
        if version is None:
            raise FileNotFoundError(f"no records were loaded into {self._folder}")
        return version

    def _changes(self, version: int) -> DeltaLog:
        deduplicate = partial(winning_corrections, values=CORRECTED_COLUMNS)
        return DeltaLog(
            self._spark, join_path(self._folder, f"changes{version:06d}"), deduplicate
        )
