"""Parquet tables that support incremental appends and upserts without a full rewrite."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortstats.functions.sql import over
from cohortstats.sources.filesystem import Location, join_path

FAN_IN = 16

_COMMIT_MARKER_PREFIX = "_ADDITION_"


class DeltaLog:
    """A log of deltas numbered from 1, each stored in its own folder until it is compacted.

    Compaction is tiered: every ``FAN_IN``-th delta is merged with those written since the last
    compaction into one folder at the next level. As a result, n deltas occupy O(log n) folders
    and each row is rewritten O(log n) times. ``combine`` is applied before every write.

    A delta is committed once its marker exists. It never overwrites a folder that the previous
    commit needs, so an interrupted write cannot corrupt the log. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._combine = combine

    def count(self) -> int:
        """Return the number of committed deltas."""
        markers = Location(
            self._spark, join_path(self._folder, "*", f"{_COMMIT_MARKER_PREFIX}*")
        ).names_of_matches()
        return max(
            (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in markers),
            default=0,
        )

    def add(self, df: DataFrame, number: int | None = None) -> None:
        """Commit the next delta. Pass the latest delta's ``number`` to overwrite it instead."""
        number = self.count() + 1 if number is None else number
        folders_before = set(self._folders(number - 1))
        folders_after = set(self._folders(number))
        (target,) = folders_after - folders_before
        if folders_to_compact := sorted(folders_before - folders_after):
            df = df.unionByName(
                self._spark.read.schema(df.schema).parquet(*folders_to_compact)
            )
        self._combine(df).write.parquet(target, mode="overwrite")
        Location(
            self._spark, join_path(target, f"{_COMMIT_MARKER_PREFIX}{number}")
        ).write_text("")

    def read(self, count: int | None = None) -> DataFrame:
        """Read all committed deltas. Set ``count`` to ``self.count() - 1`` to skip the latest."""
        folders = list(self._folders(self.count() if count is None else count))
        if not folders:
            raise FileNotFoundError(f"{self._folder} holds no addition")
        return self._spark.read.parquet(*folders)

    def _folders(self, count: int) -> Iterator[str]:
        level = 0
        while count:
            count, slot_count = divmod(count, FAN_IN)
            yield from (
                join_path(self._folder, f"level{level}-{slot:02d}")
                for slot in range(slot_count)
            )
            level += 1


class KeyedTable:
    """A merge-on-read table with one current row per key. Each upsert is stored as a delta."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self._keys = keys
        self._log = DeltaLog(spark, folder, self._latest)

    def latest_version(self) -> int | None:
        """Return the latest committed version (zero-based), or None if there is none."""
        count = self._log.count()
        return count - 1 if count else None

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key and commit it as ``version``, which defaults to the next version."""
        version = self._log.count() if version is None else version
        self._log.add(df.selectExpr("*", f"{version}L AS _version"), version + 1)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key, applying ``key_filter`` before deduplication."""
        return self._latest(key_filter(self._log.read())).drop("_version")

    def _latest(self, df: DataFrame) -> DataFrame:
        ranked = df.selectExpr(
            "*", f"row_number() {over(self._keys, '_version DESC')} AS _age"
        )
        return ranked.filter("_age = 1").drop("_age")
