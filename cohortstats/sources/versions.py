"""A versioned Parquet table that stays readable while a new snapshot is written."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.filesystem import Location, OwnFolder, join_path

PUBLISHED_MARKER = "_PUBLISHED"


class VersionedTable:
    """A table stored as numbered snapshots in one folder. Readers see the latest committed version.

    A version is committed once its marker file exists. The marker is written last, so an
    interrupted write leaves the previous version in place. Concurrent writers are not supported.
    Only the latest ``keep`` versions written by this instance are retained. The folder's owner is
    responsible for cleaning up versions from earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        if keep < 2:
            raise ValueError(
                "keep at least two versions: readers may still use the previous one"
            )
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._own_versions: list[OwnFolder] = []

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        markers = Location(
            self._spark, join_path(self._folder, "v[0-9]*", PUBLISHED_MARKER)
        )
        return max(
            (int(name[1:]) for name in markers.parents_of_matches()), default=None
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return self._marker(version).exists()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version is None or not self.has(version):
            raise FileNotFoundError(f"{self._folder} holds no such published version")
        return self._spark.read.parquet(self._path(version))

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version`` (default: the next one), unless it is already committed."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self.has(version):
            return
        location = Location(self._spark, self._path(version))
        created_folders = [] if location.exists() else [location.make_folder()]
        df.write.parquet(self._path(version), mode="overwrite")
        self._marker(version).write_text("")
        self._own_versions += created_folders
        while len(self._own_versions) > self._keep:
            self._own_versions.pop(0).remove()

    def _path(self, version: int) -> str:
        return join_path(self._folder, f"v{version:06d}")

    def _marker(self, version: int) -> Location:
        return Location(self._spark, join_path(self._path(version), PUBLISHED_MARKER))
