"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class Location:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return join_path(other.uri, "").startswith(join_path(self.uri, ""))

    def names_of_matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the base name of each match."""
        return [match.getName() for match in self._matches()]

    def parents_of_matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the parent folder name of each match."""
        return [match.getParent().getName() for match in self._matches()]

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> "OwnFolder":
        """Create a new folder at this path. Only folders created this way can be removed."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        return OwnFolder(self._files, self._path)

    def _matches(self) -> list:
        return [status.getPath() for status in self._files.globStatus(self._path) or []]


class OwnFolder:
    """A handle to a folder that this process created and may therefore remove."""

    def __init__(self, filesystem, path):
        self._files = filesystem
        self._path = path

    def remove(self) -> None:
        """Remove the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._files.deleteOnExit(self._path)
